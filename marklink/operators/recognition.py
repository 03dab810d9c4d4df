"""DataFrame-level recognition steps: clause selection, clause evidence, list merging."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marklink.functions.text import split_clauses
from marklink.rules import alternation, DEFAULT_RULES, Rules


def stack_texts(df: DataFrame, keys: list[str], parts: list[tuple[str, Column]],
                name_col: str = "field", text_col: str = "text") -> DataFrame:
    """Turn several text columns into ``keys, name_col, text_col`` rows.

    A generator does the stacking, so the rows keep the input's partitioning.
    """
    arr = F.array(*[F.struct(F.lit(n).alias(name_col), e.cast("string").alias(text_col)) for n, e in parts])
    return df.select(*keys, F.inline(arr))


def cue_pieces(text: Column, cues: Iterable[str], delimiter_class: str) -> Column:
    """``array<struct<pos:int, text:string>>`` of the clauses holding a cue, 1-based pos."""
    pieces = split_clauses(text, delimiter_class)
    numbered = F.transform(pieces, lambda x, i: F.struct((i + 1).alias("pos"), x.alias("text")))
    pattern = alternation(cues)
    return F.filter(numbered, lambda x: x["text"].rlike(pattern))


def cue_clauses(df: DataFrame, keys: list[str], text_col: str, cues: Iterable[str],
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (keys, pos) whose clause contains a cue; NULL text gives no rows."""
    return df.where(F.col(text_col).isNotNull()).select(
        *keys, F.inline(cue_pieces(F.col(text_col), tuple(cues), rules.delimiter_class()))) \
        .withColumnRenamed("text", "clause")


def clause_abstract(items: Column, pieces: Column) -> Column:
    """Each clause that gave a brand, followed by 。, concatenated in order."""
    hits = F.filter(items, lambda x: F.size(x["brands"]) > 0)
    return F.array_join(F.transform(hits, lambda x: F.concat(F.element_at(pieces, x["pos"]), F.lit("。"))), "")


def merge_brand_lists(df: DataFrame, key: str, field_col: str, brands_col: str,
                      field_order: list[str]) -> DataFrame:
    """Union per-field brand lists of each key in field order, first-seen order kept.

    Returns ``key, brands, fields`` for keys with at least one brand; ``fields``
    lists the fields that gave a brand, in the same order.
    """
    rank = F.array_position(F.array(*[F.lit(f) for f in field_order]), F.col(field_col))
    grouped = df.groupBy(key).agg(F.array_sort(F.collect_list(
        F.struct(rank.alias("r"), F.col(field_col).alias("f"), F.col(brands_col).alias("b")))).alias("items"))
    nonempty = F.filter("items", lambda x: F.size(x["b"]) > 0)
    return (grouped.select(key,
                           F.array_distinct(F.flatten(F.transform(nonempty, lambda x: x["b"]))).alias("brands"),
                           F.transform(nonempty, lambda x: x["f"]).alias("fields"))
            .where(F.size("brands") > 0))
