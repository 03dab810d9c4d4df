"""What a new brand dictionary changes, before it goes live.

A text is cut the same way under two lexicons unless it holds a word whose entry
differs between them. So the texts are first matched against the changed entries alone, and
only companies with a hit are worked out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.operators.tokenize import PreparedLexicon, match_candidates
from marklink.plans.sellers import brand_sellers, prepare_seller_texts, seller_texts
from marklink.rules import DEFAULT_RULES, Rules
from marklink.session import checkpoint_dir


def changed_entries(current: DataFrame, following: DataFrame) -> DataFrame:
    """``view, word, tag`` of the words that only one of two lexicons has in a view, or that have another tag there."""
    tag = F.struct("tag")  # a struct keeps a null tag apart from a missing word
    both = current.select("view", "word", tag.alias("old"), F.lit(None).cast("struct<tag:string>").alias("new")) \
        .unionByName(following.select("view", "word", F.lit(None).cast("struct<tag:string>").alias("old"), tag.alias("new"))) \
        .groupBy("view", "word").agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("view", "word", F.coalesce("new", "old")["tag"].alias("tag"))


def affected_companies(profiles: DataFrame, changed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``id`` of the companies with a changed word in a text that its view applies to."""
    texts = seller_texts(prepare_seller_texts(profiles, rules), rules).select("id", "view", "text")
    hits = match_candidates(texts, ["id", "view"], "text", PreparedLexicon(changed, "view"), "view", prepartitioned=True,
                            only_matches=True)
    return hits.select("id").distinct()


def release_impact(profiles: DataFrame, current: DataFrame, following: DataFrame, current_words: DataFrame,
                   following_words: DataFrame, sellers: DataFrame | None = None) -> DataFrame:
    """Words that come or go with a new release, and brands that gain or lose sellers through it.

    ``current`` and ``following`` are the lexicon views of both releases, and the ``_words`` (``word``) what each lists.
    ``sellers`` is the present seller table, worked out anew if it isn't given. Returns ``word, in_current, in_next,
    sellers_current, sellers_next, gained, lost`` for words with a difference; equal releases give no row.
    """
    checkpoint_dir(profiles.sparkSession)
    if sellers is None:
        # Both are used twice, and without a checkpoint all texts would be tokenised each time.
        sellers = brand_sellers(profiles, current).select("id", "sell_brands").checkpoint()
    ids = affected_companies(profiles, changed_entries(current, following)).checkpoint()
    again = brand_sellers(profiles.join(ids, "id", "left_semi"), following)

    def edges(rows: DataFrame, new: bool) -> DataFrame:
        return rows.select("id", F.explode("sell_brands").alias("word"), F.lit(new).alias("new"))

    # Of each company and word seen only once, the release that knows it tells whether the seller is gained or lost.
    moved = edges(sellers.join(ids, "id", "left_semi"), False).unionAll(edges(again, True)).groupBy("id", "word").agg(
        F.min("new").alias("new"), F.max("new").alias("last")).where("new = last")
    figures = {"in_current": F.lit(0), "in_next": F.lit(0), "sellers_current": F.lit(0), "gained": F.lit(0), "lost": F.lit(0)}

    def counted(rows: DataFrame, **columns) -> DataFrame:
        return rows.select("word", *[c.cast("bigint").alias(k) for k, c in (figures | columns).items()])

    every = counted(current_words, in_current=F.lit(1)).unionAll(counted(following_words, in_next=F.lit(1))) \
        .unionAll(counted(edges(sellers, False), sellers_current=F.lit(1))) \
        .unionAll(counted(moved, gained=F.col("new").cast("int"), lost=(~F.col("new")).cast("int")))
    total = every.groupBy("word").agg(*[F.sum(c).alias(c) for c in figures]) \
        .withColumns({c: F.col(c) > 0 for c in ("in_current", "in_next")})
    return total.where("in_current <> in_next or gained + lost > 0").select(
        "word", "in_current", "in_next", "sellers_current",
        (F.col("sellers_current") + F.col("gained") - F.col("lost")).alias("sellers_next"), "gained", "lost")
