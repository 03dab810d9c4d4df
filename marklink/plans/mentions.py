"""Jobs over tokenised profile fields: mentions, segmentation and name keywords.

Every job starts from ``latest_profiles`` (hash-partitioned by ``id``), stacks the
fields it needs with a generator, tokenises them in one pass and regroups by
``id``. Output columns ride through tokenising (on one empty text per company,
or as a key when short), so no job joins back to the profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.functions import tokens as tk
from marklink.functions.text import blank_brackets, strip_brackets
from marklink.operators.recognition import stack_texts
from marklink.operators.tokenize import PreparedLexicon, tokenize

FIELDS = ("company_name", "description", "company_intro", "products")


def _field(col_name: str, field: str, value_col: str = "tokens"):
    return F.first(F.when(F.col(col_name) == field, F.col(value_col)), ignorenulls=True)


def tokenize_profiles(profiles: DataFrame, lexicon: DataFrame | PreparedLexicon,
                      fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """``id, field, tokens`` for every non-NULL field text of each profile."""
    stacked = stack_texts(profiles, ["id"], [(f, F.col(f)) for f in fields])
    return tokenize(stacked, ["id", "field"], "text", lexicon)


def brand_mentions(profiles: DataFrame, lexicon: DataFrame | PreparedLexicon,
                   policy: str = "tag_and_word") -> DataFrame:
    """Tokens of the four fields and the distinct brands of each, for companies with a brand.

    Only the name is cleaned (bracket spans deleted) and cut after the first
    organisation suffix when it holds a branch; the other fields are tokenised raw.
    ``*_words`` are ``word/tag`` renderings, NULL when the field gives no token.
    """
    prepared = profiles.select("id", "reg_code", strip_brackets(F.col("company_name")).alias("company_name"),
                               "description", "products", "company_intro")
    # The output columns ride on one empty text per company, non-NULL only there.
    meta_type = "struct<reg_code:string,company_name:string>"
    parts = [F.struct(F.lit(f).alias("field"), F.col(f).alias("text"), F.lit(None).cast(meta_type).alias("meta"))
             for f in FIELDS]
    parts.append(F.struct(F.lit("_meta").alias("field"), F.lit("").alias("text"),
                          F.struct("reg_code", "company_name").alias("meta")))
    stacked = prepared.select("id", F.inline(F.array(*parts)))
    toks = tokenize(stacked, ["id", "field", "meta"], "text", lexicon)
    toks = toks.withColumn("tokens", F.when(F.col("field") == "company_name", tk.truncate_branch(F.col("tokens")))
                           .otherwise(F.col("tokens")))
    toks = toks.withColumn("brands", F.array_distinct(tk.recognise(F.col("tokens"), policy)))
    per_id = toks.groupBy("id").agg(
        F.first("meta", ignorenulls=True).alias("meta"),
        *[_field("field", f).alias(f"t_{f}") for f in FIELDS],
        *[_field("field", f, "brands").alias(f"b_{f}") for f in FIELDS])

    def words(f):
        t = F.col(f"t_{f}")
        return F.when(F.size(t) > 0, tk.render_tagged(t))

    def brands(f):
        return F.coalesce(F.col(f"b_{f}"), F.array().cast("array<string>"))

    out = per_id.select(
        "id", F.col("meta.reg_code").alias("reg_code"), F.col("meta.company_name").alias("company_name"),
        words("company_name").alias("name_words"), words("description").alias("desc_words"),
        words("products").alias("products_words"), words("company_intro").alias("intro_words"),
        brands("company_name").alias("brand_in_name"), brands("description").alias("brand_in_desc"),
        brands("products").alias("brand_in_product"), brands("company_intro").alias("brand_in_intro"))
    return out.where((F.size("brand_in_name") + F.size("brand_in_desc") + F.size("brand_in_product")
                      + F.size("brand_in_intro")) > 0)


def segment_profiles(profiles: DataFrame, core_lexicon: DataFrame | PreparedLexicon) -> DataFrame:
    """Name and business-scope tokens without punctuation, ``word/tag``, one row per id.

    A NULL field gives NULL; an empty or all-punctuation field gives ``[]``. The raw
    name rides on one empty text per company, so no join back is needed.
    """
    meta_type = "struct<company_name:string>"
    parts = [F.struct(F.lit(f).alias("field"), F.col(f).alias("text"), F.lit(None).cast(meta_type).alias("meta"))
             for f in ("company_name", "description")]
    parts.append(F.struct(F.lit("_meta").alias("field"), F.lit("").alias("text"),
                          F.struct("company_name").alias("meta")))
    stacked = profiles.select("id", F.inline(F.array(*parts)))
    toks = tokenize(stacked, ["id", "field", "meta"], "text", core_lexicon)
    rendered = toks.select("id", "field", "meta",
                           tk.render_tagged(tk.drop_tags(F.col("tokens"))).alias("words"))
    per_id = rendered.groupBy("id").agg(
        F.first("meta", ignorenulls=True).alias("meta"),
        _field("field", "company_name", "words").alias("name_words"),
        _field("field", "description", "words").alias("desc_words"))
    return per_id.select("id", F.col("meta.company_name").alias("company_name"), "name_words", "desc_words")


def segment_names(names: DataFrame, name_col: str, core_lexicon: DataFrame | PreparedLexicon) -> DataFrame:
    """``name_col, name_words`` for each distinct non-NULL name (punctuation dropped).

    Tokenising distinct names first means a name repeated by a tenth of all rows
    is tokenised once; callers join the result back to their rows.
    """
    distinct = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    toks = tokenize(distinct, ["name"], "name", core_lexicon, prepartitioned=True)
    return toks.select(F.col("name").alias(name_col),
                       tk.render_tagged(tk.drop_tags(F.col("tokens"))).alias("name_words"))


def name_keywords(profiles: DataFrame, name_lexicon: DataFrame | PreparedLexicon,
                  generic_tags: tuple[str, ...] | None = None) -> DataFrame:
    """The brand-like core of each non-NULL company name.

    The name has its widest bracket part blanked, is tokenised with the name view,
    trimmed of generic tokens at both ends and kept when the core is one brand plus
    single characters. No branch truncation and no neighbour veto apply.
    """
    named = profiles.where(F.col("company_name").isNotNull()) \
        .select("id", "company_name", blank_brackets(F.col("company_name")).alias("n"))
    # The raw name is short and one per company, so it rides along as a key.
    toks = tokenize(named, ["id", "company_name"], "n", name_lexicon)
    core = toks.select("id", "company_name", "tokens", tk.trim_core(F.col("tokens"), generic_tags).alias("core"))
    return core.where(tk.is_brand_like(F.col("core"))).select(
        "id", "company_name",
        tk.render_tagged(F.col("tokens")).alias("name_words"),
        tk.render_tagged(F.col("core")).alias("key_words"),
        F.array_join(tk.words(F.col("core")), "").alias("id_word"))
