"""Which brands each company sells, by field, with the clauses that say so.

One profile row becomes several texts, each matched against the lexicon view its
context calls for:

================  ==========================  ======================  ==========
text              cleaning                    scope                   view
================  ==========================  ======================  ==========
products          none                        whole text              products
name (traders)    bracket spans deleted       branch cut, sole brand  trader
description       cue bracket notes deleted   whole text (traders)    trader
                                              short-cue clauses       other_desc
company_intro     cue notes and markup        long-cue clauses        intro
================  ==========================  ======================  ==========

A company is a trader when its cleaned name contains a short cue. All texts are
stacked with one generator and tokenised in a single pass keyed by
``(id, part, pos)``; the output columns ride along on one empty text per company,
so the plan shuffles the profiles once and needs no join back to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marklink.functions import tokens as tk
from marklink.functions.text import clean_long_text, contains_any, strip_brackets, strip_cue_brackets
from marklink.functions.text import split_clauses
from marklink.operators.recognition import clause_abstract, cue_pieces
from marklink.operators.tokenize import PreparedLexicon, text_tasks, tokenize
from marklink.rules import DEFAULT_RULES, Rules

META, PRODUCT, NAME, DESC, INTRO = -1, 0, 1, 2, 3

#: The lexicon views that sellers are recognised with.
VIEWS = ("products", "trader", "other_desc", "intro")

SELLER_COLUMNS = ["id", "reg_code", "company_name", "desc_abstract", "products", "intro_abstract",
                  "sell_brands", "sell_brands_in_product", "sell_brands_in_intro", "sell_brands_in_desc"]


def prepare_seller_texts(profiles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Profile rows with the cleaned name, trader flag, cleaned description and intro."""
    n = strip_brackets(F.col("company_name"))
    return profiles.select(
        "id", "reg_code", "products",
        n.alias("company_name"),
        contains_any(n, rules.short_cues).alias("trader"),
        strip_cue_brackets(F.col("description"), rules.short_cues).alias("d"),
        clean_long_text(F.col("company_intro"), rules.short_cues).alias("intro"),
    )


def seller_texts(prepared: DataFrame, rules: Rules) -> DataFrame:
    """Stack every text a profile contributes, plus one empty text carrying the output columns.

    The ``meta`` struct is non-NULL only on that empty text, so it rides through
    tokenising at no cost and the regrouped result needs no join back to the
    profiles.
    """
    meta_type = ("struct<reg_code:string,company_name:string,products:string,"
                 "d:string,intro:string,trader:boolean>")
    item_type = f"struct<part:int,pos:int,view:string,text:string,meta:{meta_type}>"
    empty = F.array().cast(f"array<{item_type}>")
    no_meta = F.lit(None).cast(meta_type)

    def one(part: int, view: str, text: Column, cond: Column) -> Column:
        item = F.array(F.struct(F.lit(part).alias("part"), F.lit(1).alias("pos"),
                                F.lit(view).alias("view"), text.alias("text"), no_meta.alias("meta")))
        return F.when(cond & text.isNotNull(), item).otherwise(empty)

    def clauses(part: int, view: str, text: Column, cues, cond: Column) -> Column:
        pieces = cue_pieces(text, cues, rules.delimiter_class())
        items = F.transform(pieces, lambda x: F.struct(F.lit(part).alias("part"), x["pos"].alias("pos"),
                                                       F.lit(view).alias("view"), x["text"].alias("text"),
                                                       no_meta.alias("meta")))
        return F.when(cond & text.isNotNull(), items).otherwise(empty)

    meta = F.array(F.struct(F.lit(META).alias("part"), F.lit(1).alias("pos"), F.lit("trader").alias("view"),
                            F.lit("").alias("text"),
                            F.struct("reg_code", "company_name", "products", "d", "intro", "trader").alias("meta")))
    trader = F.col("trader")
    all_texts = F.concat(
        meta,
        one(PRODUCT, "products", F.col("products"), F.lit(True)),
        one(NAME, "trader", F.col("company_name"), trader),
        one(DESC, "trader", F.col("d"), trader),
        clauses(DESC, "other_desc", F.col("d"), rules.short_cues, ~trader),
        clauses(INTRO, "intro", F.col("intro"), rules.long_cues, F.lit(True)),
    )
    return prepared.select("id", F.inline(all_texts))


def seller_brands_by_part(prepared: DataFrame, views: DataFrame | PreparedLexicon,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``id, meta, items``: per text part and clause position, the brands recognised there."""
    lex = views if isinstance(views, PreparedLexicon) else PreparedLexicon(views, "view")
    toks = tokenize(seller_texts(prepared, rules), ["id", "part", "pos", "meta"], "text", lex, view_col="view")
    brands = F.when(F.col("part") == NAME,
                    tk.sole_brand(tk.truncate_branch(F.col("tokens")), rules.policy)) \
        .otherwise(tk.recognise(F.col("tokens"), rules.policy))
    item = F.when(F.col("part") != META, F.struct("part", "pos", brands.alias("brands")))
    return (toks.groupBy("id").agg(F.first("meta", ignorenulls=True).alias("meta"),
                                   F.array_sort(F.collect_list(item)).alias("items")))


def brand_sellers(profiles: DataFrame, views: DataFrame | PreparedLexicon,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The seller table: brands each company sells, split by field, with abstracts.

    ``profiles`` must hold one row per id (``latest_profiles``) and ``views`` the
    output of ``lexicon_views``. ``sell_brands`` merges the product, description and
    intro lists in that order, each distinct in first-seen order; only companies
    with at least one brand are kept.
    """
    prepared = prepare_seller_texts(profiles, rules)
    items = seller_brands_by_part(prepared, views, rules)

    def part_items(*parts):
        return F.filter("items", lambda x: x["part"].isin(*parts))

    def brands_of(*parts):
        return F.array_distinct(F.flatten(F.transform(part_items(*parts), lambda x: x["brands"])))

    per_id = items.select(
        "id", "meta",
        brands_of(PRODUCT).alias("sell_brands_in_product"),
        brands_of(NAME, DESC).alias("sell_brands_in_desc"),
        brands_of(INTRO).alias("sell_brands_in_intro"),
        part_items(DESC).alias("desc_items"),
        part_items(INTRO).alias("intro_items"),
    ).withColumn("sell_brands", F.array_distinct(F.concat(
        "sell_brands_in_product", "sell_brands_in_desc", "sell_brands_in_intro"))) \
        .where(F.size("sell_brands") > 0)

    delims = rules.delimiter_class()

    def m(c: str) -> Column:
        return F.col("meta." + c)

    desc_abstract = F.when(m("trader"), F.lit("")).otherwise(
        F.coalesce(clause_abstract(F.col("desc_items"), split_clauses(m("d"), delims)), F.lit("")))
    intro_abstract = F.coalesce(
        clause_abstract(F.col("intro_items"), split_clauses(m("intro"), delims)), F.lit(""))
    return per_id.select(
        "id", m("reg_code").alias("reg_code"), m("company_name").alias("company_name"),
        desc_abstract.alias("desc_abstract"), m("products").alias("products"),
        intro_abstract.alias("intro_abstract"), "sell_brands", "sell_brands_in_product",
        "sell_brands_in_intro", "sell_brands_in_desc")


def clause_evidence(profiles: DataFrame, intro_lexicon: DataFrame | PreparedLexicon,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Brands in long-cue clauses of each non-NULL introduction, with the abstract."""
    cleaned = profiles.where(F.col("company_intro").isNotNull()).select(
        "id", clean_long_text(F.col("company_intro"), rules.short_cues).alias("intro"))
    pieces = cleaned.select("id", F.inline(cue_pieces(F.col("intro"), rules.long_cues, rules.delimiter_class())))
    toks = tokenize(pieces, ["id", "pos"], "text", intro_lexicon)
    per_id = toks.select("id", "pos", tk.recognise(F.col("tokens"), rules.policy).alias("brands")) \
        .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "brands"))).alias("items"))
    joined = cleaned.join(per_id, "id", "left")
    items = F.coalesce(F.col("items"), F.array().cast("array<struct<pos:int,brands:array<string>>>"))
    return joined.select(
        "id",
        F.array_distinct(F.flatten(F.transform(items, lambda x: x["brands"]))).alias("brands"),
        F.coalesce(clause_abstract(items, split_clauses(F.col("intro"), rules.delimiter_class())),
                   F.lit("")).alias("abstract"))


def confirmed_sellers(edges: DataFrame, listings: DataFrame, products_lexicon: DataFrame | PreparedLexicon) -> DataFrame:
    """Company-brand pairs that a profile claims (``edges``: ``id, brand``), that a product listing shows, or both.

    Brands in a listing's title are recognised leniently, as in any list. Returns ``id, brand, claimed, listings``
    (how many name the brand) and the times of the first and the last of them.
    """
    given = listings.where("title is not null").repartition(text_tasks(listings, ("title",)), "listing_id").groupBy("listing_id", "company_id", "listed_at", "title").agg(F.count(F.lit(1)).alias("copies"))
    toks = tokenize(given, ["listing_id", "company_id", "listed_at"], "title", products_lexicon)
    shown = toks.select("company_id", "listed_at", F.explode(F.array_distinct(tk.recognise(F.col("tokens"), "tag_or_word"))).alias("brand"))
    # Both sides are added up in one grouping, so a company with many listings combines them before the shuffle.
    claims = edges.select("id", "brand", F.lit(True).alias("claimed"), F.lit(None).cast("timestamp").alias("at"))
    return claims.unionByName(shown.select(F.col("company_id").alias("id"), "brand", F.lit(False).alias("claimed"), F.col("listed_at").alias("at"))) \
        .groupBy("id", "brand").agg(F.bool_or("claimed").alias("claimed"), F.count("at").alias("listings"),
                                    F.min("at").alias("first_listed_at"), F.max("at").alias("last_listed_at"))
