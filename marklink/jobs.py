"""The jobs: each reads the tables in a folder and returns its result DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per input (``company_profile.parquet``, ``core_dictionary.parquet``, ...), or
is a mapping that says where each input lies (``marklink.sources.tables.locations``).
The result itself is computed when the caller writes or collects it; building it may
run small Spark jobs that measure or prepare the dictionaries.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklink.functions import text as tx
from marklink.functions import tokens as tk
from marklink.operators import curation as cu
from marklink.operators import graph as gr
from marklink.operators import loans as ln
from marklink.operators import lexicon as lx
from marklink.operators import profiles as pr
from marklink.operators import recognition as rc
from marklink.operators import related as rl
from marklink.operators.tokenize import PreparedLexicon, text_tasks
from marklink.plans import history as hs
from marklink.plans import mentions as mn
from marklink.plans import release as rs
from marklink.plans import sellers as sl
from marklink.rules import BRANCH_EXEMPT_SUFFIXES, BRAND_TAG, LONG_CUES, ORG_SUFFIX_TAG, SHORT_CUES
from marklink.session import checkpoint_dir
from marklink.sources.dictionaries import LOAD_WORD_LISTS_SQL, load_core_dictionary, load_word_lists
from marklink.sources.tables import read_table


class Inputs:
    """Lazily built inputs shared by the jobs of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @cached_property
    def profiles(self) -> DataFrame:
        return pr.latest_profiles(self.table("company_profile"))

    @cached_property
    def text_profiles(self) -> DataFrame:
        """The current profiles for jobs that tokenise them, in tasks of bounded text."""
        raw = self.table("company_profile")
        return pr.latest_profiles(raw, text_tasks(raw, pr.TEXT_FIELDS))

    @cached_property
    def core(self) -> DataFrame:
        return load_core_dictionary(self.table("core_dictionary"))

    @cached_property
    def word_lists(self) -> DataFrame:
        return load_word_lists(self.table("word_list"))

    @cached_property
    def lexicon(self) -> DataFrame:
        return lx.compose_lexicon(self.core, self.word_lists)

    @cached_property
    def prepared_lexicon(self) -> PreparedLexicon:
        return PreparedLexicon(self.lexicon)

    @cached_property
    def core_lexicon(self) -> PreparedLexicon:
        return PreparedLexicon(lx.core_lexicon(self.core))

    @cached_property
    def views(self) -> DataFrame:
        return lx.lexicon_views(self.core, self.word_lists, small_lists=self.small_lists)

    @cached_property
    def prepared_views(self) -> PreparedLexicon:
        """The views that the seller jobs use."""
        return PreparedLexicon(lx.lexicon_views(
            self.core, self.word_lists, views=sl.VIEWS, small_lists=self.small_lists), "view")

    def view(self, name: str) -> PreparedLexicon:
        return PreparedLexicon(self.views.where(F.col("view") == name).drop("view"))

    @cached_property
    def profile_tokens(self) -> DataFrame:
        return mn.tokenize_profiles(self.text_profiles, self.prepared_lexicon)

    @cached_property
    def brands(self) -> DataFrame:
        return self.table("brand")

    @cached_property
    def small_lists(self) -> bool:
        """One size check of the dictionary tables decides whether list lookups broadcast."""
        n = self.table("word_list").count() + self.table("core_dictionary").count()
        return n <= cu.LIST_BROADCAST_LIMIT

    def list_side(self, df: DataFrame) -> DataFrame:
        """Broadcast a table derived from the dictionary tables when their size check passed."""
        return F.broadcast(df) if self.small_lists else df

    @cached_property
    def word_tags(self) -> DataFrame:
        return lx.lookup_word_tags(self.core.select("word"), self.core)


# ---------------------------------------------------------------- profiles

def latest_profiles(spark, tables_dir):
    return Inputs(spark, tables_dir).profiles


def profile_version_changes(spark, tables_dir):
    return pr.profile_version_changes(Inputs(spark, tables_dir).table("company_profile"))


def validate_profiles(spark, tables_dir):
    return pr.validate_profiles(Inputs(spark, tables_dir).table("company_profile"))


def strip_brackets(spark, tables_dir):
    p = Inputs(spark, tables_dir).profiles
    return p.select("id", tx.strip_brackets(F.col("company_name")).alias("company_name"))


def blank_brackets(spark, tables_dir):
    p = Inputs(spark, tables_dir).profiles.where(F.col("company_name").isNotNull())
    return p.select("id", tx.blank_brackets(F.col("company_name")).alias("company_name"))


def strip_cue_brackets(spark, tables_dir):
    p = Inputs(spark, tables_dir).profiles
    return p.select("id", tx.strip_cue_brackets(F.col("description"), SHORT_CUES).alias("description"))


def clean_long_text(spark, tables_dir):
    p = Inputs(spark, tables_dir).profiles
    return p.select("id", tx.clean_long_text(F.col("company_intro"), SHORT_CUES).alias("company_intro"))


def trader_flags(spark, tables_dir):
    """Each company with its cleaned name and whether that name holds a selling cue."""
    p = Inputs(spark, tables_dir).profiles
    n = tx.strip_brackets(F.col("company_name"))
    return p.select("id", n.alias("company_name"), F.coalesce(tx.contains_any(n, SHORT_CUES), F.lit(False)).alias("is_trader"))


def cue_clauses(spark, tables_dir):
    p = Inputs(spark, tables_dir).profiles.select(
        "id", tx.strip_cue_brackets(F.col("description"), SHORT_CUES).alias("d"))
    return rc.cue_clauses(p, ["id"], "d", SHORT_CUES)


def masked_name_hits(spark, tables_dir):
    """Companies whose raw name contains an entry of the masking list."""
    inp = Inputs(spark, tables_dir)
    names = inp.profiles.where(F.col("company_name").isNotNull()).select("id", "company_name")
    entries = inp.word_lists.where(F.col("list_name") == "company_masking").select(F.col("word").alias("entry"))
    return mask_hits(names, entries, inp.small_lists)


# DuckDB reference SQL: masking-list entries found in current company names.
MASKED_NAME_HITS_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
                 FROM company_profile WHERE id IS NOT NULL) WHERE rn = 1),
word_entries AS ({LOAD_WORD_LISTS_SQL}),
masks AS (SELECT DISTINCT word FROM word_entries WHERE list_name = 'company_masking')
SELECT id, list_sort(list(DISTINCT word)) AS entries
FROM latest JOIN masks ON contains(company_name, word)
GROUP BY id
"""


def mask_hits(names: DataFrame, entries: DataFrame, broadcast_entries: bool = True) -> DataFrame:
    """Substring hits of list entries in names, as an equi-join.

    Each name is exploded into its substrings of the entry lengths that occur
    (a handful), which are matched to the entries by equality, so no name is
    compared with every entry.
    """
    lens = entries.select(F.length("entry").alias("n")).distinct()
    sizes = sorted(r["n"] for r in lens.collect())
    spans = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("company_name"), F.lit(1))),
        lambda i: F.transform(F.array(*[F.lit(s) for s in sizes]),
                              lambda s: F.substring(F.col("company_name"), i, s))))
    subs = names.select("id", F.explode(F.array_distinct(spans)).alias("entry"))
    side = entries.distinct()
    hits = subs.join(F.broadcast(side) if broadcast_entries else side, "entry")
    return hits.groupBy("id").agg(F.array_sort(F.collect_set("entry")).alias("entries"))


# ---------------------------------------------------------------- dictionaries

def load_core_dictionary_job(spark, tables_dir):
    return Inputs(spark, tables_dir).core


def load_word_lists_job(spark, tables_dir):
    return Inputs(spark, tables_dir).word_lists


def compose_lexicon(spark, tables_dir):
    return Inputs(spark, tables_dir).lexicon


def lexicon_views(spark, tables_dir):
    return Inputs(spark, tables_dir).views


def dictionary_conflicts(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return lx.dictionary_conflicts(inp.core, inp.word_lists)


def lookup_word_tags(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return lx.lookup_word_tags(inp.brands.select(F.col("name").alias("word")), inp.core)


# ---------------------------------------------------------------- tokens and recognition

def tokenize_text(spark, tables_dir):
    return Inputs(spark, tables_dir).profile_tokens


def render_tokens(spark, tables_dir):
    t = Inputs(spark, tables_dir).profile_tokens
    return t.select("id", "field", tk.render_tagged(F.col("tokens")).alias("tagged"),
                    tk.render_plain(F.col("tokens")).alias("plain"))


def recognise_brands(spark, tables_dir):
    t = Inputs(spark, tables_dir).profile_tokens
    return t.select("id", "field", tk.recognise(F.col("tokens"), "tag_and_word").alias("brands"))


def recognise_brands_lenient(spark, tables_dir):
    t = Inputs(spark, tables_dir).profile_tokens
    return t.select("id", "field", tk.recognise(F.col("tokens"), "tag_or_word").alias("brands"))


def merge_brand_lists(spark, tables_dir):
    b = recognise_brands(spark, tables_dir)
    return rc.merge_brand_lists(b, "id", "field", "brands",
                                ["company_name", "description", "products", "company_intro"])


def _name_tokens(inp: Inputs, lexicon: PreparedLexicon) -> DataFrame:
    from marklink.operators.tokenize import tokenize
    names = inp.profiles.select("id", tx.strip_brackets(F.col("company_name")).alias("n"))
    return tokenize(names, ["id"], "n", lexicon)


def truncate_branch(spark, tables_dir):
    """Name tokens (brackets stripped) cut after the first suffix when a branch, and whether any were cut."""
    inp = Inputs(spark, tables_dir)
    t = _name_tokens(inp, inp.prepared_lexicon)
    cut = t.where(F.col("tokens").isNotNull()).select("id", "tokens", tk.truncate_branch(F.col("tokens")).alias("cut"))
    return cut.select("id", F.col("cut").alias("tokens"), (F.size("cut") < F.size("tokens")).alias("truncated"))


def sole_name_brand(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    t = _name_tokens(inp, inp.view("trader"))
    return t.select("id", tk.sole_brand(tk.truncate_branch(F.col("tokens"))).alias("brands"))


def trim_name_core(spark, tables_dir):
    """Tokens of each blank-bracketed name with generic tokens trimmed from both ends."""
    from marklink.operators.tokenize import tokenize
    inp = Inputs(spark, tables_dir)
    named = inp.profiles.where(F.col("company_name").isNotNull()) \
        .select("id", tx.blank_brackets(F.col("company_name")).alias("n"))
    t = tokenize(named, ["id"], "n", inp.view("name"))
    return t.select("id", tk.trim_core(F.col("tokens")).alias("core"))


def brand_like_keyword(spark, tables_dir):
    core = trim_name_core(spark, tables_dir)
    return core.where(tk.is_brand_like(F.col("core"))).select(
        "id", tk.render_tagged(F.col("core")).alias("key_words"),
        F.array_join(tk.words(F.col("core")), "").alias("id_word"))


def brand_as_location(spark, tables_dir):
    """Companies whose name holds a brand after its first organisation suffix: a brand used as a location.

    A name that isn't cut as a branch and holds a franchise store after the suffix is left out: its store sells the brand.
    """
    inp = Inputs(spark, tables_dir)
    names = inp.profiles.select("id", tx.strip_brackets(F.col("company_name")).alias("company_name"))
    t = _name_tokens(inp, inp.prepared_lexicon)
    suffix = tk.first_position(F.col("tokens"), lambda x: F.coalesce(x["tag"] == ORG_SUFFIX_TAG, F.lit(False)))
    after = F.when(suffix > 0, F.slice("tokens", suffix + 1, F.size("tokens")))
    whole = F.size(tk.truncate_branch(F.col("tokens"))) == F.size("tokens")
    store = F.exists(after, lambda x: x["word"].isin(*BRANCH_EXEMPT_SUFFIXES))
    brands = tk.words(F.filter(after, lambda x: F.coalesce(x["tag"] == BRAND_TAG, F.lit(False))))
    found = t.where(~(whole & store)).select("id", brands.alias("dropped_brands")).where(F.size("dropped_brands") > 0)
    return names.join(found, "id").select("id", "company_name", "dropped_brands")


def lookalike_names(spark, tables_dir):
    """Brand tokens in names that a neighbour vetoes, with the look-alike string."""
    inp = Inputs(spark, tables_dir)
    t = _name_tokens(inp, inp.prepared_lexicon)
    toks = F.col("tokens")

    def info(x, i):
        prev, nxt = F.get(toks, i - 1), F.get(toks, i + 1)
        p_nrf, p_single = tk.neighbour_reasons(prev)
        n_nrf, n_single = tk.neighbour_reasons(nxt)
        reasons = F.array_sort(F.array_distinct(F.filter(F.array(
            F.when(p_nrf | n_nrf, F.lit("nrf")), F.when(p_single | n_single, F.lit("single_char"))),
            lambda r: r.isNotNull())))
        look = F.concat(F.when(p_nrf | p_single, prev["word"]).otherwise(F.lit("")), x["word"],
                        F.when(n_nrf | n_single, nxt["word"]).otherwise(F.lit("")))
        vetoed = F.coalesce(x["tag"] == "bn", F.lit(False)) & ~tk.passes_rule(toks, x, i)
        return F.struct((i + 1).alias("pos"), x["word"].alias("brand"), look.alias("lookalike"),
                        reasons.alias("reasons"), vetoed.alias("vetoed"))

    items = F.filter(F.transform(toks, info), lambda s: s["vetoed"])
    return t.select("id", F.inline(items)).drop("vetoed")


def ambiguous_brand_usage(spark, tables_dir):
    """Occurrences of ambiguous brand words per field and how many would pass as brands."""
    from marklink.operators.tokenize import tokenize
    inp = Inputs(spark, tables_dir)
    stacked = rc.stack_texts(inp.text_profiles, ["id"], [(f, F.col(f)) for f in mn.FIELDS])
    t = tokenize(stacked, ["id", "field"], "text", inp.view("trader"))
    amb = inp.word_lists.where(F.col("list_name") == "brand_ambiguous").select("word").distinct()
    toks = F.col("tokens")
    occ = t.select("id", "field", F.inline(F.transform(
        toks, lambda x, i: F.struct(x["word"].alias("word"), tk.passes_rule(toks, x, i).alias("ok")))))
    hits = occ.join(inp.list_side(amb), "word")
    return hits.groupBy("word", "field").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("id").alias("companies"),
        F.sum(F.col("ok").cast("long")).alias("passed"))


def lexicon_coverage(spark, tables_dir):
    """Share of each field's characters covered by lexicon words."""
    inp = Inputs(spark, tables_dir)
    t = inp.profile_tokens
    words = inp.lexicon.select(F.col("word").alias("w")).distinct().withColumn("in_lex", F.lit(True))
    occ = t.select("id", "field", F.explode("tokens").alias("t")).select(
        "id", "field", F.col("t.word").alias("w"))
    covered = (occ.join(inp.list_side(words), "w").groupBy("field")
               .agg(F.sum(F.length("w")).alias("covered_chars")))
    texts = inp.profiles.select("id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in mn.FIELDS])))
    totals = texts.where(F.col("text").isNotNull()).groupBy("field").agg(
        F.count(F.lit(1)).alias("texts"), F.sum(F.length("text")).alias("chars"))
    out = totals.join(covered, "field", "left").withColumn(
        "covered_chars", F.coalesce(F.col("covered_chars"), F.lit(0)).cast("long"))
    return out.select("field", "texts", F.col("chars").cast("long").alias("chars"), "covered_chars",
                      F.when(F.col("chars") > 0, F.col("covered_chars") / F.col("chars")).alias("coverage"))


def word_frequencies(spark, tables_dir):
    """Frequencies of tokens other than punctuation over all profile text: word, tag, occurrences, companies."""
    t = Inputs(spark, tables_dir).profile_tokens
    occ = t.select("id", F.explode("tokens").alias("t")).select("id", "t.word", "t.tag") \
        .where(~F.col("tag").eqNullSafe("w"))
    return occ.groupBy("word", "tag").agg(F.count(F.lit(1)).alias("occurrences"),
                                          F.count_distinct("id").alias("companies"))


def unknown_latin_terms(spark, tables_dir):
    """Latin-script words of over three letters in products and introductions that no lexicon covers.

    Candidates for new brands: word, occurrences, companies using it, and whether products name it.
    """
    inp = Inputs(spark, tables_dir)
    t = inp.profile_tokens.where(F.col("field").isin("products", "company_intro"))
    occ = t.select("id", "field", F.explode("tokens").alias("t")).where(F.col("t.tag") == "nx") \
        .select("id", "field", F.col("t.word").alias("word")).where(F.length("word") > 3)
    return occ.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("id").alias("companies"),
                                   F.bool_or(F.col("field") == "products").alias("in_products"))


# ---------------------------------------------------------------- pipelines

def brand_mentions(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return mn.brand_mentions(inp.text_profiles, inp.prepared_lexicon)


def brand_sellers(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return sl.brand_sellers(inp.text_profiles, inp.prepared_views)


def clause_evidence(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return sl.clause_evidence(inp.text_profiles, inp.view("intro"))


def name_keywords(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return mn.name_keywords(inp.profiles, inp.view("name"))


def segment_profiles(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return mn.segment_profiles(inp.text_profiles, inp.core_lexicon)


def segment_applicant_names(spark, tables_dir):
    """Every loan order with the tokens of its applicant name (punctuation dropped).

    Distinct names are tokenised once and joined back to the orders through the
    ``lookup_join``, so a name held by a tenth of all orders never lands in
    one task.
    """
    inp = Inputs(spark, tables_dir)
    orders = inp.table("loan_order").select("order_id", "company")
    names = mn.segment_names(orders, "company", inp.core_lexicon)
    return ln.lookup_join(orders, names, "company") \
        .select("order_id", "company", "name_words")


# ---------------------------------------------------------------- brand registry

def split_brand_scripts(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return cu.split_brand_scripts(inp.brands, inp.word_lists, small=inp.small_lists)


def screen_candidates(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return cu.screen_candidates(cu.split_brand_scripts(inp.brands, inp.word_lists, small=inp.small_lists), inp.word_lists, inp.small_lists)


def _screened(inp: Inputs) -> DataFrame:
    return cu.screen_candidates(cu.split_brand_scripts(inp.brands, inp.word_lists, small=inp.small_lists), inp.word_lists, inp.small_lists)


def resolve_short_brands(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return cu.resolve_short_brands(_screened(inp), inp.word_tags, inp.word_lists, inp.core_lexicon, inp.small_lists)


def drop_invalid_brands(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    screened = _screened(inp)
    resolved = cu.resolve_short_brands(screened, inp.word_tags, inp.word_lists, inp.core_lexicon, inp.small_lists)
    return cu.drop_invalid_brands(resolved, screened, inp.word_lists, inp.small_lists)


def drop_shared_brands(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return cu.drop_shared_brands(drop_invalid_brands(spark, tables_dir), inp.core, small=inp.small_lists)


def build_brand_dictionary(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return cu.merge_supplement(drop_shared_brands(spark, tables_dir), inp.table("brand_supplement"))


def build_unique_brands(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return cu.unique_brand_words(inp.brands, inp.word_lists, inp.core, inp.small_lists)


def export_brand_lexicon(spark, tables_dir):
    return cu.export_brand_words(build_brand_dictionary(spark, tables_dir))


def supplement_gaps(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return cu.supplement_gaps(inp.table("brand_supplement"), drop_shared_brands(spark, tables_dir), inp.brands)


def shared_brand_words(spark, tables_dir):
    return cu.shared_brand_words(Inputs(spark, tables_dir).brands)


def brand_owner_links(spark, tables_dir):
    """Ownership edges of the company-brand graph: each curated brand word and its owner's profile.

    Owner names of the curated dictionary are normalised and resolved against the
    current profiles as applicant names are (``profile_id`` set when exactly one
    profile matches). ``also_sold_by`` counts other companies that sell the word.
    """
    inp = Inputs(spark, tables_dir)
    curated = build_brand_dictionary(spark, tables_dir).select("brand_id", "company_name", "brand_name").distinct()
    owners = ln.link_names(curated.where(F.col("company_name").isNotNull()), "company_name", inp.profiles)
    linked = curated.join(owners, "company_name", "left").select(
        "brand_id", "brand_name", F.col("company_name").alias("owner_name"), "profile_id",
        F.coalesce("match_count", F.lit(0)).cast("long").alias("match_count"))
    edges = company_brand_edges(spark, tables_dir).select(F.col("id").alias("seller"), F.col("brand").alias("brand_name"))
    sold = (linked.select("brand_name", "profile_id").distinct().join(edges, "brand_name")
            .where(F.col("profile_id").isNull() | (F.col("seller") != F.col("profile_id")))
            .groupBy("brand_name", "profile_id").agg(F.count_distinct("seller").alias("also_sold_by")))
    s = sold.select(F.col("brand_name").alias("_b"), F.col("profile_id").alias("_p"), "also_sold_by")
    cond = (F.col("brand_name") == F.col("_b")) & F.col("profile_id").eqNullSafe(F.col("_p"))
    return (linked.join(s, cond, "left")
            .select("brand_id", "brand_name", "owner_name", "profile_id", "match_count",
                    F.coalesce("also_sold_by", F.lit(0)).cast("long").alias("also_sold_by")))


def brand_name_imitations(spark, tables_dir):
    """Registered names one character away from a listed brand and held by somebody else."""
    inp = Inputs(spark, tables_dir)
    listed = inp.word_lists.where(F.col("list_name").isin("brand_base", "brand_spaced")).select("word")
    return cu.brand_name_imitations(inp.brands, listed)


def registry_to_sellers_views(inp: Inputs, dictionary: DataFrame) -> DataFrame:
    words = dictionary.where(F.col("brand_name").isNotNull()).select(F.col("brand_name").alias("word"))
    return lx.lexicon_views(inp.core, inp.word_lists, brand_words=words, views=sl.VIEWS, small_lists=inp.small_lists)


def registry_to_sellers(spark, tables_dir):
    """Curate the registry, build the lexicon from its words, then find sellers."""
    inp = Inputs(spark, tables_dir)
    views = registry_to_sellers_views(inp, build_brand_dictionary(spark, tables_dir))
    return sl.brand_sellers(inp.text_profiles, PreparedLexicon(views, "view"))


def lexicon_release_impact(spark, tables_dir):
    """What changes if the words of the curated registry replace the brand lists: words, and sellers of each brand."""
    checkpoint_dir(spark)
    inp = Inputs(spark, tables_dir)
    dictionary = build_brand_dictionary(spark, tables_dir).checkpoint()
    listed = inp.word_lists.where(F.col("list_name").isin("brand_base", "brand_spaced")).select("word")
    words = [w.where(F.length("word") > 1).distinct() for w in (listed, dictionary.select(F.col("brand_name").alias("word")))]
    current = lx.lexicon_views(inp.core, inp.word_lists, views=sl.VIEWS, small_lists=inp.small_lists)
    return rs.release_impact(inp.text_profiles, current, registry_to_sellers_views(inp, dictionary), *words)



# ---------------------------------------------------------------- loans

def _orders(inp: Inputs) -> DataFrame:
    return inp.table("loan_order")


def dedupe_loan_orders(spark, tables_dir):
    return ln.dedupe_loan_orders(_orders(Inputs(spark, tables_dir)))


def applicant_profile_link(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return ln.applicant_profile_link(_orders(inp), inp.profiles)


def _applicant_sellers(inp: Inputs, sellers: DataFrame) -> DataFrame:
    link = ln.applicant_profile_link(_orders(inp), inp.profiles, ("apply_time", "amount_cents"))
    per_profile = sellers.select(F.col("id").alias("profile_id"), "sell_brands")
    return ln.lookup_join(link.where("profile_id is not null"), per_profile, "profile_id", how="inner").select(
        "order_id", "profile_id", "apply_time", "amount_cents", "sell_brands")


def applicant_seller_brands(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    return _applicant_sellers(inp, sl.brand_sellers(inp.text_profiles, inp.prepared_views))


def applicant_brand_exposure(spark, tables_dir):
    """Orders, applicants and amounts per brand sold by linked applicants.

    Each (order, brand) pair is unique, so plain counts and sums are exact and
    combine map-side.
    """
    rows = applicant_seller_brands(spark, tables_dir)
    per_brand = rows.select("order_id", "profile_id", "amount_cents", F.explode("sell_brands").alias("brand"))
    return per_brand.groupBy("brand").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("profile_id").alias("applicants"),
        F.sum("amount_cents").alias("amount_cents"))


def applicant_daily_orders(spark, tables_dir):
    return ln.applicant_daily_orders(_orders(Inputs(spark, tables_dir)))


def approx_daily_applicants(spark, tables_dir):
    return ln.approx_daily_applicants(_orders(Inputs(spark, tables_dir)))


def top_applicants(spark, tables_dir):
    return ln.top_applicants(_orders(Inputs(spark, tables_dir)))


def trader_approval_rates(spark, tables_dir):
    inp = Inputs(spark, tables_dir)
    link = ln.applicant_profile_link(_orders(inp), inp.profiles, ("status",))
    return ln.trader_approval_rates(link, trader_flags(spark, tables_dir))


def loan_order_features(spark, tables_dir):
    """What was known about the applicant when each loan order came in."""
    inp = Inputs(spark, tables_dir)
    versions = hs.version_sellers(inp.table("company_profile"), inp.prepared_views)
    return ln.loan_order_features(_orders(inp), inp.profiles, versions)


# ---------------------------------------------------------------- seller graph

def company_brand_edges(spark, tables_dir):
    return gr.company_brand_edges(brand_sellers(spark, tables_dir))


def brand_seller_counts(spark, tables_dir):
    return gr.brand_seller_counts(company_brand_edges(spark, tables_dir))


def approx_distinct_sellers(spark, tables_dir):
    return gr.approx_distinct_sellers(company_brand_edges(spark, tables_dir))


def brand_cooccurrence(spark, tables_dir):
    return gr.brand_cooccurrence(brand_sellers(spark, tables_dir))


def company_brand_components(spark, tables_dir):
    return gr.connected_components(company_brand_edges(spark, tables_dir))


def related_companies(spark, tables_dir):
    """The ten companies most related to each seller by the brands both sell."""
    return rl.related_companies(brand_sellers(spark, tables_dir))


def seller_brand_history(spark, tables_dir, store=None):
    """Since when and until when each company sold each brand, from ``store`` brought up to date; a new store by default."""
    from marklink.plans import snapshots as sn
    inp = Inputs(spark, tables_dir)
    store = store or _stream_folder(spark, "seller-history")
    sn.update(inp.table("company_profile"), inp.prepared_views, store)
    return hs.seller_brand_history(hs.in_force(sn.read(spark, store)))


def confirmed_sellers(spark, tables_dir):
    """For each company and brand, whether its profile claims to sell it and which product listings show it."""
    inp = Inputs(spark, tables_dir)
    return sl.confirmed_sellers(company_brand_edges(spark, tables_dir), inp.table("product_listing"), inp.view("products"))


def brand_rank(spark, tables_dir):
    return gr.pagerank(brand_cooccurrence(spark, tables_dir))


def approx_top_brands(spark, tables_dir, share: float = 0.0015, tracked: int = 30_000):
    """Brands with at least ``share`` of all recognised brand mentions, in one pass.

    A sketch of ``tracked`` items counts to within about 3.5 / ``tracked`` of all mentions, so
    a share of 0.15% reports every brand above 0.2% and none below 0.1%.
    """
    mentions = recognise_brands(spark, tables_dir).select(F.explode("brands").alias("brand"))
    found = mentions.agg(F.expr(f"approx_top_k(brand, {int(1 / share) + 1}, {tracked})").alias("top"),
                         F.count(F.lit(1)).alias("total"))
    return found.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * share) \
        .select(F.col("item").alias("brand"), F.col("count").alias("mentions_approx"))


def approx_intro_length_quantiles(spark, tables_dir, accuracy: int = 10_000):
    """Approximate introduction-length quantiles (rank error about 1/accuracy) and the maximum."""
    p = Inputs(spark, tables_dir).profiles.where(F.col("company_intro").isNotNull())
    qs = [0.5, 0.9, 0.99, 0.999]
    lens = p.select(F.length("company_intro").alias("n"))
    agg = lens.agg(F.percentile_approx("n", qs, accuracy).alias("v"), F.max("n").alias("max_length"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("length"))),
                      "max_length").select(F.col("q").cast("double"), F.col("length").cast("long"),
                                           F.col("max_length").cast("long"))


# ---------------------------------------------------------------- streams

def _stream_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one stream run under the shared checkpoint folder."""
    import uuid
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def _stream_source(tables_dir: str, name: str) -> str:
    """A table as a streaming source, be it one file or a folder of part files.

    Streams take one file only by a pattern, so the name stands in braces.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def stream_seller_brands(spark, tables_dir):
    """Run the seller stream over the profile table until it is consumed; return the sink."""
    from marklink.streaming import sellers as ss
    inp = Inputs(spark, tables_dir)
    folder = _stream_folder(spark, "sellers")
    query = ss.start_seller_stream(spark, _stream_source(tables_dir, "company_profile"), inp.prepared_views,
                                   f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    return ss.current_sellers(spark, f"{folder}/sink")


def stream_applicant_counts(spark, tables_dir):
    """Run the hourly loan-count stream over the order table; return the sink."""
    from marklink.streaming import applicants as sa
    folder = _stream_folder(spark, "applicants")
    query = sa.start_applicant_stream(spark, _stream_source(tables_dir, "loan_order"), f"{folder}/sink", f"{folder}/checkpoint")
    query.awaitTermination()
    return sa.current_counts(spark, f"{folder}/sink")


def upsert_seller_brands(spark, tables_dir, store=None):
    """Bring the seller table in ``store`` up to date with the profile table; a new store by default."""
    from marklink.plans.incremental import upsert_seller_brands as upsert
    inp = Inputs(spark, tables_dir)
    return upsert(inp.table("company_profile"), inp.prepared_views, store or _stream_folder(spark, "seller-store"))


# ---------------------------------------------------------------- similarity and learning

def near_duplicate_intros(spark, tables_dir):
    from marklink.operators.similarity import near_duplicates
    p = Inputs(spark, tables_dir).text_profiles.where(F.col("company_intro").isNotNull())
    return near_duplicates(p, "id", "company_intro", threshold=0.8, k=5, min_length=50)


def duplicate_intro_groups(spark, tables_dir):
    """Groups of companies whose introductions are near copies of each other."""
    from marklink.operators.similarity import near_duplicate_groups
    p = Inputs(spark, tables_dir).text_profiles.where(F.col("company_intro").isNotNull())
    return near_duplicate_groups(p, "id", "company_intro", threshold=0.8, k=5, min_length=50)


def recognise_person_names(spark, tables_dir):
    """Personal names in the texts with text_id % 5 = 0, found by a model of the other, marked texts."""
    from marklink.operators import names as nm
    texts = nm.labelled_texts(Inputs(spark, tables_dir).table("person_label"))
    test = F.col("text_id") % 5 == 0
    return nm.find_names(nm.train(texts.where(~test)), texts.where(test)).select("text_id", F.inline("names"))


def _ambiguous_occurrences(inp: Inputs) -> DataFrame:
    from marklink.operators import classifier as cl
    from marklink.operators.tokenize import tokenize
    stacked = rc.stack_texts(inp.text_profiles, ["id"], [(f, F.col(f)) for f in ("description", "company_intro", "products")])
    toks = tokenize(stacked, ["id", "field"], "text", inp.view("trader"))
    words = inp.word_lists.where(F.col("list_name") == "brand_ambiguous").select("word")
    return cl.occurrences(toks, words, inp.small_lists)


def brand_mention_classifier(spark, tables_dir):
    """Train on labelled items of companies with id % 5 != 0; score the others."""
    from marklink.operators import classifier as cl
    inp = Inputs(spark, tables_dir)
    items = cl.labelled_items(inp.table("mention_label"))
    occ = _ambiguous_occurrences(inp)
    test = F.col("company_id") % 5 == 0
    model = cl.train(items.where(~test), occ)
    rows = cl.item_features(items.where(test), occ)
    return cl.score(model, rows, ["company_id", "field", "word"]).select(
        "company_id", "field", "word", "probability", "predicted")


def score_ambiguous_mentions(spark, tables_dir):
    """Brand-use probability of every occurrence of an ambiguous word in the profiles."""
    from marklink.operators import classifier as cl
    inp = Inputs(spark, tables_dir)
    items = cl.labelled_items(inp.table("mention_label"))
    occ = _ambiguous_occurrences(inp)
    model = cl.train(items, occ)
    return cl.score(model, occ, ["id", "field", "pos", "word"]).select(
        "id", "field", "pos", "word", "probability", "predicted")


def new_brand_discovery(spark, tables_dir, min_companies: int = 1):
    """Registry brand names on no brand list that profiles sell, as candidates for the lists.

    After a selling cue token, or at the start of a product-list item, the run of
    tokens no lexicon word covers (tags ``x``/``nx``) is where an unlisted brand
    shows up (销售X涂料, X手机). The first tokens of such a run, one or more, are a
    candidate if together they equal a registry name (or a script run of one)
    absent from all brand lists; candidates are
    counted per company, with the noun that follows the run when there is one.
    """
    inp = Inputs(spark, tables_dir)
    toks = inp.profile_tokens.where(F.col("field").isin("description", "company_intro", "products"))
    cues = sorted(set(SHORT_CUES) | set(LONG_CUES))
    t = F.col("tokens")
    run_type = "struct<go:boolean,s:string,starts:array<string>,stop:string>"
    listed = inp.word_lists.where(F.col("list_name").startswith("brand_") | (F.col("list_name") == "name_context")) \
        .select(F.col("word").alias("candidate")).distinct()
    registry = cu.split_brand_scripts(inp.brands, inp.word_lists, small=inp.small_lists) \
        .select(F.col("candidate")).unionByName(inp.brands.select(F.col("name").alias("candidate"))) \
        .where(F.length("candidate") >= 2).distinct().join(listed, "candidate", "left_anti")
    longest = registry.agg(F.max(F.length("candidate"))).first()[0] or 0

    def run_after(i):
        window = F.slice(t, i + 2, longest + 1)  # a longer run can't open with a registry name past this
        init = F.struct(F.lit(True).alias("go"), F.lit("").alias("s"), F.array().cast("array<string>").alias("starts"),
                        F.lit(None).cast("string").alias("stop"))

        def step(acc, x):
            unknown = x["tag"].isin("x", "nx")
            return (F.when(acc["go"] & unknown,
                           F.struct(F.lit(True).alias("go"), F.concat(acc["s"], x["word"]).alias("s"),
                                    F.array_append(acc["starts"], F.concat(acc["s"], x["word"])).alias("starts"),
                                    acc["stop"].alias("stop")))
                    .when(acc["go"], F.struct(F.lit(False).alias("go"), acc["s"].alias("s"), acc["starts"].alias("starts"),
                                              x["word"].alias("stop")))
                    .otherwise(acc))
        return F.aggregate(window, init.cast(run_type), step)

    # A selling context: a cue token anywhere, or an item start in a product list.
    in_products = F.col("field") == "products"
    start = F.when(in_products, F.array(run_after(F.lit(-1)))).otherwise(F.array().cast(f"array<{run_type}>"))
    after = F.transform(t, lambda x, i: F.when(x["word"].isin(*cues) | (in_products & (x["tag"] == "w")),
                                               run_after(i)))
    runs = F.filter(F.concat(start, after), lambda r: r.isNotNull() & (F.length(r["s"]) >= 2))
    prefixes = F.flatten(F.transform(runs, lambda r: F.transform(
        r["starts"], lambda s: F.struct(s.alias("candidate"), r["stop"].alias("followed_by")))))
    cands = toks.select("id", F.inline(prefixes))
    hits = cands.join(registry, "candidate", "left_semi")
    return (hits.groupBy("candidate").agg(
        F.count_distinct("id").alias("companies"), F.count(F.lit(1)).alias("occurrences"),
        F.array_sort(F.collect_set("followed_by")).alias("followed_by"))
        .where(F.col("companies") >= min_companies))


def listing_brand_discovery(spark, tables_dir):
    """Words in product titles that are used like brands but that no dictionary or brand list holds.

    Unlike :func:`new_brand_discovery` this needs no registry, so unregistered brands are found, too.
    """
    from marklink.operators.phrases import unlisted_brands
    inp = Inputs(spark, tables_dir)
    titles = inp.table("product_listing").select("listing_id", F.col("title").alias("text")).distinct()
    return unlisted_brands(titles, inp.lexicon)


def statistical_tokenize(spark, tables_dir):
    """Every profile field as the most probable succession of words, by word and word-pair statistics."""
    from marklink.operators.segment import segment_by_word_pairs
    from marklink.sources.dictionaries import load_word_pairs
    inp = Inputs(spark, tables_dir)
    stacked = rc.stack_texts(inp.text_profiles, ["id"], [(f, F.col(f)) for f in mn.FIELDS])
    return segment_by_word_pairs(stacked, ["id", "field"], "text", inp.prepared_lexicon,
                                 load_word_pairs(inp.table("core_bigram")))
