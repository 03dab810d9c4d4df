"""Curating a raw brand registry into brand words safe to use in the lexicon.

Each registry name is split into script runs, screened against block and allow
lists, short Han brands are resolved against the owner's name, invalid words
are dropped, and words registered by many owners are removed. All list lookups
are joins to small list tables; ownership counts are grouped aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marklink.operators.tokenize import PreparedLexicon, tokenize
from marklink.sources.dictionaries import ENTRIES_CTE
from marklink.rules import HAN_CLASS, HAN_RUN, NAMED_ENTITY_TAGS, OTHER_RUN, PUNCT_TAG

LIST_BROADCAST_LIMIT = 1_000_000
CANDIDATE_COLUMNS = ["brand_id", "company_name", "pos", "kind", "candidate"]


def with_membership(df: DataFrame, col: str, words: DataFrame, flag: str,
                    small: bool | None = None) -> DataFrame:
    """Add boolean ``flag``: whether ``df[col]`` is one of ``words`` (a ``word`` column).

    ``small`` says whether ``words`` was checked to hold at most
    ``LIST_BROADCAST_LIMIT`` rows; it is then broadcast, otherwise joined by
    shuffle. ``None`` checks it here.
    """
    distinct = words.select(F.col("word").alias("_mw")).distinct().withColumn(flag, F.lit(True))
    if small is None:
        small = distinct.count() <= LIST_BROADCAST_LIMIT
    side = F.broadcast(distinct) if small else distinct
    return (df.join(side, F.col(col) == F.col("_mw"), "left")
            .drop("_mw").withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def _list(word_lists: DataFrame, *names: str) -> DataFrame:
    return word_lists.where(F.col("list_name").isin(*names)).select("word")


def split_brand_scripts(brands: DataFrame, word_lists: DataFrame,
                        han_run: str = HAN_RUN, other_run: str = OTHER_RUN,
                        small: bool | None = True) -> DataFrame:
    """One candidate per Han run, then per non-Han run, of every named registry row.

    Names on the ``keep_whole`` list pass as one ``whole`` candidate. ``pos``
    numbers a row's candidates from 1.
    """
    named = brands.where(F.col("name").isNotNull()).select(
        F.col("id").alias("brand_id"), "company_name", "name")
    flagged = with_membership(named, "name", _list(word_lists, "keep_whole"), "_whole", small)

    def runs(pattern: str, kind: str):
        return F.transform(F.regexp_extract_all(F.col("name"), F.lit(pattern), 0),
                           lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("candidate")))

    whole = F.array(F.struct(F.lit("whole").alias("kind"), F.col("name").alias("candidate")))
    cands = F.when(F.col("_whole"), whole).otherwise(F.concat(runs(han_run, "han"), runs(other_run, "other")))
    return (flagged.select("brand_id", "company_name", F.posexplode(cands).alias("pos0", "c"))
            .select("brand_id", "company_name", (F.col("pos0") + 1).alias("pos"),
                    F.col("c.kind").alias("kind"), F.col("c.candidate").alias("candidate")))


def screen_candidates(cands: DataFrame, word_lists: DataFrame, small: bool | None = True) -> DataFrame:
    """Drop blocked Han runs and short or blocked non-Han runs; keep whole names."""
    x = with_membership(cands, "candidate", _list(word_lists, "block_han", "block_internet"), "_bh", small)
    x = with_membership(x, "candidate", _list(word_lists, "short_other"), "_so", small)
    x = with_membership(x, "candidate", _list(word_lists, "block_other"), "_bo", small)
    kind = F.col("kind")
    keep = ((kind == "whole")
            | ((kind == "han") & ~F.col("_bh"))
            | ((kind == "other") & ((F.length("candidate") > 3) | F.col("_so")) & ~F.col("_bo")))
    return x.where(keep).select(*CANDIDATE_COLUMNS)


def resolve_short_brands(screened: DataFrame, word_tags: DataFrame, word_lists: DataFrame,
                         core_lexicon: DataFrame | PreparedLexicon, small: bool | None = True) -> DataFrame:
    """Keep, drop or extend Han candidates using the owner's company name.

    ``word_tags`` is ``lookup_word_tags`` over the core dictionary. For candidate b,
    the first rule that matches decides: shorter than 2 drop; longer than 2 keep;
    not a core word drop; on ``short_han`` or tagged nz/ntc and inside the owner
    name keep; inside the owner name with a following first token not tagged ``w``:
    b plus that token, and the registry row is changed from here on; else drop.
    """
    han = screened.where(F.col("kind") == "han").drop("kind")
    tags = word_tags.select(F.col("word").alias("_tw"), F.col("tags").alias("_tags"),
                            F.col("is_normal_word").alias("_core"))
    x = han.join(F.broadcast(tags) if small else tags, F.col("candidate") == F.col("_tw"), "left").drop("_tw")
    x = with_membership(x, "candidate", _list(word_lists, "short_han"), "_sh", small)
    b = F.col("candidate")
    at = F.coalesce(F.instr(F.col("company_name"), b), F.lit(0))
    inside = at > 0
    x = x.withColumn("_tail", F.when((F.length(b) == 2) & F.coalesce(F.col("_core"), F.lit(False)) & inside,
                                     F.expr("substring(company_name, instr(company_name, candidate) + 2)")))
    tails = x.select(F.col("_tail").alias("tail")).where(F.col("tail").isNotNull()).distinct()
    first = tokenize(tails, ["tail"], "tail", core_lexicon) \
        .select(F.col("tail").alias("_t"), F.get(F.col("tokens"), 0).alias("_first"))
    x = x.join(first, F.col("_tail") == F.col("_t"), "left")

    named_entity = F.coalesce(F.exists(F.col("_tags"), lambda t: t["tag"].isin(*NAMED_ENTITY_TAGS)), F.lit(False))
    extend = F.col("_first").isNotNull() & ~F.coalesce(F.col("_first.tag") == PUNCT_TAG, F.lit(False))
    core_word = F.coalesce(F.col("_core"), F.lit(False))
    decision = (F.when(F.length(b) < 2, F.lit(None))
                .when(F.length(b) > 2, F.struct(b.alias("w"), F.lit(False).alias("c")))
                .when(~core_word, F.lit(None))
                .when(F.col("_sh") | (named_entity & inside), F.struct(b.alias("w"), F.lit(False).alias("c")))
                .when(inside & extend, F.struct(F.concat(b, F.col("_first.word")).alias("w"), F.lit(True).alias("c"))))
    decided = x.select("brand_id", "company_name", "pos", decision.alias("d")).where(F.col("d").isNotNull())
    running = F.max(F.col("d.c").cast("int")).over(Window.partitionBy("brand_id").orderBy("pos")) == 1
    return decided.select("brand_id", "company_name", "pos", F.col("d.w").alias("brand_name"),
                          running.alias("is_change"))


def drop_invalid_brands(resolved: DataFrame, screened: DataFrame, word_lists: DataFrame,
                        small: bool | None = True) -> DataFrame:
    """Combine resolved Han words with other and whole candidates, then drop invalid words.

    An ``other`` row is changed when any Han candidate of its registry row was;
    a ``whole`` row never is. Dropped: words on ``block_han``, all ASCII digits, or
    exactly two ASCII letters or digits.
    """
    changed = resolved.groupBy("brand_id").agg(F.max(F.col("is_change").cast("int")).alias("_chg"))
    rest = screened.where(F.col("kind").isin("other", "whole")).join(changed, "brand_id", "left").select(
        "brand_id", "company_name", "pos", F.col("candidate").alias("brand_name"),
        ((F.col("kind") == "other") & F.coalesce(F.col("_chg") == 1, F.lit(False))).alias("is_change"))
    allrows = resolved.unionByName(rest)
    flagged = with_membership(allrows, "brand_name", _list(word_lists, "block_han"), "_blocked", small)
    valid = ~F.col("_blocked") & ~F.col("brand_name").rlike(r"\A[0-9]+\z") \
        & ~F.col("brand_name").rlike(r"\A[A-Za-z0-9]{2}\z")
    return flagged.where(valid).select("brand_id", "company_name", "pos", "brand_name", "is_change")


def with_core_flag(df: DataFrame, col: str, core: DataFrame, flag: str = "is_normal_word",
                   small: bool | None = True) -> DataFrame:
    return with_membership(df, col, core.select("word"), flag, small)


def drop_shared_brands(valid: DataFrame, core: DataFrame, max_owners: int = 2,
                       small: bool | None = True) -> DataFrame:
    """Keep words whose distinct owners (NULL counts as one) are at most ``max_owners``."""
    flagged = with_core_flag(valid, "brand_name", core, small=small)
    owners = (flagged.groupBy("brand_name")
              .agg(F.count_distinct(F.struct("company_name")).alias("_owners"))
              .where(F.col("_owners") <= max_owners).select("brand_name"))
    return (flagged.join(owners, "brand_name", "left_semi")
            .select("brand_id", "company_name", "brand_name", "is_normal_word", "is_change").distinct())


def merge_supplement(curated: DataFrame, supplement: DataFrame) -> DataFrame:
    """Add manual brand words (not normal words, changed) and keep distinct rows."""
    manual = supplement.select("brand_id", "company_name", F.col("brand_supplement_name").alias("brand_name"),
                               F.lit(False).alias("is_normal_word"), F.lit(True).alias("is_change"))
    return curated.unionByName(manual).distinct()


def unique_brand_words(brands: DataFrame, word_lists: DataFrame, core: DataFrame,
                       small: bool | None = True) -> DataFrame:
    """Simpler curation: runs longer than one character held by exactly one brand id."""
    cands = split_brand_scripts(brands, word_lists, han_run=f"[{HAN_CLASS}]+", other_run=OTHER_RUN, small=small)
    x = with_membership(cands, "candidate", _list(word_lists, "block_han"), "_blocked", small)
    kept = x.where((F.length("candidate") > 1) & ~F.col("_blocked")
                   & ~F.col("candidate").rlike(r"\A[0-9]+\z")
                   & ~F.col("candidate").rlike(r"\A[A-Za-z0-9]{2}\z")) \
        .select("brand_id", "company_name", F.col("candidate").alias("brand_name"))
    kept = with_core_flag(kept, "brand_name", core, small=small)
    single = (kept.groupBy("brand_name").agg(F.count_distinct("brand_id").alias("_ids"))
              .where(F.col("_ids") == 1).select("brand_name"))
    return (kept.join(single, "brand_name", "left_semi")
            .select("brand_id", "company_name", "brand_name", "is_normal_word").distinct())


def ranked_words(words: DataFrame, word_col: str, group_col: str, out_col: str = "position") -> DataFrame:
    """1-based rank of each word within its group, ascending, computed without one big task.

    Words are numbered among those with the same first two characters; the words with smaller
    first characters are counted once for each such start and added.
    """
    started = words.withColumn("_start", F.substring(word_col, 1, 2))
    before = Window.partitionBy(group_col).orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = started.groupBy(group_col, "_start").agg(F.count(F.lit(1)).alias("_n")) \
        .select(group_col, "_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(group_col, "_start").orderBy(word_col))
    return started.withColumn("_local", local).join(offsets, [group_col, "_start"]) \
        .select(*words.columns, (F.col("_before") + F.col("_local")).cast("int").alias(out_col))


def export_brand_words(dictionary: DataFrame) -> DataFrame:
    """Distinct curated words with ``has_space`` and their sorted position per kind."""
    words = (dictionary.where(F.col("brand_name").isNotNull()).select("brand_name").distinct()
             .withColumn("has_space", F.col("brand_name").contains(" ")))
    return ranked_words(words, "brand_name", "has_space")


def supplement_gaps(supplement: DataFrame, curated: DataFrame, brands: DataFrame) -> DataFrame:
    """Per distinct supplement pair: found by curation, for this id, id known, row count."""
    pairs = supplement.groupBy("brand_id", "brand_supplement_name").agg(F.count(F.lit(1)).alias("rows"))
    words = curated.select(F.col("brand_name").alias("brand_supplement_name")).distinct() \
        .withColumn("computed", F.lit(True))
    same = curated.select("brand_id", F.col("brand_name").alias("brand_supplement_name")).distinct() \
        .withColumn("same_brand", F.lit(True))
    ids = brands.select(F.col("id").alias("brand_id")).distinct().withColumn("known_id", F.lit(True))
    out = (pairs.join(words, "brand_supplement_name", "left")
           .join(same, ["brand_id", "brand_supplement_name"], "left")
           .join(ids, "brand_id", "left"))
    return out.select("brand_id", "brand_supplement_name",
                      *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("computed", "same_brand", "known_id")],
                      "rows")


def shared_brand_words(brands: DataFrame) -> DataFrame:
    """Raw names registered by two or more distinct owners (NULL counts as one)."""
    return (brands.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count_distinct(F.struct("company_name")).alias("owners"),
        F.count_distinct("id").alias("brand_ids"),
        F.max(F.col("company_name").isNull()).alias("null_owner"))
        .where(F.col("owners") >= 2))


# DuckDB reference SQL over the raw registry and word lists.
SHARED_BRAND_WORDS_SQL = """
SELECT name, count(DISTINCT company_name) + max(CASE WHEN company_name IS NULL THEN 1 ELSE 0 END) AS owners,
       count(DISTINCT id) AS brand_ids, bool_or(company_name IS NULL) AS null_owner
FROM brand WHERE name IS NOT NULL GROUP BY name
HAVING count(DISTINCT company_name) + max(CASE WHEN company_name IS NULL THEN 1 ELSE 0 END) >= 2
"""

SPLIT_BRAND_SCRIPTS_SQL = ENTRIES_CTE + f"""
, named AS (
  SELECT b.id AS brand_id, b.company_name, b.name, k.word IS NOT NULL AS whole
  FROM brand b LEFT JOIN (SELECT DISTINCT word FROM word_entries WHERE list_name = 'keep_whole') k
    ON b.name = k.word
  WHERE b.name IS NOT NULL),
cands AS (
  SELECT brand_id, company_name,
         CASE WHEN whole THEN [{{'kind': 'whole', 'candidate': name}}]
              ELSE list_concat(
                list_transform(regexp_extract_all(name, '{HAN_RUN}'), lambda x: {{'kind': 'han', 'candidate': x}}),
                list_transform(regexp_extract_all(name, '{OTHER_RUN}'), lambda x: {{'kind': 'other', 'candidate': x}}))
         END AS c
  FROM named)
SELECT brand_id, company_name, CAST(pos AS INTEGER) AS pos, kind, candidate
FROM (SELECT brand_id, company_name,
             unnest(list_transform(c, lambda x, i: {{'pos': i, 'kind': x.kind, 'candidate': x.candidate}}),
                    recursive := true)
      FROM cands)
"""

SCREEN_CANDIDATES_SQL = ENTRIES_CTE + f"""
SELECT * FROM ({SPLIT_BRAND_SCRIPTS_SQL}) s
WHERE kind = 'whole'
   OR (kind = 'han' AND candidate NOT IN (SELECT word FROM word_entries
                                          WHERE list_name IN ('block_han', 'block_internet')))
   OR (kind = 'other'
       AND (length(candidate) > 3 OR candidate IN (SELECT word FROM word_entries WHERE list_name = 'short_other'))
       AND candidate NOT IN (SELECT word FROM word_entries WHERE list_name = 'block_other'))
"""

BUILD_UNIQUE_BRANDS_SQL = ENTRIES_CTE + f"""
, named AS (
  SELECT b.id AS brand_id, b.company_name, b.name,
         b.name IN (SELECT word FROM word_entries WHERE list_name = 'keep_whole') AS whole
  FROM brand b WHERE b.name IS NOT NULL),
cands AS (
  SELECT brand_id, company_name,
         unnest(CASE WHEN whole THEN [name]
                     ELSE list_concat(regexp_extract_all(name, '[{HAN_CLASS}]+'),
                                      regexp_extract_all(name, '{OTHER_RUN}')) END) AS brand_name
  FROM named),
kept AS (
  SELECT * FROM cands
  WHERE length(brand_name) > 1
    AND brand_name NOT IN (SELECT word FROM word_entries WHERE list_name = 'block_han')
    AND NOT regexp_full_match(brand_name, '[0-9]+')
    AND NOT regexp_full_match(brand_name, '[A-Za-z0-9]{{2}}')),
single AS (SELECT brand_name FROM kept GROUP BY brand_name HAVING count(DISTINCT brand_id) = 1)
SELECT DISTINCT brand_id, company_name, brand_name,
       brand_name IN (SELECT word FROM core_entries) AS is_normal_word
FROM kept WHERE brand_name IN (SELECT brand_name FROM single)
"""

LOOKUP_WORD_TAGS_SQL = ENTRIES_CTE + """
, names AS (SELECT DISTINCT name AS word FROM brand WHERE name IS NOT NULL),
rows AS (SELECT n.word, c.line_no, c.tags FROM names n LEFT JOIN core_entries c ON c.word = n.word)
SELECT word,
       coalesce(flatten(list(tags ORDER BY line_no) FILTER (WHERE line_no IS NOT NULL)), []) AS tags,
       count(line_no) > 0 AS is_normal_word
FROM rows GROUP BY word
"""


def _one_off_keys(word):
    """The word and every string that deleting one of its characters gives; words one edit apart have one in common."""
    return F.array_distinct(F.concat(F.array(word), F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))))


def brand_name_imitations(brands: DataFrame, listed: DataFrame) -> DataFrame:
    """Registered names one character away from a listed brand: ``name, brand, owners``.

    ``listed`` holds the brands (``word``). Case and outer white space are ignored when comparing, and so are names and
    brands of one or two characters. ``owners`` counts the companies that hold the name but not the brand itself; there is at least one.
    """
    words = listed.where(F.length("word") > 2).select(F.col("word").alias("brand")).distinct()
    held = brands.select(F.regexp_replace("name", r"(?U)^\s+|\s+$", "").alias("name"), F.col("company_name").alias("owner")) \
        .where("name is not null and owner is not null").distinct()
    names = held.where(F.length("name") > 2).select("name").distinct().join(words, F.col("name") == F.col("brand"), "left_anti")

    def keyed(df: DataFrame, col: str) -> DataFrame:
        forms = df.select(F.lower(col).alias(f"{col}_form")).distinct()
        return forms.select(f"{col}_form", F.explode(_one_off_keys(F.col(f"{col}_form"))).alias("key"))

    close = keyed(names, "name").join(keyed(words, "brand"), "key").where(F.levenshtein("name_form", "brand_form") == 1) \
        .select("name_form", "brand_form").distinct()
    pairs = names.withColumn("name_form", F.lower("name")).join(close, "name_form") \
        .join(words.withColumn("brand_form", F.lower("brand")), "brand_form").select("name", "brand")
    own = held.select(F.col("name").alias("brand"), "owner")
    return pairs.join(held, "name").join(own, ["brand", "owner"], "left_anti") \
        .groupBy("name", "brand").agg(F.count(F.lit(1)).alias("owners"))
