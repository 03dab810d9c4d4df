"""Layered lexicons: composing dictionary layers and per-field lexicon views.

A lexicon is a DataFrame ``word, tag, freq, layer`` with one row per word (per
view). Layers rise in precedence: 1 core dictionary, 2 places, 3 brands,
4 masking company names. Within a layer the higher frequency wins, then the
smaller tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.rules import BRAND_TAG, CUSTOM_FREQ
from marklink.sources.dictionaries import ENTRIES_CTE

CORE, PLACE, BRAND, MASK = 1, 2, 3, 4

VIEWS = ("plain", "products", "trader", "other_desc", "intro", "name")


def core_layer(core: DataFrame) -> DataFrame:
    """Core dictionary rows as layer-1 entries: first tag and freq, or (NULL, 0)."""
    first = F.get(F.col("tags"), 0)
    return core.select(
        "word",
        first["tag"].alias("tag"),
        F.coalesce(first["freq"], F.lit(0)).cast("bigint").alias("freq"),
        F.lit(CORE).alias("layer"),
    )


def list_layer(word_lists: DataFrame, names: tuple[str, ...], tag: str, layer: int,
               min_length: int = 1) -> DataFrame:
    return (word_lists.where(F.col("list_name").isin(*names))
            .where(F.length("word") >= min_length)
            .select("word", F.lit(tag).alias("tag"),
                    F.lit(CUSTOM_FREQ).cast("bigint").alias("freq"), F.lit(layer).alias("layer")))


def lexicon_layers(core: DataFrame, word_lists: DataFrame,
                   brand_words: DataFrame | None = None) -> DataFrame:
    """All layer entries before resolution.

    ``brand_words`` (a ``word`` column) replaces the brand lists as the brand layer,
    for example with the output of the brand-dictionary job.
    """
    if brand_words is None:
        brands = list_layer(word_lists, ("brand_base", "brand_spaced"), BRAND_TAG, BRAND, 2)
    else:
        brands = (brand_words.where(F.length("word") >= 2).select("word").distinct()
                  .select("word", F.lit(BRAND_TAG).alias("tag"),
                          F.lit(CUSTOM_FREQ).cast("bigint").alias("freq"), F.lit(BRAND).alias("layer")))
    return (core_layer(core)
            .unionByName(list_layer(word_lists, ("place",), "ns", PLACE))
            .unionByName(brands)
            .unionByName(list_layer(word_lists, ("company_masking",), "cn", MASK)))


def resolve(entries: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One entry per word (and key): highest layer, then higher freq, then smaller tag."""
    order = F.struct(-F.col("layer"), -F.col("freq"), F.col("tag").isNull(), F.col("tag"))
    best = F.min_by(F.struct("tag", "freq", "layer"), order).alias("best")
    return (entries.where(F.length("word") > 0)
            .groupBy(*keys, "word").agg(best)
            .select(*keys, "word", "best.tag", "best.freq", "best.layer"))


def compose_lexicon(core: DataFrame, word_lists: DataFrame,
                    brand_words: DataFrame | None = None) -> DataFrame:
    """Merge core, place, brand and masking layers into one entry per word."""
    return resolve(lexicon_layers(core, word_lists, brand_words))


def core_lexicon(core: DataFrame) -> DataFrame:
    """The core-dictionary layer alone, resolved to one entry per word."""
    return resolve(core_layer(core))


def _short_list(word_lists: DataFrame, name: str) -> DataFrame:
    return word_lists.where((F.col("list_name") == name) & (F.length("word") >= 2)) \
        .select("word").distinct()


def lexicon_views(core: DataFrame, word_lists: DataFrame,
                  brand_words: DataFrame | None = None,
                  views: tuple[str, ...] = VIEWS, small_lists: bool = True,
                  withheld: DataFrame | None = None) -> DataFrame:
    """The lexicon each field context sees: ``view, word, tag, freq, layer``.

    ``A`` is the ambiguous brands minus the name-context words and ``N`` the
    name-context words. Adding a word adds a brand entry to layer 3; removing one
    drops its layer 2-4 entries, so a core entry survives.

    plain = base; products = base + A; trader = base + A + N; other_desc = base + A;
    intro = base without A and N; name = base + N.

    Each entry carries the list of views it belongs to and is exploded once, so
    all views are resolved by a single aggregation. ``small_lists`` says whether
    the word lists passed a size check, so the withheld words may be broadcast.
    ``withheld`` (a ``word`` column, for example the high-ambiguity list) loses its
    layer 2-4 entries in every view.
    """
    base = lexicon_layers(core, word_lists, brand_words)
    n_words = _short_list(word_lists, "name_context")
    a_words = _short_list(word_lists, "brand_ambiguous").join(n_words, "word", "left_anti")
    removed = a_words.unionByName(n_words).distinct().withColumn("_removed", F.lit(True))

    def arr(names):
        return F.array(*[F.lit(v) for v in views if v in names])

    keep_everywhere = arr([v for v in views if v != "intro"])
    if withheld is not None:
        dropped = withheld.select("word").distinct().withColumn("_gone", F.lit(True))
        base = (base.join(F.broadcast(dropped) if small_lists else dropped, "word", "left")
                .where(F.col("_gone").isNull() | (F.col("layer") == CORE)).drop("_gone"))
    base_views = (base.join(F.broadcast(removed) if small_lists else removed, "word", "left")
                  .withColumn("_views", F.when(F.col("_removed").isNull() | (F.col("layer") == CORE),
                                               arr(views)).otherwise(keep_everywhere))
                  .drop("_removed"))

    def added(words: DataFrame, names) -> DataFrame:
        return words.select("word", F.lit(BRAND_TAG).alias("tag"), F.lit(CUSTOM_FREQ).cast("bigint").alias("freq"),
                            F.lit(BRAND).alias("layer"), arr(names).alias("_views"))

    entries = (base_views
               .unionByName(added(a_words, ("products", "trader", "other_desc")))
               .unionByName(added(n_words, ("trader", "name"))))
    stacked = entries.select("word", "tag", "freq", "layer", F.explode("_views").alias("view"))
    return resolve(stacked, ("view",)).select("view", "word", "tag", "freq", "layer")


def lookup_word_tags(words: DataFrame, core: DataFrame, word_col: str = "word") -> DataFrame:
    """Attach core-dictionary tags and ``is_normal_word`` to each distinct word.

    ``tags`` concatenates, in line order, the tags of every core row of the word.
    """
    distinct = words.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()
    rows = core.select("word", F.struct("line_no", "tags").alias("entry"))
    joined = distinct.join(rows, "word", "left")
    return (joined.groupBy("word")
            .agg(F.array_sort(F.collect_list("entry")).alias("entries"))
            .select("word",
                    F.flatten(F.transform("entries", lambda e: e["tags"])).alias("tags"),
                    (F.size("entries") > 0).alias("is_normal_word")))


def dictionary_conflicts(core: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Words defined more than once across the core dictionary and the curated lists."""
    core_stats = core.groupBy("word").agg(
        F.count(F.lit(1)).alias("core_lines"),
        F.count_distinct("nature").alias("natures"))
    lists = word_lists.groupBy("word").agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    joined = core_stats.join(lists, "word", "left").select(
        "word", "core_lines", "natures",
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
    return joined.where((F.col("core_lines") >= 2) | (F.size("lists") >= 1))


# DuckDB reference SQL: the composed lexicon and dictionary conflicts over the raw tables.
COMPOSE_LEXICON_SQL = ENTRIES_CTE + """
, layers AS (
  SELECT word, tags[1].tag AS tag, coalesce(tags[1].freq, 0) AS freq, 1 AS layer FROM core_entries
  UNION ALL SELECT word, 'ns', 1000, 2 FROM word_entries WHERE list_name = 'place'
  UNION ALL SELECT word, 'bn', 1000, 3 FROM word_entries
            WHERE list_name IN ('brand_base', 'brand_spaced') AND length(word) >= 2
  UNION ALL SELECT word, 'cn', 1000, 4 FROM word_entries WHERE list_name = 'company_masking')
SELECT word, tag, CAST(freq AS BIGINT) AS freq, layer FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY layer DESC, freq DESC, tag ASC NULLS LAST) AS rn
  FROM layers WHERE length(word) > 0)
WHERE rn = 1
"""

DICTIONARY_CONFLICTS_SQL = ENTRIES_CTE + """
, c AS (SELECT word, count(*) AS core_lines, count(DISTINCT nature) AS natures
           FROM core_entries GROUP BY word),
l AS (SELECT word, list_sort(list(DISTINCT list_name)) AS lists FROM word_entries GROUP BY word)
SELECT c.word, core_lines, natures, coalesce(lists, []) AS lists
FROM c LEFT JOIN l USING (word)
WHERE core_lines >= 2 OR len(coalesce(lists, [])) >= 1
"""
