"""Quality rules for documents: plain counts, and likeness to trusted text.

A document's word unigrams and bigrams are hashed into buckets. How often each
bucket occurs in trusted text and in the whole corpus gives it a log-likelihood
ratio; the mean ratio of a document tells how much more it reads like trusted text
than like the corpus at large. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marklink.functions.columns import let
from marklink.llm.joins import sized

#: Fewest buckets, and bytes of text for each bucket of a larger corpus.
BUCKETS, BUCKET_BYTES = 1 << 16, 4096
#: Buckets that are gathered in one row on the way to the whole table.
CHUNK = 1 << 12
#: Buckets whose ratios every task may hold (64 MB); those of a larger corpus are looked up by joins.
TASK_BUCKETS = 1 << 24
#: A bucket with at least this share of all occurrences is frequent, so there are at most 100,000 such.
FREQUENT = 1e-5
#: Ratios are added up as whole multiples of this fraction, so that the order of adding doesn't matter.
STEP = 2.0 ** -32
#: Documents with a lower mean log-likelihood ratio read unlike trusted text.
LEAST_LIKENESS = -0.1
#: Occurrences added to each bucket's found and expected number, so that rare words tell little.
PRIOR = 20

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


def _word_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)),
                       lambda w: F.xxhash64(w))


def bucket_count(n_bytes: int) -> int:
    """Buckets for a corpus of ``n_bytes``: a power of two that grows with it, so that a bucket's load doesn't."""
    return max(BUCKETS, 1 << (n_bytes // BUCKET_BYTES).bit_length())


def _features(hashes: Column, buckets: int) -> Column:
    """Buckets of all words and of all pairs of neighbours."""
    kind = "int" if buckets <= 1 << 31 else "long"
    pairs = F.transform(F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
                        lambda h, i: F.pmod(F.xxhash64(F.get(hashes, i), h), F.lit(buckets)).cast(kind))
    return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets)).cast(kind)), pairs)


def _in_order(trigrams: Column) -> Column:
    """Hashes and places of all three-word windows, sorted, if any occurs twice; else nothing."""
    placed = F.transform(trigrams, lambda g, i: F.struct(g.alias("g"), i.alias("i")))
    return F.when(F.size(F.array_distinct(trigrams)) < F.size(trigrams), F.sort_array(placed)).otherwise(F.slice(placed, 1, 0))


def _words_in_repeats(ordered: Column) -> Column:
    """Words covered by windows that occur twice or more; ``ordered`` comes from :func:`_in_order`."""
    repeated = F.filter(ordered, lambda x, k: F.coalesce(x.g == F.get(ordered, k - 1).g, F.lit(False))
                        | F.coalesce(x.g == F.get(ordered, k + 1).g, F.lit(False)))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(F.sort_array(F.transform(repeated, lambda x: x.i)), start, lambda done, i: F.struct(
        (done.n + F.least(F.lit(3), i - done.last)).alias("n"), i.alias("last")), lambda done: done.n)


def bucket_ratios(documents: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, ratio, frequent``: the log of a bucket's count in trusted text over the count expected there.

    The expected count follows from the bucket's share in all text; buckets that don't occur have no row.
    ``documents`` holds ``doc_id, text``; ``trusted`` holds the ``doc_id`` of trusted
    documents, which all count. Without any trusted text all ratios are 0.
    """
    chosen = sized(trusted.where("doc_id is not null").select("doc_id").distinct().withColumn("trusted", F.lit(1)))
    features = let(_word_hashes(F.col("text")), lambda hashes: _features(hashes, buckets))
    counts = documents.select("doc_id", "text").join(chosen, "doc_id", "left") \
        .select("trusted", F.explode_outer(features).alias("bucket")) \
        .where("bucket is not null") \
        .groupBy("bucket").agg(F.count("trusted").alias("good"), F.count(F.lit(1)).alias("seen")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("seen"), F.lit(0)).alias("seen")).first()
    expected = F.col("seen") * total.good / max(total.seen, 1)
    ratio = F.log((F.col("good") + PRIOR) / (expected + PRIOR)).cast("float")
    return counts.select("bucket", ratio.alias("ratio"), (F.col("seen") >= FREQUENT * total.seen).alias("frequent"))


def likeness_ratios(documents: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``ratios``: those of :func:`bucket_ratios` for every bucket, 0 where it doesn't occur.

    ``buckets`` is a power of two, at least ``CHUNK``.
    """
    every = documents.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    chunks = every.join(bucket_ratios(documents, trusted, buckets), "bucket", "left").na.fill(0) \
        .groupBy(F.floor(F.col("bucket") / CHUNK).alias("chunk")) \
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "ratio"))).alias("b")) \
        .select("chunk", F.col("b.ratio").alias("ratios"))
    return chunks.agg(F.sort_array(F.collect_list(F.struct("chunk", "ratios"))).alias("c")) \
        .select(F.flatten("c.ratios").alias("ratios"))


def joined_likeness(documents: DataFrame, ratios: DataFrame, buckets: int) -> DataFrame:
    """``key, check, likeness``: the mean ratio of each text, by two hashes of it, without a table held by tasks.

    Only the ratios of frequent buckets are sent to every task. The others are joined by shuffle, where each
    holds a small share of the rows. Copies of a text don't change its mean.
    """
    features = let(_word_hashes(F.col("text")), lambda hashes: _features(hashes, buckets))
    each = documents.select(F.xxhash64("text").alias("key"), F.hash("text").alias("check"), F.explode(features).alias("bucket"))
    frequent = F.broadcast(ratios.where("frequent").select("bucket", "ratio"))
    rare = each.join(frequent, "bucket", "left_anti").join(ratios.where("not frequent"), "bucket")
    found = each.join(frequent, "bucket").unionByName(rare.drop("frequent"))
    steps = F.sum(F.round(F.col("ratio") / STEP).cast("long"))
    return found.groupBy("key", "check").agg((steps * STEP / F.count(F.lit(1))).alias("likeness"))


def quality_rules(documents: DataFrame, trusted: DataFrame, least_likeness: float = LEAST_LIKENESS,
                  task_buckets: int = TASK_BUCKETS) -> DataFrame:
    """Judge every document row by counts of its words, symbols and repeats and by its likeness to trusted text.

    ``documents`` holds ``doc_id, text``, ``trusted`` holds ``doc_id``; other columns are ignored. Returns
    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, likeness, kept``.
    ``base_failed`` is true for fewer than 50 words or if over half of the words lie in repeated
    three-word windows; ``kept`` is false then, or if ``likeness`` is below ``least_likeness``.
    A null or empty text has no words and fails. Up to ``task_buckets`` buckets, every task holds the table of
    ratios; beyond, they are joined.
    """
    buckets = bucket_count(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    held = buckets <= task_buckets
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measured(hashes):
        trigrams = F.transform(F.slice(hashes, 3, F.greatest(F.size(hashes) - 2, F.lit(0))),
                               lambda h, i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), h))
        found = [F.size(hashes).cast("long").alias("n_words"), trigrams.alias("trigrams")]
        if held:
            found.append(F.aggregate(_features(hashes, buckets), F.lit(0.0),
                                     lambda done, b: done + F.get(F.col("ratios"), b)).alias("total"))
        return F.struct(*found)

    if held:
        rows = documents.select("doc_id", "text").withColumn("ratios", likeness_ratios(documents, trusted, buckets).scalar())
        likeness = F.when(F.col("m.n_words") > 0, F.col("m.total") / (2 * F.col("m.n_words") - 1)).otherwise(0.0)
    else:
        means = joined_likeness(documents, bucket_ratios(documents, trusted, buckets), buckets)
        rows = documents.select("doc_id", "text", F.xxhash64("text").alias("key"), F.hash("text").alias("check")) \
            .join(means, ["key", "check"], "left")
        likeness = F.coalesce("likeness", F.lit(0.0))
    counted = rows.select(
        "doc_id", *([] if held else ["likeness"]), let(_word_hashes(F.col("text")), measured).alias("m"), lines.alias("lines"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"))
    judged = counted.select(
        "doc_id", "m.n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        let(_in_order(F.col("m.trigrams")), _words_in_repeats).cast("long").alias("n_repeat_words"),
        likeness.alias("likeness"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "likeness", (~failed & (F.col("likeness") >= least_likeness)).alias("kept"))
