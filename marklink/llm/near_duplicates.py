"""Groups of near-duplicate documents by word shingles, sketched, then confirmed on full sets.

Documents with equal shingle sets are one class from the start. Bands of equal
sketch registers tie classes into loose clusters through the smallest document
of each band, so that a band shared by many documents yields as many rows as it
has documents. Within a cluster, sketches pick pairs by likelihood and the full
sets confirm them; large clusters are compared in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.llm import setsketch
from marklink.llm.arrays import chunks, windows, words
from marklink.operators.components import component_labels
from marklink.session import checkpoint_dir

#: Documents and shingles that one comparison block may hold.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 4_000_000
#: How far below the wanted similarity an estimate may lie for a pair to be compared in full.
MARGIN = 0.1


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's word n-grams; a shorter text is one n-gram."""
    out = []
    for data, offsets in chunks(column):
        w = words(data, offsets, lower=True)
        found, first = windows(w, size)
        edges = np.searchsorted(first, w.row)
        for row in range(len(offsets) - 1):
            n = w.row[row + 1] - w.row[row]
            if 0 < n < size:
                own = np.uint64(n)
                for h in w.hash[w.row[row]:w.row[row + 1]]:
                    own = (own ^ h) * np.uint64(0x9FB21C651E98DF25)
                    own ^= own >> np.uint64(29)
                out.append(np.array([own], np.uint64))
            else:
                out.append(np.unique(found[edges[row]:edges[row + 1]]))
    return out


def _banded(size: int, percent: int):
    registers = setsketch.band_size(percent / 100)

    @F.arrow_udf("struct<n:bigint,low:bigint,high:bigint,bands:array<bigint>>")
    def banded(text: pa.Array) -> pa.Array:
        n, low, high, keys = [], [], [], [np.empty(0, np.int64)]
        with np.errstate(over="ignore"):
            for s in shingle_sets(text, size):
                n.append(len(s))
                low.append(int(s.sum(dtype=np.uint64).astype(np.int64)))
                high.append(int((s * (s >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64)))
                keys.append(setsketch.bands(setsketch.sketch(s)[None], registers)[0])
        ends = np.arange(len(n) + 1, dtype=np.int32) * setsketch.BANDS
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
             pa.ListArray.from_arrays(ends, np.concatenate(keys))], ["n", "low", "high", "bands"])

    return banded.asNondeterministic()


def _sketched(size: int):
    @F.arrow_udf("struct<registers:binary,shingles:binary>")
    def sketched(text: pa.Array) -> pa.Array:
        with np.errstate(over="ignore"):
            sets = shingle_sets(text, size)
            return pa.StructArray.from_arrays(
                [pa.array([setsketch.sketch(s).tobytes() for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["registers", "shingles"])

    return sketched.asNondeterministic()


def _linker(percent: int):
    """Links within one block of documents, as few as connect what is similar."""
    least = percent / 100 - MARGIN

    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        if len(a) > len(b):
            a, b = b, a
        if 100 * len(a) < percent * len(b):
            return False
        common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
        return 100 * common >= percent * (len(a) + len(b) - common)

    def link(block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, part = ids[order], block["part"].to_numpy()[order]
        rows = [block["registers"][int(i)].as_buffer() for i in order]
        registers = np.stack([np.frombuffer(r, np.uint16) for r in rows])
        sets = [np.frombuffer(block["shingles"][int(i)].as_buffer(), np.uint64) for i in order]
        sizes = np.array([len(s) for s in sets], float)
        across = part.min() != part.max()
        group = np.arange(len(ids))
        found = []
        for i in range(len(ids) - 1):
            near = setsketch.at_least(registers[i], sizes[i], registers[i + 1:], sizes[i + 1:], least)
            if across:
                near &= part[i + 1:] != part[i]
            for j in np.flatnonzero(near) + i + 1:
                if group[i] != group[j] and similar(sets[i], sets[j]):
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return link


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose shingle sets are similar.

    ``documents`` holds ``doc_id, text``; other columns are ignored. Words are
    runs of non-blanks, with A-Z in lower case; two documents are linked if
    their distinct ``size``-word shingles have a Jaccard similarity of at least
    ``percent`` hundredths. Returns one row per document row: ``doc_id,
    n_shingles, component_id`` (the smallest ``doc_id`` reachable) and ``kept``
    (true for that document). A null, empty or blank text is linked with nothing
    and kept. A row with a null ``doc_id`` is a group of its own, with a null ``component_id``.
    """
    checkpoint_dir(documents.sparkSession)
    docs = documents.select("doc_id", "text")
    key = ["n", "low", "high"]
    sketches = docs.select("doc_id", _banded(size, percent)("text").alias("s")).select("doc_id", "s.*").checkpoint()
    classes = sketches.where("n > 0").groupBy(*key).agg(F.min("doc_id").alias("first")).where("first is not null")

    nodes = sketches.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi")
    banded = nodes.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")) \
        .where("lead < last").select("band", "lead")
    ties = banded.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))
    members = component_labels(ties).join(
        nodes.groupBy(F.col("doc_id").alias("node")).agg(F.sum("n").alias("n")), "node")

    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("part"))
    pairs = docs.join(placed, "doc_id") \
        .select("doc_id", "component", "blocks", "part", _sketched(size)("text").alias("s")) \
        .select("doc_id", "component", "part", "s.registers", "s.shingles",
                F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")) \
        .withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")}).drop("other")
    links = pairs.groupBy("component", "i", "j").applyInArrow(_linker(percent), "a bigint, b bigint")
    joined = component_labels(links)

    group = classes.join(joined, classes["first"] == joined["node"], "left").select(
        *key, F.coalesce("component", "first").alias("component_id"))
    return sketches.select("doc_id", *key).join(group, key, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
