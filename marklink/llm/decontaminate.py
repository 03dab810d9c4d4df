"""Find benchmark passages in documents by exact word windows.

The windows of the benchmark items are hashed into a bounded set that every task
holds. Each document's word windows are looked up there; a found window is
compared word by word before it counts. A benchmark with more windows than one
set may hold is split by item, and the documents are scanned once for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.llm.arrays import byte_class, chunks, windows, words

WINDOW = 13
#: Windows held by a task at once, about 200 bytes each.
MAX_WINDOWS = 250_000

#: Words are runs of ASCII letters and digits and of all bytes beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

SPANS = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


class WindowIndex:
    """Word windows of benchmark items, looked up by hash and confirmed by their words."""

    def __init__(self, items: list[tuple[str, str]], size: int = WINDOW):
        self.sizes: dict[int, dict[bytes, set[str]]] = {}
        for item, text in items:
            column = pa.array([text], pa.string())
            for data, offsets in chunks(column):
                w = words(data, offsets, ALPHANUMERIC, lower=True)
                own = [w.data[a:b].tobytes() for a, b in zip(w.start, w.end)]
                k = min(size, len(own))
                for at in range(len(own) - k + 1 if k else 0):
                    self.sizes.setdefault(k, {}).setdefault(b" ".join(own[at:at + k]), set()).add(item)
        self.hashes = {}
        for k, found in self.sizes.items():
            column = pa.array([x.decode() for x in found], pa.string())
            self.hashes[k] = np.sort(np.concatenate([
                windows(words(data, offsets, ALPHANUMERIC), k)[0] for data, offsets in chunks(column)]))

    def scan(self, column: pa.Array) -> list[dict]:
        """For each text: its number of words, runs of words in found windows, and the items found."""
        out = []
        for data, offsets in chunks(column):
            w = words(data, offsets, ALPHANUMERIC, lower=True)
            hits: dict[int, list[tuple[int, int, set[str]]]] = {}
            for k, known in self.hashes.items():
                found, first = windows(w, k)
                maybe = np.zeros(1 << 16, bool)
                maybe[known >> np.uint64(48)] = True
                kept = np.flatnonzero(maybe[found >> np.uint64(48)])
                kept = kept[np.isin(found[kept], known)]
                for at, row in zip(first[kept], np.searchsorted(w.row, first[kept], "right") - 1):
                    text = b" ".join(w.data[a:b].tobytes() for a, b in zip(w.start[at:at + k], w.end[at:at + k]))
                    if items := self.sizes[k].get(text):
                        hits.setdefault(row, []).append((at - w.row[row], at - w.row[row] + k, items))
            for row, n in enumerate(np.diff(w.row)):
                spans: list[dict] = []
                for start, end, _ in sorted(hits.get(row, []), key=lambda x: x[:2]):
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], end)
                    else:
                        spans.append({"start": start, "end": end})
                out.append({"n_words": n, "spans": spans,
                            "items": sorted({i for *_, items in hits.get(row, []) for i in items})})
        return out


def _scanner(items: list[tuple[str, str]], size: int):
    index = WindowIndex(items, size)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(SPANS)
    def scan(text: pa.Array) -> pa.Array:
        return pa.array(index.scan(text), kind)

    return scan.asNondeterministic()


def benchmark_parts(benchmark: DataFrame, max_windows: int = MAX_WINDOWS) -> Iterator[list[tuple[str, str]]]:
    """Item texts in parts of at most about ``max_windows`` windows, by a hash of the item."""
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = size // (2 * max_windows) + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    for k in range(n):
        yield [tuple(r) for r in (items.where(part == k) if n > 1 else items).collect()]


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW,
                      max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Benchmark passages in every document.

    ``documents`` holds ``doc_id, text``, ``benchmark`` holds ``item_id, text``;
    other columns are ignored. An item of fewer than ``size`` words is one
    window; an item without words or with a null text is none. A null or empty
    document has no words. Returns one row per document row: ``doc_id, n_words,
    n_hit`` (words inside any found window), ``spans`` (runs of such words,
    counted from 0, end exclusive) and ``items`` (sorted ids, as text).
    """
    docs = documents.select("doc_id", "text")
    parts = benchmark_parts(benchmark, max_windows)
    scanned = [docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.lit(k).alias("part"),
                           _scanner(items, size)("text").alias("found")) for k, items in enumerate(parts)]
    if len(scanned) == 1:
        found = scanned[0]
    else:  # one row for each part: gather a document's rows, keeping repeated documents apart
        rows = reduce(DataFrame.unionAll, scanned)
        found = rows.groupBy("doc_id", "text_key").agg(
            F.max("found.n_words").alias("n_words"), F.flatten(F.collect_list("found.spans")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_list("found.items"))).alias("items"),
            F.count_if(F.col("part") == 0).alias("copies"))
        found = found.select("doc_id", F.struct("n_words", "spans", "items").alias("found"),
                             F.explode(F.sequence(F.lit(1), F.col("copies"))))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("reach")),
        lambda done, x: F.struct(
            (done.n + F.greatest(x.end - F.greatest(x.start, done.reach), F.lit(0))).alias("n"),
            F.greatest(done.reach, x.end).alias("reach")),
        lambda done: done.n)
    return found.select("doc_id", F.col("found.n_words").alias("n_words"),
                        F.array_sort("found.spans").alias("spans"), F.array_sort("found.items").alias("items")) \
        .select("doc_id", "n_words", covered.alias("n_hit"), "spans", "items")


def contaminated(n_words, n_hit):
    """Whether at least a twentieth of a document's words lie in benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
