"""Remove every passage of at least 200 bytes that occurs more than once in the corpus.

Content alone decides which places of a text are anchors, and every window of
200 bytes holds at least one, so equal passages share an anchor at the same
place. Sorting the text that follows the anchors gives a sparse suffix array,
split by the first bytes. Within each part, a stack scan of common-prefix
lengths walks the tree of repeated continuations, and the text before the
anchors tells which occurrences repeat to the left as well, and how far.
Texts that occur as a whole more than once are settled before, so copies add no work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marklink.llm.arrays import chunks, prefix_hash, range_hash
from marklink.llm.joins import sized
from marklink.session import checkpoint_dir

LENGTH = 200
ANCHOR = 40
#: Anchors in repeats, of about 30 bytes, that may be sent to every task; more are joined by shuffle.
BROADCAST_ANCHORS = 6_000_000

_LAST = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, size: int, least: bool) -> np.ndarray:
    """Least (or largest) of every ``size`` neighbouring values, from running ones over blocks of that size."""
    pick = np.minimum if least else np.maximum
    n = len(values) - size + 1
    blocks = np.full((-(-len(values) // size), size), _LAST if least else 0, np.uint64)
    blocks.ravel()[:len(values)] = values
    ahead = pick.accumulate(blocks, axis=1).ravel()
    back = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n], ahead[size - 1:size - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the byte strings that are the least, by hash, in some window of ``length`` bytes."""
    room = length - ANCHOR + 1
    n = len(data) - ANCHOR + 1
    if n < room:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.arange(n)
    hashes = range_hash(prefix_hash(data), at, at + ANCHOR)
    for edge in offsets[1:-1]:
        hashes[max(0, edge - ANCHOR + 1):edge] = _LAST
    least = np.concatenate([np.zeros(room - 1, np.uint64), _sliding(hashes, room, True), np.zeros(room - 1, np.uint64)])
    kept = np.flatnonzero((_sliding(least, room, False) == hashes) & (hashes != _LAST))
    return kept, hashes[kept]


def _common_start(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")).bit_length() + 7) // 8


def _common_end(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if not n:
        return 0
    return n - ((int.from_bytes(a[-n:], "little") ^ int.from_bytes(b[-n:], "little")).bit_length() + 7) // 8


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """Intervals of a sorted list whose members share a longer start than the interval around them.

    ``common[i]`` is the length shared by members ``i`` and ``i + 1``. Yields ``(length, first, last)``, inner
    intervals first.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][0] > length:
            shared, first = stack.pop()
            yield shared, first, i
        if not stack or stack[-1][0] < length:
            stack.append((length, first))


def repeat_extents(after: list[bytes], before: list[bytes], length: int = LENGTH) -> list[tuple[int, int]]:
    """How far repeats of at least ``length`` bytes reach before and after each of some equal anchors.

    ``after`` is sorted and starts with the anchor; ``before`` ends where it starts. ``(0, 0)`` stands for no repeat.
    """
    reach = [(0, 0)] * len(after)
    for shared, first, last in prefix_intervals([_common_start(a, b) for a, b in zip(after, after[1:])]):
        need = max(length - shared, 0)
        groups: dict[bytes, list[int]] = {}
        for i in range(first, last + 1):
            if len(before[i]) >= need:
                groups.setdefault(before[i][len(before[i]) - need:], []).append(i)
        for group in groups.values():
            if len(group) > 2:
                group.sort(key=lambda i: before[i][::-1])
            for i, j in zip(group, group[1:]):
                left = _common_end(before[i], before[j])
                for k in (i, j):
                    reach[k] = max(reach[k][0], left), max(reach[k][1], shared)
    return reach


def _anchor_lists(length: int):
    @F.arrow_udf("array<struct<hash:bigint,at:bigint>>")
    def find(text: pa.Array) -> pa.Array:
        hashes, places, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
        for data, offsets in chunks(text):
            at, found = anchors(data, offsets, length)
            row = np.searchsorted(offsets, at, "right") - 1
            hashes.append(found.view(np.int64))
            places.append(at - offsets[row])
            counts.append(np.bincount(row, minlength=len(offsets) - 1))
        items = pa.StructArray.from_arrays([pa.array(np.concatenate(hashes)), pa.array(np.concatenate(places))], ["hash", "at"])
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32), items)

    return find.asNondeterministic()


def _extents(length: int):
    def settle(group: list[tuple]) -> Iterator[tuple[int, int, int]]:
        reach = repeat_extents([g[0] for g in group], [g[1] for g in group], length)
        for (_, _, doc_id, at), (left, right) in zip(group, reach):
            if right:
                yield doc_id, at - left, at + right

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        now = None
        again = False  # whether the last member's surroundings have been seen twice
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            for key, after, before, doc_id, at in zip(*(batch[c].to_pylist() for c in ("hash", "after", "before", "doc_id", "at"))):
                if key != now:
                    out += settle(group)
                    group, now, again = [], key, False
                if group and group[-1][:2] == (after, before) and len(after) + len(before) >= length:
                    whole = (at - len(before), at + len(after))
                    if not again:
                        out.append((group[-1][2], group[-1][3] - len(before), group[-1][3] + len(after)))
                    out.append((doc_id, *whole))
                    again = True
                else:
                    group.append((after, before, doc_id, at))
                    again = False
            yield _spans(out)
        yield _spans(list(settle(group)))

    def _spans(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])

    return run


def _merged(spans: str):
    """Overlapping or touching spans, sorted by start, as maximal runs."""
    return F.expr(f"""aggregate({spans}, array(cast(null as struct<start:bigint,end:bigint>)), (done, x) ->
        if(x.start <= element_at(done, -1).end,
           concat(slice(done, 1, size(done) - 1), array(named_struct(
               'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end)))),
           concat(done, array(x))), done -> filter(done, x -> x is not null))""")


def repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every document without the bytes of passages that occur elsewhere, too.

    ``documents`` holds ``doc_id, text``; other columns are ignored. A passage is any string of ``length`` UTF-8
    bytes within one text; every occurrence is removed, judged on the whole input. Returns one row per document
    row: ``doc_id, n_bytes, spans`` (maximal removed runs ``start, end``, in bytes, end exclusive) and
    ``kept`` (the other bytes). A null text is empty. Rows with a null ``doc_id`` count as copies of
    equal texts, but shorter passages in them are neither removed nor compared.
    """
    checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    key = ["size", "key", "check"]
    docs = documents.select("doc_id", text.alias("text")).withColumns({
        "size": F.octet_length("text"), "key": F.xxhash64("text"), "check": F.hash("text")})
    texts = docs.where(F.col("size") >= length).select("doc_id", *key, _anchor_lists(length)("text").alias("anchors")) \
        .groupBy(*key).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"),
                           F.any_value("anchors").alias("anchors")).checkpoint()

    placed = texts.where("doc_id is not null").select("doc_id", *key, F.inline("anchors"))
    shared = placed.withColumn("met", F.count(F.lit(1)).over(Window.partitionBy("hash"))).where("met > 1") \
        .groupBy("doc_id", *key).agg(F.collect_list(F.struct("hash", "at")).alias("anchors"))
    raw = F.col("text").cast("binary")
    around = docs.join(sized(shared, BROADCAST_ANCHORS, "size(anchors)"), ["doc_id", *key]) \
        .select("doc_id", raw.alias("raw"), F.inline("anchors")) \
        .select("doc_id", "hash", "at", F.substring("raw", F.col("at").cast("int") + 1, F.lit(length)).alias("after"),
                F.substring("raw", F.greatest(F.col("at") - (length - ANCHOR), F.lit(0)).cast("int") + 1,
                            F.least(F.col("at"), F.lit(length - ANCHOR)).cast("int")).alias("before"))
    found = around.repartition("hash").sortWithinPartitions("hash", "after", "before") \
        .mapInArrow(_extents(length), "doc_id bigint, start bigint, end bigint")
    spans = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found")) \
        .select("doc_id", _merged("found").alias("spans"))

    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end")))
    removed = texts.select("doc_id", "copies", *key).join(spans, "doc_id", "left") \
        .select(*key, F.when(F.col("copies") > 1, whole).otherwise(F.col("spans")).alias("spans")).where("spans is not null")
    judged = docs.join(sized(removed, BROADCAST_ANCHORS, "2 + size(spans)"), key, "left").select(
        "doc_id", F.col("size").cast("long").alias("n_bytes"), raw.alias("raw"),
        F.coalesce("spans", F.expr("array() :: array<struct<start:bigint,end:bigint>>")).alias("spans"))
    kept = F.expr("""aggregate(spans, named_struct('at', 0L, 'kept', cast('' as binary)), (done, x) -> named_struct(
        'at', x.end, 'kept', concat(done.kept, substring(raw, cast(done.at as int) + 1, cast(x.start - done.at as int)))),
        done -> concat(done.kept, substring(raw, cast(done.at as int) + 1)))""")
    return judged.select("doc_id", "n_bytes", "spans", F.when(F.size("spans") > 0, kept).otherwise(F.col("raw")).alias("kept"))
