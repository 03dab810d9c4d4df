"""An exact similarity join of documents by their word shingles, over a matrix of tokens and groups.

Documents that share a sketch key are first compared with the leaders among them; those that full sets connect form a group.
A group then stands for all its members: the matrix holds the union of their rarest tokens. Two similar sets must share
several of those, so the overlap of a document with a group's union bounds what it can share with
any member. Only groups that reach the bound are opened, and their members compared on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.llm import setsketch
from marklink.llm.joins import sized, stored
from marklink.llm.near_duplicates import shingle_sets
from marklink.operators.components import component_labels

#: Documents and shingles that one comparison may hold.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 4_000_000
#: Keys that a document may find its group by, and the sketch registers in each.
KEYS, KEY_REGISTERS = 8, 3
#: Tokens that a document and a group must share before the group is opened (fewer for very short documents).
OVERLAP = 4
#: Frequent tokens that are told apart from rare ones, at most; all others count as equally rare.
FREQUENT_TOKENS = 1 << 21


def _described(size: int):
    @F.arrow_udf("struct<n:bigint,low:bigint,high:bigint,keys:array<bigint>>")
    def described(text: pa.Array) -> pa.Array:
        rows = []
        with np.errstate(over="ignore"):
            for s in shingle_sets(text, size):
                keys = setsketch.bands(setsketch.sketch(s)[None], KEY_REGISTERS)[0][:KEYS]
                rows.append((len(s), int(s.sum(dtype=np.uint64).astype(np.int64)),
                             int((s * (s >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64)), keys))
        n, low, high, keys = zip(*rows) if rows else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                                           pa.array(keys, pa.list_(pa.int64()))], ["n", "low", "high", "keys"])

    return described.asNondeterministic()


def frequent_tokens(documents: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that occur in many documents, sorted, and how many digits their (binary) numbers of documents have.

    All documents are counted. A token is only added up where it occurs twice or more among some millions, which
    frequent ones do. What counts as frequent follows from the counts, so that ``FREQUENT_TOKENS`` hold the table.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(sets):
            token, n = np.unique(np.concatenate(sets), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(token[n > 1].view(np.int64)), pa.array(n[n > 1])], ["token", "n"])

        held, total = [np.empty(0, np.uint64)], 0
        for batch in batches:
            with np.errstate(over="ignore"):
                for s in shingle_sets(batch["text"], size):
                    held.append(s)
                    total += len(s)
                    if total > BLOCK_SHINGLES:
                        yield counted(held)
                        held, total = [], 0
        if held:
            yield counted(held)

    counts = stored(documents.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")))
    steps = counts.groupBy(F.floor(4 * F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    total, least = 0, 0
    for row in steps:
        total += row["count"]
        if total > FREQUENT_TOKENS:
            least = row["step"] + 1
            break
    found = counts.where(F.floor(4 * F.log2("n")) >= least).toArrow()
    token = found["token"].to_numpy().view(np.uint64)
    order = np.argsort(token)
    return token[order], np.log2(found["n"].to_numpy()[order]).astype(np.uint64) + np.uint64(1)


def _rarest(size: int, percent: int, frequent: np.ndarray, digits: np.ndarray):
    """The tokens among which a set shares ``OVERLAP`` or more with every similar set, led by how frequent they are."""
    @F.arrow_udf("array<bigint>")
    def rarest(text: pa.Array) -> pa.Array:
        out = []
        with np.errstate(over="ignore"):
            for s in shingle_sets(text, size):
                token = s >> np.uint64(6)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    token |= np.where(frequent[at] == s, digits[at], np.uint64(0)) << np.uint64(58)
                some = len(s) - -(-percent * len(s) // 100) + OVERLAP
                out.append((np.partition(token, some)[:some] if some < len(s) else token).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return rarest.asNondeterministic()


def _similar(member_sets: list[np.ndarray], percent: int):
    """A function that tells which of the sets are similar to a given one."""
    sizes = np.array([len(s) for s in member_sets])
    tokens, owner = np.concatenate(member_sets), np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]

    def similar(s: np.ndarray) -> np.ndarray:
        first, end = np.searchsorted(tokens, s), np.searchsorted(tokens, s, "right")
        n = end - first
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        common = np.bincount(owner[at], minlength=len(sizes))
        return np.flatnonzero((100 * common >= percent * (len(s) + sizes - common)) & (common > 0))

    return similar


def _gather(size: int, percent: int):
    """Links that connect similar documents of one block, each found from a leader that none before was similar to."""
    def gather(block: pa.Table) -> pa.Table:
        a, b = [], []
        if block.num_rows > 1:
            block = block.sort_by([("asks", "ascending"), ("doc_id", "ascending")])
            with np.errstate(over="ignore"):
                sets = shingle_sets(block["text"].combine_chunks(), size)
            ids, similar, free = block["doc_id"].to_numpy(), _similar(sets, percent), np.ones(len(sets), bool)
            for k, s in enumerate(sets):
                if free[k]:
                    found = similar(s)
                    free[found] = False
                    a += [ids[k]] * len(found)
                    b += list(ids[found])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return gather


def _compare(size: int, percent: int):
    """Links from the documents that ask to the members of a group, as few as connect what is similar."""
    def compare(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        a, b = [], []
        if asks.any() and not asks.all():
            with np.errstate(over="ignore"):
                sets = shingle_sets(block["text"].combine_chunks(), size)
            ids, leads = block["doc_id"].to_numpy(), block["lead"].to_numpy()
            members = np.flatnonzero(~asks)
            similar, linked = _similar([sets[k] for k in members], percent), set()
            for k in np.flatnonzero(asks):
                if leads[k] not in linked and len(found := similar(sets[k])):
                    a.append(ids[k])
                    b.append(ids[members[found[0]]])
                    linked.add(leads[k])  # one link between two groups connects all of both
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _parts(rows: DataFrame, key: str) -> DataFrame:
    """How many parts each group's rows (with ``n`` shingles) are to be split into."""
    return rows.groupBy(F.col(key).alias("_of")).agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_DOCS, F.sum("n") / BLOCK_SHINGLES, F.lit(1))).cast("int").alias("parts"))


def _links(docs: DataFrame, members: DataFrame, asking: DataFrame, compare) -> DataFrame:
    """Compare the documents that ask (``doc_id, lead, n, group``) with the members of the group that they name.

    Both sides are split into parts of bounded size, and each part of one meets each part of the other.
    """
    m, q = _parts(members, "group"), _parts(asking, "group")
    both = m.withColumnRenamed("parts", "of_members").join(q.withColumnRenamed("parts", "of_asking"), "_of")

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        place = F.pmod(F.xxhash64("doc_id"), F.col(f"of_{own}")).cast("int").alias(own)
        return rows.join(both, F.col("group") == F.col("_of")).select(
            "doc_id", "lead", "group", F.lit(asks).alias("asks"), place,
            F.explode(F.sequence(F.lit(0), F.col(f"of_{other}") - 1)).alias(other))

    rows = dealt(members, "members", "asking", False).unionByName(dealt(asking, "asking", "members", True))
    return docs.join(sized(rows), "doc_id").groupBy("group", "members", "asking") \
        .applyInArrow(compare, "a bigint, b bigint")


def _groups(sets: DataFrame) -> DataFrame:
    """``doc_id, n, group`` of documents that share a key with others: each follows its most frequent one."""
    each = sets.select("doc_id", "n", F.explode("keys").alias("key"))
    common = each.groupBy("key").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    chosen = each.join(common, "key").groupBy("doc_id").agg(F.max(F.struct("docs", "key")).alias("best"), F.max("n").alias("n"))
    return chosen.select("doc_id", "n", F.col("best.key").alias("group"))


def jaccard_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    ``documents`` holds ``doc_id, text``; other columns are ignored. Words are runs of non-blanks, with A-Z in lower
    case; a text of fewer than ``size`` words is one shingle. Returns one row for each document row: ``doc_id, n_shingles,
    component_id`` (the smallest ``doc_id`` reachable). No similar pair is missed. A null, empty or blank text is linked with
    nothing. Rows that share a ``doc_id`` are one document; one with a null ``doc_id`` has a null ``component_id``.
    """
    docs = documents.select("doc_id", "text")
    key = ["n", "low", "high"]
    described = stored(docs.select("doc_id", _described(size)("text").alias("s")).select("doc_id", "s.*"))
    classes = described.where("n > 0 and doc_id is not null").groupBy(*key).agg(
        F.min("doc_id").alias("first"), F.any_value("keys").alias("keys"))
    sets = stored(classes.select(F.col("first").alias("doc_id"), "n", "keys"))

    grouped = stored(_groups(sets))
    lead = grouped.groupBy("group").agg(F.min_by(F.struct("doc_id", "n"), "doc_id").alias("s")).select("s.*", "group")
    near = stored(_links(docs, lead.withColumn("lead", F.col("doc_id")), grouped.withColumn("lead", F.col("doc_id")),
                         _gather(size, percent)).where("a <> b"))
    placed = stored(sets.groupBy("doc_id").agg(F.max("n").alias("n")).join(
        component_labels(near).select(F.col("node").alias("doc_id"), F.col("component").alias("lead")), "doc_id", "left")
        .withColumn("lead", F.coalesce("lead", "doc_id")))

    frequent = frequent_tokens(docs, size)
    tokens = docs.select("doc_id", _rarest(size, percent, *frequent)("text").alias("tokens")).join(placed, "doc_id") \
        .select("doc_id", "lead", "n", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.min("lead").alias("least"), F.max("lead").alias("most")).where("least < most").select("token")
    tokens = stored(tokens.join(shared, "token"))
    matrix = tokens.select("token", F.col("lead").alias("group")).distinct()
    bound = F.least(F.lit(OVERLAP), F.ceil(F.max("n") * percent / 100))
    opened = stored(tokens.join(matrix, "token").where("group < lead").groupBy("doc_id", "lead", "group")
                    .agg(F.count(F.lit(1)).alias("common"), F.max("n").alias("n"), bound.alias("bound"))
                    .where("common >= bound").select("doc_id", "lead", "n", "group"))
    members = placed.withColumn("group", F.col("lead"))
    joined = component_labels(placed.select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))
                              .unionAll(_links(docs, members, opened, _compare(size, percent))))

    group = classes.join(joined, classes["first"] == joined["node"], "left").select(
        *key, F.coalesce("component", "first").alias("component_id"))
    return described.select("doc_id", *key).join(group, key, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
