"""A Merkle manifest of a dataset: proves that a copy of any document is unchanged.

Documents are the leaves of one tree for each group (such as a source), and the
groups' roots are the leaves of one more tree. A level is built by joining its
nodes with themselves at the computed places of their siblings; the first of each
run of siblings then stands for their parent. Every join has one row for each key,
so a group that holds most documents is spread over all tasks like any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marklink.llm.joins import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Siblings in a run, all of which their parent is hashed from.
FAN_OUT = 3

STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated parts, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Digest of a row's fields, each ``-`` if null, or else its length in bytes, a colon and its value."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(*map(part, fields))


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``i``, their place from 0 within their group, and ``n``, the group's size.

    Rows are sorted over all tasks at once. A table of the first row of each group in each task turns their places
    there into places in the group, so no task needs to hold a whole group.
    """
    at = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                .withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_at", 33)))
    runs = at.groupBy(F.col(group).alias("_group"), F.col("_task").alias("_run")).agg(
        F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("_group")
    runs = runs.select("_group", "_run", "_first", F.sum("_rows").over(whole).alias("n"), F.coalesce(F.sum("_rows").over(
        whole.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return at.join(runs, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_run"))) \
        .select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("i"), "n")


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add ``before`` and ``after``: the joined digests of a node's siblings on its left and on its right."""
    slot = F.col("i") % fan_out
    every, left, right = nodes, [], []
    for k in range(fan_out - 1):
        # The k-th of a node's siblings: slots from its own on are shifted by one (with two in a run: i XOR 1).
        place = F.col("i") - slot + k + (slot <= k).cast("int")
        other = every.select(F.col("part").alias("_part"), F.col("i").alias("_i"), F.col("digest").alias(f"_{k}"))
        nodes = nodes.join(other, F.col("part").eqNullSafe(F.col("_part")) & (place == F.col("_i")), "left") \
            .drop("_part", "_i")
        left.append(F.when(slot > k, F.col(f"_{k}")))
        right.append(F.when(slot <= k, F.col(f"_{k}")))
    return nodes.withColumns({"before": F.concat_ws("", *left), "after": F.concat_ws("", *right)}) \
        .drop(*[f"_{k}" for k in range(fan_out - 1)])


def _levels(nodes: DataFrame, fan_out: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``nodes`` (``part, i, n, digest``), and each tree's root with its ``depth``."""
    size = nodes.agg(F.max("n")).first()[0] or 0
    levels: list[DataFrame] = []
    roots = []
    while True:
        roots.append(nodes.where("n = 1").select("part", F.lit(len(levels)).alias("depth"), "digest"))
        if levels and size <= 1:
            return levels, stored(reduce(DataFrame.unionAll, roots))
        levels.append(stored(_with_siblings(nodes if not levels else nodes.where("n > 1"), fan_out)))
        nodes = levels[-1].where((F.col("n") > 1) & (F.col("i") % fan_out == 0)).select(
            "part", F.floor(F.col("i") / fan_out).alias("i"), F.ceil(F.col("n") / fan_out).alias("n"),
            digest("digest", "after").alias("digest"))
        size = -(-size // fan_out)


def _above(levels: list[DataFrame], roots: DataFrame, fan_out: int) -> DataFrame:
    """What lies above the nodes of the second level: ``part, i, steps`` and the other columns of ``roots``.

    ``roots`` holds ``part, depth, steps`` (the steps that follow a tree's own) and columns to hand down.
    """
    down = [c for c in roots.columns if c not in ("part", "depth")]
    above = None
    for depth in range(len(levels), 0, -1):
        here = roots.where(F.col("depth") == depth if depth > 1 else F.col("depth") <= 1) \
            .select("part", F.lit(0).cast("bigint").alias("i"), *down)
        above = here if above is None else above.unionByName(here)
        if depth > 1:
            # Written at each level: one plan of all joins would take the longer to prepare the deeper the trees are.
            own = levels[depth - 1].select("part", "i", "n", "before", "after")
            above = stored(_climb(own, above, fan_out).select("part", "i", *down))
    return above


def _climb(nodes: DataFrame, above: DataFrame, fan_out: int) -> DataFrame:
    """Join nodes to what lies above them, with their own step put first."""
    up = above.select(F.col("part").alias("_part"), F.col("i").alias("_i"), *[c for c in above.columns if c not in ("part", "i")])
    own = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array()).cast(STEPS)
    return nodes.join(up, F.col("part").eqNullSafe(F.col("_part")) & (F.floor(F.col("i") / fan_out) == F.col("_i"))) \
        .withColumn("steps", F.concat(own, "steps")).drop("_part", "_i")


@dataclass
class Manifest:
    """The trees of a dataset.

    ``leaves`` has one row for each document: ``doc_id, part`` (its group), ``i, n, digest, before, after``.
    ``above`` has what lies above each run of leaves: ``part, i, steps, subroot, root``.
    """

    leaves: DataFrame
    above: DataFrame
    fields: tuple[str, ...]
    fan_out: int


def manifest(documents: DataFrame, group: str = "source", fields: tuple[str, ...] = FIELDS, fan_out: int = FAN_OUT) -> Manifest:
    """Build the trees over ``documents``, which hold ``doc_id``, ``group`` and ``fields``; other columns are ignored.

    Leaves are sorted by ``doc_id`` (null first, repeated ones by digest), groups by name (null first, it is a group,
    too). While a level has several nodes, every ``fan_out`` successive ones are hashed into one, a shorter last run
    as well, even one node alone. A document that is alone in its group is the group's root. Null and empty
    texts differ. An empty table gives an empty manifest.
    """
    leaves = stored(documents.select("doc_id", F.col(group).alias("part"), leaf_digest(fields).alias("digest")))
    levels, subroots = _levels(numbered(leaves, "part", ["doc_id", "digest"]), fan_out)

    groups = subroots.select(F.lit(0).alias("all"), F.col("part").alias("name"), "depth", "digest")
    tops, root = _levels(numbered(groups, "all", ["name"]).withColumnRenamed("all", "part"), fan_out)
    root = root.select("part", "depth", F.array().cast(STEPS).alias("steps"), F.col("digest").alias("root"))
    named = _climb(tops[0].withColumnRenamed("depth", "height"), _above(tops, root, fan_out), fan_out).select(
        F.col("name").alias("part"), F.col("height").alias("depth"), "steps", F.col("digest").alias("subroot"), "root")
    return Manifest(levels[0], _above(levels, stored(named), fan_out), fields, fan_out)


def proofs(m: Manifest) -> DataFrame:
    """For each document: ``doc_id, part, digest, subroot, root`` and ``steps``, its siblings on the way to the root."""
    return _climb(m.leaves, m.above, m.fan_out).drop("i", "n", "before", "after")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way."""
    return F.aggregate(steps, leaf, lambda below, s: digest(s["before"], below, s["after"]))


def verify(m: Manifest, copies: DataFrame) -> DataFrame:
    """The rows of :func:`proofs` with ``folded_root``, computed from the document's copy, and ``verified``.

    ``copies`` has the columns that the manifest was built from. A document is verified if one of the copies
    with its ``doc_id`` is unchanged. Without any such copy its ``folded_root`` is null, and it isn't verified.
    """
    found = copies.select(F.col("doc_id").alias("_id"), leaf_digest(m.fields).alias("_copy"))
    same = found.distinct().withColumnRenamed("_copy", "_same")
    other = found.groupBy("_id").agg(F.min("_copy").alias("_other"))
    given = m.leaves.join(same, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_same")), "left").drop("_id") \
        .join(other, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id") \
        .withColumn("_copy", F.coalesce("_same", "_other")).drop("_same", "_other")
    checked = proofs(Manifest(given, m.above, m.fields, m.fan_out)).withColumn("folded_root", fold(F.col("_copy"), F.col("steps")))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("_copy")
