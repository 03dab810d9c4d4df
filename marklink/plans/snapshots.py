"""A store of what every profile version sells, kept as numbered snapshots and changes.

A run works out only the versions that the store lacks and writes them as the changes of that run. Every few
runs, all is merged into a new snapshot, so readers never have many changes to add. A run counts once its number is
recorded, after its files are complete: readers see the state before or after it, and what a stopped run left is never
read. Nothing is overwritten, so a reader can keep to a run while others follow.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marklink.operators.tokenize import PreparedLexicon
from marklink.plans.history import sold_by_version

VERSIONS = "id bigint, valid_from timestamp, sell_brands array<string>"
#: Runs whose changes are merged into one snapshot.
MERGE_EVERY = 8


def runs(spark: SparkSession, store: str) -> list:
    """The recorded runs (``run, merged, folder``), oldest first; ``merged`` ones hold the whole state."""
    try:
        return spark.read.schema("run int, merged boolean, folder string").parquet(f"{store}/runs").orderBy("run").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read(spark: SparkSession, store: str, run: int | None = None) -> DataFrame:
    """``id, valid_from, sell_brands`` of all versions known after a run, the latest by default."""
    known = [r for r in runs(spark, store) if run is None or r["run"] <= run]
    start = max((k for k, r in enumerate(known) if r["merged"]), default=0)
    folders = [f"{store}/{r['folder']}" for r in known[start:]]
    return spark.read.schema(VERSIONS).parquet(*folders) if folders else spark.createDataFrame([], VERSIONS)


def update(profiles: DataFrame, views: DataFrame | PreparedLexicon, store: str, merge_every: int = MERGE_EVERY) -> int:
    """Add the versions in ``profiles`` that the store lacks, however late they come; return the number of the latest run.

    ``store`` is a folder that all executors reach, with one writer at a time. Without new versions nothing is written.
    """
    spark = profiles.sparkSession
    known = runs(spark, store)
    last = known[-1]["run"] if known else 0
    state = read(spark, store)
    new = profiles.where("id is not null").join(state.select("id", state["valid_from"].alias("updated_at")), ["id", "updated_at"], "left_anti") \
        .select(profiles.columns)
    if known and new.isEmpty():
        return last
    since = next((k for k, r in enumerate(reversed(known)) if r["merged"]), len(known))
    merged = not known or since + 1 >= merge_every
    rows = sold_by_version(new, views)
    folder = f"{'snapshot' if merged else 'changes'}-{last + 1:06d}-{uuid4().hex[:8]}"
    (state.unionByName(rows) if merged else rows).write.parquet(f"{store}/{folder}")
    spark.createDataFrame([(last + 1, merged, folder)], "run int, merged boolean, folder string").coalesce(1) \
        .write.mode("append").parquet(f"{store}/runs")
    return last + 1
