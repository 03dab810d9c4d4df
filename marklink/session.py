"""Session settings the jobs are tuned for, and checkpoint-directory handling."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution re-plans joins on measured sizes
# and splits skewed partitions; UTC keeps day and hour buckets stable. The text
# jobs tokenise inside the partitions of the profile shuffle, and each profile
# byte becomes tens of candidate rows, so post-shuffle partitions are kept small.
JOB_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "marklink",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`JOB_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there with ``DataFrame.checkpoint()``. On a
    cluster the folder must be on storage every executor can reach, so it is
    never invented there; a session in local mode (one machine) without the
    setting gets a new folder under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="marklink-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
