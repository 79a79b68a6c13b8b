"""Spark session defaults and the shared output location.

The engine needs UTC session time (all timestamps are UTC), adaptive query
execution (runtime coalescing and skew-join splitting), shuffle reads small
enough for the session windows and a shared folder for
written tables and checkpoints. On a cluster that folder is the one configured
in ``spark.checkpoint.dir``; it is read from the session, never invented.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scoring sorts a task's hits several times, in about 14 times the memory of their compressed shuffle data.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    # A task that reads hits holds its unpacked rows until they are sorted for the shuffle, many times the size of their file.
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}
#: Shuffles start with at least so many partitions, which adaptive execution joins up to the size above. With fewer, those
#: of a large table would exceed that size from the start.
SHUFFLE_PARTITIONS = 2000


def build_session(master: str = "local[*]", app_name: str = "trailsight", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(ENGINE_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_engine_conf(spark: SparkSession) -> None:
    """Set the runtime options the engine relies on (safe to call repeatedly)."""
    for k, v in ENGINE_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass
    parts = max(SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: ``spark.checkpoint.dir``.

    Falls back to the SQL warehouse folder when no checkpoint folder is configured.
    """
    for key in ("spark.checkpoint.dir",):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: reuse the configured folder, or the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/trailsight-runs/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used between multi-pass steps whose plans would otherwise nest: later steps
    (and retries after a lost executor) start from the checkpoint instead of
    recomputing, and re-planning stays cheap.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
