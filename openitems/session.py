"""Spark session settings the jobs are designed for, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the plans rely on: AQE re-plans joins at run time (broadcasting only sides whose measured
# size is under the threshold, splitting skewed partitions), dates have no zone, and ANSI arithmetic
# raises instead of silently overflowing money.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "openitems",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20,
                           minimum: int = 8) -> int:
    """Initial shuffle partition count for jobs reading ``input_bytes`` of Parquet.

    Adaptive execution only merges small shuffle partitions, it never splits large ones (apart from
    skewed join sides), so the initial count has to be sized for the largest shuffle: about one
    partition per ``target_bytes`` of input. Pass the result as
    ``spark.sql.adaptive.coalescePartitions.initialPartitionNum`` (or
    ``spark.sql.shuffle.partitions``); small stages are then coalesced at run time.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Jobs that cut lineage or keep streaming state
    need it; on a cluster they refuse to run without one rather than fall back to a folder that
    only one machine can see. A local session without one gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so a folder of its own is shared by every task.
        path = tempfile.mkdtemp(prefix="openitems-work-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has no folder yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")
