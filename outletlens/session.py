"""Spark settings for running the chain's jobs on a cluster.

The jobs themselves set nothing on the session; these are the settings they are designed
for.  ``cluster_settings`` sizes the shuffle from the expected input so that each reducer
handles about ``target_partition_bytes``, keeps adaptive execution on (runtime broadcast of
small measured sides, coalescing of small partitions, splitting of skewed join partitions)
and caps the automatic broadcast at a size every executor can hold.

``shared_folder`` is where jobs keep what must survive the loss of an executor (reliable
checkpoints, stream state): the folder the session names, or a fresh local folder only when
the session itself is local.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

MiB = 1024 * 1024


def cluster_settings(input_bytes: int | None = None, total_cores: int | None = None,
                     target_partition_bytes: int = 128 * MiB) -> dict[str, str]:
    """Session settings for a job reading about ``input_bytes`` on ``total_cores`` cores."""
    partitions = 2 * (total_cores or 8)
    if input_bytes:
        partitions = max(partitions, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * MiB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MiB),
        "spark.sql.autoBroadcastJoinThreshold": str(32 * MiB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }


def build_session(app_name: str = "outletlens", master: str | None = None,
                  checkpoint_dir: str | None = None, **settings: str) -> SparkSession:
    """A session with ``cluster_settings()`` plus ``settings`` (keys with dots as usual).

    ``checkpoint_dir`` must be shared storage on a cluster; streaming and merge jobs keep
    their state there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**cluster_settings(), **settings}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set a local one only for a local session."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="outletlens-checkpoints-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder
