"""Spark session defaults and the shared work folder jobs write into."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Initial shuffle partitions so each holds about ``partition_bytes`` of input.

    Adaptive execution coalesces small partitions at run time, so erring high is cheap; too
    few partitions make tasks spill.
    """
    return max(200, -(-int(input_bytes) // partition_bytes))


def create_session(app_name: str = "sellthrough", master: str | None = None,
                   shuffle_partitions: int | None = None,
                   input_bytes: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    UTC session time, ANSI on, adaptive execution with skew-join splitting and partition
    coalescing, and no web UI.  On a cluster leave ``master`` unset and pass ``input_bytes``
    (the size of the fact table) or ``shuffle_partitions``: scans then read about 256 MiB per
    task, shuffles aim at 256 MiB per partition, and skewed partitions above that are split.
    Streaming state always lives in RocksDB, so it can exceed executor memory and a checkpoint
    can be read whatever the input size.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    if input_bytes and not shuffle_partitions:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if input_bytes:
        size = str(PARTITION_BYTES)
        builder = (builder
                   .config("spark.sql.files.maxPartitionBytes", size)
                   .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
                   .config("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", size))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that persist tables, cut lineage or keep stream checkpoints write below it, so every
    executor sees the same files.  When the setting is absent on a local master a fresh
    temporary folder is created and registered; on a cluster the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="sellthrough-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path
