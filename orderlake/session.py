"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


# Target size of one shuffle partition; adaptive execution coalesces smaller ones.
PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Shuffle partitions for a job reading ``input_bytes``: enough that each
    holds about ``partition_bytes`` (so it fits executor memory without
    spilling), and at least two per core. Adaptive execution merges the excess
    at run time, while too few partitions could only be split for skew."""
    return max(2 * cores, -(-input_bytes // partition_bytes))


def build_session(app_name: str = "orderlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, ANSI SQL, adaptive
    execution with skew handling and partition sizing, Arrow for pandas
    transfers and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(PARTITION_BYTES))
        .config("spark.sql.files.maxPartitionBytes", str(PARTITION_BYTES))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def size_shuffles(spark: SparkSession, data_dir: str) -> None:
    """Sets the number of shuffle partitions to suit jobs over all of ``data_dir``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    size = folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions_for(size, spark.sparkContext.defaultParallelism))


def use_utc(spark: SparkSession) -> None:
    """Order times are UTC wall-clock text and calendar days are UTC days, so the
    session clock must be UTC for parsing and date truncation to mean that."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store tables, models or stream checkpoints of their own write below
    it, so every executor and a restarted driver see the same files; the same
    folder backs ``DataFrame.checkpoint``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        # A local session runs on one machine, so a private folder is shared by
        # every task; it is registered as the checkpoint folder for the session.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/orderlake/{job}-{uuid.uuid4().hex}"
