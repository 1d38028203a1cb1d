"""Session helpers: shared storage locations and the settings the jobs rely on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Runtime settings that suit the jobs at any size; applied where the cluster has not set them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
# Settings fixed when a Spark context starts: no web UI or console progress, and checkpoint
# files removed once the DataFrames that own them are gone.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "subscriber-analytics",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session.

    ``master`` and ``extra`` apply when given; otherwise the launcher's settings (spark-submit,
    the cluster's defaults) stand, with Spark's local mode when none names a master. The
    recommended runtime settings are applied only where the running context lacks them, and
    ``shuffle_partitions`` only when given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    launched = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not launched.contains(key) and key not in (extra or {}):
            spark.conf.set(key, value)
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024,
                   min_partitions: int = 200) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes`` (compressed Parquet).

    Shuffle partitions start at roughly one per ``target_partition_bytes`` of input so a
    partition fits executor memory with room to spare; adaptive execution then coalesces
    small ones and splits skewed ones at run time.
    """
    partitions = max(min_partitions, input_bytes // target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes":
            str(4 * target_partition_bytes),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


@contextmanager
def enough_partitions(spark: SparkSession, rows: int,
                      rows_per_partition: int = 1_000_000) -> Iterator[None]:
    """Raise the number of shuffle partitions while ``rows`` rows are shuffled, so that the memory of a
    task does not grow with them."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), -(-rows // rows_per_partition))))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def warehouse_dir(spark: SparkSession) -> str:
    """The shared folder the session stores its tables in."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints: `spark.checkpoint.dir` when the cluster names one.

    When it is unset, a folder inside the session warehouse is used, because the warehouse is
    shared storage by definition; a machine-local temporary folder would not survive the loss
    of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = join_path(warehouse_dir(spark), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def join_path(root: str, *parts: str) -> str:
    """Join path segments for local paths and URIs alike."""
    root = root.rstrip("/")
    return "/".join([root, *[p.strip("/") for p in parts]])


def file_system(spark: SparkSession, path: str):
    """The file system of a path, and the path in its terms."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found
