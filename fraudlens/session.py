"""Session helpers: table loading, the shared work folder and sane defaults."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Settings a job needs for large inputs: adaptive execution re-plans joins
# from runtime sizes (broadcasting only sides measured below the threshold)
# and splits skewed shuffle partitions, e.g. the one online marketplace that
# carries a tenth of all transactions.
# Scan splits and post-shuffle partitions of about 256 MB keep the task count
# of a very large scan manageable while each task still fits in memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "fraudlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_row_position(df: DataFrame, name: str = "row_pos") -> DataFrame:
    """Add the position of each row in its source files, in the order of their paths.

    Uses the file metadata of a file scan (file path and row index), so the
    order does not depend on how the files were split into partitions.  It is one
    number: a path in every row would fill the memory of whatever sorts or groups them.
    """
    path = F.col("_metadata.file_path").alias("_path")
    files = df.select(path).distinct().withColumn("_file", F.row_number().over(Window.orderBy("_path")).cast("long"))
    placed = df.select("*", path, F.col("_metadata.row_index").alias("_row"))
    position = F.shiftleft("_file", 40) + F.col("_row")
    return placed.join(F.broadcast(files), "_path").select(*df.columns, position.alias(name))


def shared_root(spark: SparkSession) -> str:
    """The folder shared by all executors for checkpoints and work tables.

    It is ``spark.checkpoint.dir`` when the cluster names one; in local mode it
    may also be a folder in the SQL warehouse.  The folder is also registered as the
    checkpoint directory when none is set, so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_fraudlens_work"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether a file or folder lies at a path, or any at a pattern, on any file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path))


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """``(path, length, modified)`` of all files at the paths, without reading their content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    return files.select("path", "length", F.unix_micros("modificationTime").alias("modified"))


def input_signature(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A short fingerprint of input files: their paths, lengths and modification times."""
    files = list_files(spark, *[f"{folder.rstrip('/')}/{name}.parquet" for name in names])
    count, marks = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modified"))).first()
    return f"{count}-{(marks or 0) & (2**64 - 1):016x}"
