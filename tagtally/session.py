"""Session settings the jobs rely on.

Settings are only filled in where the session leaves them unset, so a
cluster's own choices (shuffle partitions, checkpoint folder, state store)
always win.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
HDFS_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Per-criterion state never expires, so it must be able to outgrow memory.

    Switches the state store to RocksDB unless the session chose another
    provider than Spark's in-memory default.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, HDFS_PROVIDER) in ("", HDFS_PROVIDER):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    # A micro-batch then saves the keys it changed, not the files of the whole store.
    changes = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(changes, None) is None:
        spark.conf.set(changes, "true")


def table_codec(spark: SparkSession) -> str:
    """How tables of results are compressed: as the session chose, or with zstd.

    Successive notifications mostly have the same subscribers.  Spark's default looks
    back 64 KB for what repeats, which is less than a large set takes.
    """
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local session
    that names none gets a fresh folder of its own; on a cluster a folder on
    one machine would not survive the loss of that machine, so the setting is
    required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tagtally-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def _located(spark: SparkSession, path: str):
    """A path and its file system, which may be any that Spark can use."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate rows that the caller itself wrote in this run."""
    folder, files = _located(spark, path)
    files.delete(folder, True)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written there to its end."""
    marker, files = _located(spark, f"{path}/_SUCCESS")
    return files.exists(marker)


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    folder, files = _located(spark, path)
    if not files.rename(folder, _located(spark, target)[0]):
        raise OSError(f"could not move {path} to {target}")


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tagtally")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
