"""Session-level helpers: shared working folders and table loading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running session: the SparkContext checkpoint directory or
    the ``spark.checkpoint.dir`` setting. When neither is set, a folder below
    the session's warehouse (which every executor reaches) is used and
    registered as the checkpoint directory. Jobs write intermediate tables and
    streaming checkpoints below it, never to a machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_canopy_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/canopy-work/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str, file: bool = False) -> bool:
    """Whether Spark's file system has ``path`` (as a file, with ``file``), be it local or in a shared store."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(target) and not (file and system.getFileStatus(target).isDirectory())


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet``, or ``<data_dir>/<name>`` when that is the layout."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return path if path_exists(spark, path) else path.removesuffix(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, data_dir, name))
