"""File-system helpers on the Hadoop FileSystem API, so the same calls work on
local disk, HDFS or an object store, plus the shared work folder.

Outputs are written into a staging folder beside their target and moved into
place only when complete; a reader (or a rerun after a stop) therefore sees
either no output or a complete one. Only folders created by the same call
are ever deleted.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_dir(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).getFileStatus(_path(spark, path)).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder."""
    statuses = _fs(spark, folder).listStatus(_path(spark, folder))
    return sorted(s.getPath().getName() for s in statuses)


def make_dirs(spark: SparkSession, folder: str) -> None:
    _fs(spark, folder).mkdirs(_path(spark, folder))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move `source` to `target`; fails if `target` exists."""
    if exists(spark, target):
        raise FileExistsError(target)
    parent = posixpath.dirname(target.rstrip("/"))
    if parent:
        make_dirs(spark, parent)
    if not _fs(spark, source).rename(_path(spark, source), _path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


def create_empty(spark: SparkSession, path: str) -> None:
    _fs(spark, path).create(_path(spark, path), False).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a staging path this process created."""
    _fs(spark, path).delete(_path(spark, path), True)


def refuse_existing(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def staging_path(target: str) -> str:
    """A fresh hidden folder beside `target` (names starting with '_' are
    skipped by Spark's file readers)."""
    parent, name = posixpath.split(target.rstrip("/"))
    return posixpath.join(parent, f"_staging-{name}-{uuid.uuid4().hex}")


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's
    `spark.checkpoint.dir`. A local session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to the executors."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstats-"))
    return sc.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work root."""
    return posixpath.join(work_root(spark), f"{name}-{uuid.uuid4().hex}")


def work_table(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a table of its own in the shared work folder, and read from there: its lineage ends here."""
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
