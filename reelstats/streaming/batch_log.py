"""An exactly-once sink for `foreachBatch`: one Parquet folder per micro-batch.

Batch k is written to `<log>/batch_id=k`, first into a hidden staging folder
and then moved into place, so the folder exists only when complete. A batch
that is replayed after a restart finds its folder already present and isn't
written again; a batch interrupted mid-write left only a hidden staging folder,
which readers ignore, and is written again. Together with the streaming
checkpoint this gives every input row exactly one effect.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelstats.sources import storage

BATCH_ID = "batch_id"
#: Folder within a log, which readers of the log skip by its name.
SNAPSHOTS = "_snapshots"
SNAPSHOT_EVERY = 50


def batch_path(log_path: str, batch_id: int) -> str:
    return posixpath.join(log_path, f"{BATCH_ID}={batch_id}")


def write_batch(df: DataFrame, log_path: str, batch_id: int) -> bool:
    """Publish `df` as batch `batch_id` unless that batch is already there.
    Returns True when written."""
    spark = df.sparkSession
    target = batch_path(log_path, batch_id)
    if storage.exists(spark, target):
        return False
    staging = storage.staging_path(target)
    df.write.parquet(staging)
    storage.rename(spark, staging, target)
    return True


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the batches published in a folder, in order."""
    names = storage.list_names(spark, folder) if storage.exists(spark, folder) else []
    return sorted(int(x.removeprefix(f"{BATCH_ID}=")) for x in names if x.startswith(f"{BATCH_ID}="))


def read_log(spark: SparkSession, log_path: str, schema: StructType, after: int = -1) -> DataFrame:
    """All published batches, or those after a number, with their batch_id; empty when there is none."""
    paths = [batch_path(log_path, x) for x in _batches(spark, log_path) if x > after]
    if not paths:
        return spark.createDataFrame([], schema).withColumn(BATCH_ID, F.lit(0).cast("long"))
    full = StructType([*schema.fields, StructField(BATCH_ID, LongType())])
    return spark.read.schema(full).option("basePath", log_path).parquet(*(paths if after >= 0 else [log_path]))


def latest(spark: SparkSession, log_path: str, schema: StructType, key: str | list[str]) -> DataFrame:
    """The most recent row of each key (update-mode rows carry the full current totals of every key they touch).

    Reads the newest snapshot and the batches since.
    """
    snapshots = posixpath.join(log_path, SNAPSHOTS)
    newest = max(_batches(spark, snapshots), default=-1)
    rows = read_log(spark, log_path, schema, newest)
    if newest >= 0:
        old = spark.read.schema(schema).parquet(batch_path(snapshots, newest))
        rows = rows.unionByName(old.withColumn(BATCH_ID, F.lit(newest).cast("long")))
    row = F.max_by(F.struct(*schema.fieldNames()), BATCH_ID).alias("row")
    return rows.groupBy(key).agg(row).select("row.*")


def write_update(df: DataFrame, log_path: str, batch_id: int, key: str | list[str], snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Publish changed rows as a batch and, every so many batches, a snapshot of all keys.

    So a reader opens a bounded number of batches however long the stream runs.
    A batch that is already there is computed all the same: its running totals
    are part of the stream's state, which is only stored when they are.
    """
    spark = df.sparkSession
    if not write_batch(df, log_path, batch_id):
        df.write.format("noop").mode("overwrite").save()
    if (batch_id + 1) % snapshot_every == 0:
        write_batch(latest(spark, log_path, df.schema, key), posixpath.join(log_path, SNAPSHOTS), batch_id)


def newest_version(spark: SparkSession, folder: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The last complete table published in a folder by batch number (only those before a number, if given)."""
    versions = [x for x in _batches(spark, folder) if before is None or x < before]
    return spark.read.schema(schema).parquet(batch_path(folder, versions[-1])) if versions else spark.createDataFrame([], schema)
