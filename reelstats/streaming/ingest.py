"""Ingest rating CSV files as they arrive.

A file stream over the delivery folder hands each micro-batch its new files
(never splitting a file across batches). Each batch numbers the lines of its
files, judges them like the batch parser (headers anywhere dropped, blank
lines skipped, malformed lines quarantined), and appends the valid rows to
the ratings table and the malformed lines to the quarantine table, both as
exactly-once batch logs. The checkpoint records which files were taken, so a
restart resumes with the next file; a batch replayed after a stop finds its
output already published and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstats import schemas
from reelstats.sources import csv_lines, storage
from reelstats.streaming import batch_log

QUARANTINE = schemas.LINES


def start_rating_ingest(
    spark: SparkSession,
    source_dir: str,
    ratings_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ingesting rating CSV files from `source_dir`.

    Unless told otherwise, a batch takes up to one file for each task that can
    run at once: a file by itself keeps a single task busy, and every batch has
    a fixed cost.
    """
    max_files_per_trigger = max_files_per_trigger or spark.sparkContext.defaultParallelism
    stream = (
        spark.readStream.option("lineSep", "\n")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .text(source_dir)
        .select("value", "_metadata")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = csv_lines.classify_rating_lines(csv_lines.with_split_columns(batch))
        work = storage.fresh_work_dir(spark, "ingest")
        try:
            valid, malformed = csv_lines.store_judged(judged, schemas.RATING_ROWS.fieldNames(), work)
            batch_log.write_batch(valid, ratings_path, batch_id)
            batch_log.write_batch(malformed, quarantine_path, batch_id)
        finally:
            storage.delete_own(spark, work)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def ingested_ratings(spark: SparkSession, ratings_path: str) -> DataFrame:
    """The ratings table built so far: (file, line_no, user_id, movie_id, rating, ts)."""
    return batch_log.read_log(spark, ratings_path, schemas.RATING_ROWS).drop(batch_log.BATCH_ID)


def quarantined_lines(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return batch_log.read_log(spark, quarantine_path, QUARANTINE).drop(batch_log.BATCH_ID)
