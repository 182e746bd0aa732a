"""Alerts for movies that suddenly get many more ratings than usual, while ratings stream in.

The stream's state is one count for each movie and week. There is no watermark:
a late row counts in the week of its time, however late it comes. After each
micro-batch the alerts of all movies that it changed are judged anew, so a late
row can also withdraw one. Each batch publishes a complete table of alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from reelstats.sources import storage
from reelstats.streaming import batch_log

WEEK = 7 * 86400
#: A Monday, 00:00 UTC.
MONDAY = 4 * 86400

WEEKLY_COUNTS = StructType([StructField(x, LongType()) for x in ("movie_id", "week_start", "review_count")])
SURGES = StructType([*WEEKLY_COUNTS.fields, StructField("usual_count", DoubleType())])


def weekly_counts(ratings: DataFrame) -> DataFrame:
    """Rows of each movie in each week; those without `movie_id` or `ts` are left out."""
    start = F.col("ts") - F.pmod(F.col("ts") - MONDAY, F.lit(WEEK))
    return ratings.where("movie_id is not null and ts is not null").groupBy("movie_id", start.alias("week_start")).agg(F.count("*").alias("review_count"))


def surges(counts: DataFrame, reviews_above: int = 10, times_usual: float = 3, weeks: int = 4) -> DataFrame:
    """Weeks with more than `reviews_above` ratings and more than `times_usual` the mean of the `weeks` before."""
    before = Window.partitionBy("movie_id").orderBy("week_start").rangeBetween(-weeks * WEEK, -1)
    usual = F.coalesce(F.sum("review_count").over(before), F.lit(0)) / weeks
    found = counts.select("movie_id", "week_start", "review_count", usual.alias("usual_count"))
    return found.where((F.col("review_count") > reviews_above) & (F.col("review_count") > times_usual * F.col("usual_count")))


def start_surge_alerts(
    ratings: DataFrame, log_path: str, alerts_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep weekly counts in the batch log at `log_path` and publish alerts as `<alerts_path>/batch_id=k`.

    A restarted stream goes on from its checkpoint and counts no row twice.
    """
    spark = ratings.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_log.write_update(batch, log_path, batch_id, ["movie_id", "week_start"])
        if storage.exists(spark, batch_log.batch_path(alerts_path, batch_id)):
            return
        changed = spark.read.schema(WEEKLY_COUNTS).parquet(batch_log.batch_path(log_path, batch_id)).select("movie_id").distinct()
        counts = batch_log.latest(spark, log_path, WEEKLY_COUNTS, ["movie_id", "week_start"])
        kept = batch_log.newest_version(spark, alerts_path, SURGES, before=batch_id).join(changed, "movie_id", "left_anti")
        batch_log.write_batch(kept.unionByName(surges(counts.join(changed, "movie_id", "left_semi"))), alerts_path, batch_id)

    writer = weekly_counts(ratings).writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return batch_log.newest_version(spark, alerts_path, SURGES)
