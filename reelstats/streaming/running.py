"""Rankings kept current while ratings stream in.

Per-movie totals are Structured Streaming state: a grouped
aggregation with no watermark, so late rows are never dropped however old
their timestamp, and the state holds one row per key. Each micro-batch emits
only the keys it changed (update mode) with their full current totals; a
`foreachBatch` sink logs them per batch, exactly once (see batch_log), and
the current table is the latest row of each key. Title-grouped counts are those
totals joined to the catalogue, so a movie with a tenth of all ratings reaches
the join as one row. The checkpoint folder holds
offsets and state, so a restarted query resumes without double counting.

For the top-rated list, each batch also publishes a new version of the list:
the previous version without the changed ids, plus the changed ids that now
qualify. Only ids whose totals changed can enter or leave the list, so the
update costs the size of the list plus the batch, not a rescan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelstats import schemas
from reelstats.operators import rankings
from reelstats.operators.stats import title_by_movie
from reelstats.sources import storage
from reelstats.streaming import batch_log

MOVIE_TOTALS = StructType(schemas.MOVIE_STATS.fields[:4])
PUBLISHED = StructType([schemas.MOVIE_STATS["movie_id"], *schemas.TOP_RATED.fields])


def read_ratings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings Parquet files (a folder, a single file or a glob) as a stream
    with the declared schema, in file order."""
    if not path.endswith("/") and storage.exists(spark, path) and not storage.is_dir(spark, path):
        head, name = posixpath.split(path)
        path = posixpath.join(head, "{" + name + "}")
    reader = spark.readStream.schema(schemas.RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Running per-movie totals of a ratings stream."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count("rating").alias("rated_count"),
            F.sum("rating").alias("rating_sum"),
        )
    )


def _start(updates: DataFrame, handle, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_movie_totals(
    ratings: DataFrame, log_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-movie totals current in the batch log at `log_path`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_log.write_update(batch, log_path, batch_id, "movie_id")

    return _start(movie_totals(ratings), handle, checkpoint, available_now, f"movie_totals_{abs(hash(log_path))}")


def current_movie_totals(spark: SparkSession, log_path: str) -> DataFrame:
    totals = batch_log.latest(spark, log_path, MOVIE_TOTALS, "movie_id")
    return totals.withColumn("avg_rating", F.try_divide("rating_sum", "rated_count"))


def popularity_from_totals(films: DataFrame, totals: DataFrame) -> DataFrame:
    """(review_count, title) per movie id from current totals, ordered."""
    return (
        totals.join(title_by_movie(films), "movie_id", "left")
        .select("review_count", F.coalesce("title", F.lit("")).alias("title"))
        .orderBy("review_count", "title")
    )


def title_popularity_from_totals(films: DataFrame, totals: DataFrame) -> DataFrame:
    """(review_count, title) per exact title from current totals, ordered; each
    catalogue row of an id counts its ratings, and a null title is ''."""
    catalogue = films.select("movie_id", F.coalesce("title", F.lit("")).alias("title"))
    counts = catalogue.join(totals, "movie_id").groupBy("title").agg(F.sum("review_count").alias("review_count"))
    return counts.select("review_count", "title").orderBy("review_count", "title")


def start_top_rated(
    ratings: DataFrame,
    films: DataFrame,
    log_path: str,
    published_path: str,
    checkpoint: str,
    available_now: bool = True,
    reviews_above: int = rankings.REVIEWS_ABOVE,
    rating_above: float = rankings.RATING_ABOVE,
) -> StreamingQuery:
    """Keep per-movie totals as state and publish the top-rated list after
    every micro-batch as `<published_path>/batch_id=k`."""
    spark = ratings.sparkSession
    titles = title_by_movie(films)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_log.write_update(batch, log_path, batch_id, "movie_id")
        if storage.exists(spark, batch_log.batch_path(published_path, batch_id)):
            return
        changed = spark.read.schema(MOVIE_TOTALS).parquet(batch_log.batch_path(log_path, batch_id))
        changed = changed.withColumn("avg_rating", F.try_divide("rating_sum", "rated_count"))
        entering = (
            changed.where(
                (F.col("review_count") > F.lit(reviews_above))
                & (F.col("avg_rating") > F.lit(float(rating_above)))
            )
            .join(titles, "movie_id", "left")
            .select("movie_id", F.coalesce("title", F.lit("")).alias("title"), "avg_rating", "review_count")
        )
        previous = latest_published(spark, published_path, before=batch_id)
        kept = previous.join(changed.select("movie_id"), "movie_id", "left_anti")
        batch_log.write_batch(kept.unionByName(entering), published_path, batch_id)

    return _start(movie_totals(ratings), handle, checkpoint, available_now, f"top_rated_{abs(hash(log_path))}")


def latest_published(spark: SparkSession, published_path: str, before: int | None = None) -> DataFrame:
    """The newest complete version of the published top-rated list (only
    versions older than `before`, when given)."""
    versions = []
    if storage.exists(spark, published_path):
        for name in storage.list_names(spark, published_path):
            if name.startswith(f"{batch_log.BATCH_ID}="):
                number = int(name.split("=", 1)[1])
                if before is None or number < before:
                    versions.append(number)
    if not versions:
        return spark.createDataFrame([], PUBLISHED)
    path = batch_log.batch_path(published_path, max(versions))
    return spark.read.schema(PUBLISHED).parquet(path)
