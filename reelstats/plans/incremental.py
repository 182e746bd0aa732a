"""Per-movie statistics maintained by merging batches of new ratings.

A batch is some rows that arrived together, under an id of their own. It is
reduced to per-movie totals and merged into the statistics table: new ids
inserted, existing ids summed. So rows count whenever they arrive, however old
they are. Every merge writes a complete new version of the table
(`<stats>/<seq>_<batch>`) into a hidden staging folder and moves it into
place; that move is the commit. Readers take the newest version, so they
never see a half-written table, and a batch whose version exists is already
applied, so repeating it changes nothing.

A large delivery can be merged in parts, by UTC calendar year of `ts` (oldest
first; rows without a timestamp come last). Each part is a batch, and a run
that was stopped resumes at the next one.

After each merge the published top-rated table can be rewritten from the new
statistics version alone, without rescanning ratings.

A batch is selected with a plain range predicate on `ts`, which Parquet
row-group statistics turn into skipped row groups when ratings are stored
roughly in time order. Each version is read back from storage, so lineage
stays one merge deep however many batches are applied.
"""

from __future__ import annotations

import calendar
import datetime
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import rankings
from reelstats.operators.stats import movie_stats, title_by_movie
from reelstats.sources import storage
from reelstats.sources.parquet import films, ratings

NO_TIMESTAMP = "none"

_TOTALS = ["review_count", "rated_count", "rating_sum"]


def yearly_batches(ratings: DataFrame) -> list[tuple[str, int | None, int | None]]:
    """(key, start, end) of every UTC year between the oldest and newest
    timestamp, then the batch of rows without a timestamp."""
    low, high = ratings.agg(F.min("ts"), F.max("ts")).first()
    batches: list[tuple[str, int | None, int | None]] = []
    if low is not None:
        first = _year_of(low)
        last = _year_of(high)
        for year in range(first, last + 1):
            start = calendar.timegm((year, 1, 1, 0, 0, 0))
            end = calendar.timegm((year + 1, 1, 1, 0, 0, 0))
            batches.append((str(year), start, end))
    batches.append((NO_TIMESTAMP, None, None))
    return batches


def _year_of(ts: int) -> int:
    return (datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=ts)).year


def batch_rows(ratings: DataFrame, start: int | None, end: int | None) -> DataFrame:
    if start is None:
        return ratings.where(F.col("ts").isNull())
    return ratings.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))


def _versions(spark: SparkSession, folder: str) -> list[str]:
    if not storage.exists(spark, folder):
        return []
    return [n for n in storage.list_names(spark, folder) if not n.startswith(("_", "."))]


def applied_batches(spark: SparkSession, stats_dir: str) -> list[str]:
    return [name.split("_", 1)[1] for name in _versions(spark, stats_dir)]


def current_stats(spark: SparkSession, stats_dir: str) -> DataFrame:
    """The newest committed statistics version (empty before the first merge)."""
    versions = _versions(spark, stats_dir)
    if not versions:
        return spark.createDataFrame([], schemas.MOVIE_STATS)
    return spark.read.schema(schemas.MOVIE_STATS).parquet(posixpath.join(stats_dir, versions[-1]))


def merge_totals(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert per-movie totals: ids in either side, totals added."""
    merged = current.select("movie_id", *_TOTALS).alias("c").join(
        delta.select("movie_id", *_TOTALS).alias("d"), "movie_id", "full_outer"
    )

    def add(name: str) -> F.Column:
        return F.coalesce(F.col(f"c.{name}"), F.lit(0)) + F.coalesce(F.col(f"d.{name}"), F.lit(0))

    rating_sum = F.when(
        F.col("c.rating_sum").isNull() & F.col("d.rating_sum").isNull(), F.lit(None)
    ).otherwise(add("rating_sum").cast("double"))
    return merged.select(
        "movie_id",
        add("review_count").cast("bigint").alias("review_count"),
        add("rated_count").cast("bigint").alias("rated_count"),
        rating_sum.alias("rating_sum"),
    ).withColumn("avg_rating", F.try_divide("rating_sum", "rated_count"))


def _publish(df: DataFrame, folder: str, name: str) -> None:
    spark = df.sparkSession
    target = posixpath.join(folder, name)
    staging = storage.staging_path(target)
    df.write.parquet(staging)
    storage.rename(spark, staging, target)


def publish_top_rated(
    stats: DataFrame,
    films: DataFrame,
    top_rated_dir: str,
    version: str,
    reviews_above: int = rankings.REVIEWS_ABOVE,
    rating_above: float = rankings.RATING_ABOVE,
) -> None:
    """Write a new version of the top-rated table from a statistics version."""
    rows = (
        stats.where(
            (F.col("review_count") > F.lit(reviews_above))
            & (F.col("avg_rating") > F.lit(float(rating_above)))
        )
        .join(title_by_movie(films), "movie_id", "left")
        .select(F.coalesce("title", F.lit("")).alias("title"), "avg_rating", "review_count")
    )
    _publish(rows, top_rated_dir, version)


def current_top_rated(spark: SparkSession, top_rated_dir: str) -> DataFrame:
    versions = _versions(spark, top_rated_dir)
    if not versions:
        return spark.createDataFrame([], schemas.TOP_RATED)
    return spark.read.schema(schemas.TOP_RATED).parquet(posixpath.join(top_rated_dir, versions[-1]))


def merge_batch(
    spark: SparkSession,
    new_rows: DataFrame,
    batch_id: str,
    stats_dir: str,
    films: DataFrame | None = None,
    top_rated_dir: str | None = None,
) -> bool:
    """Add the totals of `new_rows`; tells whether that was still to do.

    `batch_id` names these rows for good: a batch of the same id is taken to
    be the same rows and is not added again. Versions are numbered in commit
    order (`<n>_<batch>`), so the newest is always the last name. With `films`
    and `top_rated_dir`, the top-rated table is brought up to date, also if an
    earlier run stopped between the two writes.
    """
    fresh = batch_id not in applied_batches(spark, stats_dir)
    if fresh:
        version = f"{len(_versions(spark, stats_dir)):06d}_{batch_id}"
        _publish(merge_totals(current_stats(spark, stats_dir), movie_stats(new_rows)), stats_dir, version)
    _refresh(spark, stats_dir, films, top_rated_dir)
    return fresh


def merge_yearly(
    spark: SparkSession,
    ratings: DataFrame,
    stats_dir: str,
    films: DataFrame | None = None,
    top_rated_dir: str | None = None,
    delivery: str = "first",
) -> int:
    """Merge one delivery of ratings year by year; returns how many batches were still to do.

    `ratings` holds the rows of this delivery only, and `delivery` is its id:
    rows of an old year that arrive in a later delivery are added too.
    """
    return sum(
        merge_batch(spark, batch_rows(ratings, start, end), f"{delivery}-{year}", stats_dir, films, top_rated_dir)
        for year, start, end in yearly_batches(ratings)
    )


def _refresh(spark: SparkSession, stats_dir: str, films: DataFrame | None, top_rated_dir: str | None) -> None:
    """Publish the top-rated table for the newest statistics version if it
    has not been published yet."""
    if top_rated_dir is None or films is None:
        return
    versions = _versions(spark, stats_dir)
    if versions and versions[-1] not in _versions(spark, top_rated_dir):
        stats = spark.read.schema(schemas.MOVIE_STATS).parquet(posixpath.join(stats_dir, versions[-1]))
        publish_top_rated(stats, films, top_rated_dir, versions[-1])


def incremental_movie_stats_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the ratings table year by year into a fresh statistics table."""
    stats_dir = storage.fresh_work_dir(spark, "movie-stats")
    merge_yearly(spark, ratings(spark, tables_dir), stats_dir)
    return current_stats(spark, stats_dir)


def incremental_top_rated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge yearly and republish the top-rated table after every batch."""
    work = storage.fresh_work_dir(spark, "top-rated-refresh")
    stats_dir, top_dir = posixpath.join(work, "stats"), posixpath.join(work, "top_rated")
    merge_yearly(spark, ratings(spark, tables_dir), stats_dir, films(spark, tables_dir), top_dir)
    return current_top_rated(spark, top_dir).orderBy("avg_rating", "title", "review_count")
