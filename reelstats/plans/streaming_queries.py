"""Streaming rankings run to the end of the `ratings` table and read back.

Each query streams the ratings table (storage order, late rows included),
keeps its state under a fresh folder of the shared work root, runs until all
available data is consumed, and returns the current result table, which then
equals the batch ranking over the same rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import storage
from reelstats.sources.parquet import films, table_path
from reelstats.streaming import running, surges


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    work = storage.fresh_work_dir(spark, name)
    return posixpath.join(work, "checkpoint"), work


def streaming_popularity_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, work = _folders(spark, "stream-popularity")
    log = posixpath.join(work, "totals")
    stream = running.read_ratings_stream(spark, table_path(tables_dir, "ratings"))
    running.start_movie_totals(stream, log, checkpoint).awaitTermination()
    return running.popularity_from_totals(films(spark, tables_dir), running.current_movie_totals(spark, log))


def streaming_top_rated_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, work = _folders(spark, "stream-top-rated")
    log, published = posixpath.join(work, "totals"), posixpath.join(work, "published")
    stream = running.read_ratings_stream(spark, table_path(tables_dir, "ratings"))
    running.start_top_rated(stream, films(spark, tables_dir), log, published, checkpoint).awaitTermination()
    return (
        running.latest_published(spark, published)
        .select("title", "avg_rating", "review_count")
        .orderBy("avg_rating", "title", "review_count")
    )


def streaming_popularity_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    checkpoint, work = _folders(spark, "stream-titles")
    log = posixpath.join(work, "totals")
    stream = running.read_ratings_stream(spark, table_path(tables_dir, "ratings"))
    running.start_movie_totals(stream, log, checkpoint).awaitTermination()
    return running.title_popularity_from_totals(films(spark, tables_dir), running.current_movie_totals(spark, log))


def streaming_rating_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a movie got many more ratings than usual, after the whole stream."""
    checkpoint, work = _folders(spark, "stream-surges")
    alerts = posixpath.join(work, "alerts")
    stream = running.read_ratings_stream(spark, table_path(tables_dir, "ratings"))
    surges.start_surge_alerts(stream, posixpath.join(work, "weeks"), alerts, checkpoint).awaitTermination()
    return surges.current_alerts(spark, alerts)


STREAMING_RATING_SURGES_SQL = """
WITH weeks AS (
    SELECT movie_id, CAST(epoch(date_trunc('week', make_timestamp(ts * 1000000))) AS BIGINT) AS week_start, COUNT(*) AS review_count
    FROM ratings WHERE movie_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, COALESCE(SUM(review_count) OVER (PARTITION BY movie_id ORDER BY week_start RANGE BETWEEN 2419200 PRECEDING AND 1 PRECEDING), 0) / 4 AS usual_count
    FROM weeks
)
SELECT * FROM compared WHERE review_count > 10 AND review_count > 3 * usual_count"""
