"""Exports of the id-grouped results as tab-separated text, and their round
trips, over the typed `films` and `ratings` tables.

Files go to a fresh folder under the session's shared work root
(`spark.checkpoint.dir`). An export returns the written file read back,
numbered by line; a round trip writes a result folder and reads it back
with the declared result schema.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import rankings
from reelstats.plans.jobs import export_sorted
from reelstats.plans.table_queries import POPULARITY_BY_TITLE_SQL, TOP_RATED_BY_TITLE_SQL
from reelstats.sources import storage, tsv
from reelstats.sources.parquet import films, ratings


def _export(spark: SparkSession, rows: DataFrame, kind: str) -> DataFrame:
    folder = storage.fresh_work_dir(spark, f"export-{kind}")
    path = posixpath.join(folder, f"{kind}.tsv")
    rows.write.parquet(posixpath.join(folder, "result"))  # read twice: for the file and for what can't go into it
    rejected = export_sorted(spark.read.schema(rows.schema).parquet(posixpath.join(folder, "result")), kind, path)
    rejected.write.parquet(posixpath.join(folder, "rejected"))
    return tsv.read_file_lines(spark, path)


def export_popularity_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = rankings.popularity_rows(films(spark, tables_dir), ratings(spark, tables_dir))
    return _export(spark, rows, tsv.POPULARITY)


def export_top_rated_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = rankings.top_rated_rows(films(spark, tables_dir), ratings(spark, tables_dir))
    return _export(spark, rows, tsv.TOP_RATED)


def export_popularity_by_title_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = rankings.popularity_rows(films(spark, tables_dir), ratings(spark, tables_dir), rankings.BY_TITLE)
    return _export(spark, rows, tsv.POPULARITY)


def export_top_rated_by_title_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = rankings.top_rated_rows(films(spark, tables_dir), ratings(spark, tables_dir), rankings.BY_TITLE)
    return _export(spark, rows, tsv.TOP_RATED)


def _round_trip(spark: SparkSession, rows: DataFrame, kind: str) -> DataFrame:
    folder = posixpath.join(storage.fresh_work_dir(spark, f"round-trip-{kind}"), "result")
    tsv.write_folder(rows, kind, folder)
    return tsv.read_result(spark, folder, kind)


def tsv_round_trip_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = rankings.popularity_rows(films(spark, tables_dir), ratings(spark, tables_dir))
    return _round_trip(spark, rows, tsv.POPULARITY)


def tsv_round_trip_top_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = rankings.top_rated_rows(films(spark, tables_dir), ratings(spark, tables_dir))
    return _round_trip(spark, rows, tsv.TOP_RATED)


# Reference SQL (DuckDB) for the lines of the exported files, over views
# `films` and `ratings`. Doubles print as the shortest round-trip decimal.
EXPORT_POPULARITY_TSV_SQL = """
WITH stats AS (
    SELECT movie_id, COUNT(*) AS review_count FROM ratings
    WHERE movie_id IS NOT NULL GROUP BY movie_id
),
titles AS (
    SELECT movie_id, COALESCE(MAX(title), '') AS title FROM films
    WHERE movie_id IS NOT NULL GROUP BY movie_id
),
rows AS (
    SELECT s.review_count, COALESCE(t.title, '') AS title
    FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
    WHERE NOT regexp_matches(COALESCE(t.title, ''), '[\\t\\n\\r]')
)
SELECT ROW_NUMBER() OVER (ORDER BY review_count, title) AS line_no,
       CAST(review_count AS VARCHAR) || chr(9) || title AS line
FROM rows"""

TSV_ROUND_TRIP_POPULARITY_SQL = """
WITH stats AS (
    SELECT movie_id, COUNT(*) AS review_count FROM ratings
    WHERE movie_id IS NOT NULL GROUP BY movie_id
),
titles AS (
    SELECT movie_id, COALESCE(MAX(title), '') AS title FROM films
    WHERE movie_id IS NOT NULL GROUP BY movie_id
)
SELECT s.review_count, COALESCE(t.title, '') AS title
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
WHERE NOT regexp_matches(COALESCE(t.title, ''), '[\\t\\n\\r]')"""

TSV_ROUND_TRIP_TOP_RATED_SQL = """
WITH stats AS (
    SELECT movie_id, COUNT(*) AS review_count, AVG(rating) AS avg_rating FROM ratings
    WHERE movie_id IS NOT NULL GROUP BY movie_id
),
titles AS (
    SELECT movie_id, COALESCE(MAX(title), '') AS title FROM films
    WHERE movie_id IS NOT NULL GROUP BY movie_id
)
SELECT COALESCE(t.title, '') AS title, s.avg_rating, s.review_count
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
WHERE s.review_count > 10 AND s.avg_rating > 4.0
  AND NOT regexp_matches(COALESCE(t.title, ''), '[\\t\\n\\r]')"""

EXPORT_TOP_RATED_TSV_SQL = """
WITH stats AS (
    SELECT movie_id, COUNT(*) AS review_count, AVG(rating) AS avg_rating FROM ratings
    WHERE movie_id IS NOT NULL GROUP BY movie_id
),
titles AS (
    SELECT movie_id, COALESCE(MAX(title), '') AS title FROM films
    WHERE movie_id IS NOT NULL GROUP BY movie_id
),
rows AS (
    SELECT COALESCE(t.title, '') AS title, s.avg_rating, s.review_count
    FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
    WHERE s.review_count > 10 AND s.avg_rating > 4.0
      AND NOT regexp_matches(COALESCE(t.title, ''), '[\\t\\n\\r]')
)
SELECT ROW_NUMBER() OVER (ORDER BY avg_rating, title, review_count) AS line_no,
       title || chr(9) || CAST(avg_rating AS VARCHAR) || chr(9) || CAST(review_count AS VARCHAR) AS line
FROM rows"""

EXPORT_POPULARITY_BY_TITLE_TSV_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY review_count, title) AS line_no,
       CAST(review_count AS VARCHAR) || chr(9) || title AS line
FROM ({POPULARITY_BY_TITLE_SQL}) WHERE NOT regexp_matches(title, '[\\t\\n\\r]')"""

EXPORT_TOP_RATED_BY_TITLE_TSV_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY avg_rating, title, review_count) AS line_no,
       title || chr(9) || CAST(avg_rating AS VARCHAR) || chr(9) || CAST(review_count AS VARCHAR) AS line
FROM ({TOP_RATED_BY_TITLE_SQL}) WHERE NOT regexp_matches(title, '[\\t\\n\\r]')"""
