"""Ranking and diagnostic queries over the typed `films` and `ratings` tables.

Each function takes the SparkSession and the folder holding
`<name>.parquet` tables and returns a lazy DataFrame. Beside each query is
SQL stating the same result row by row over views named `films` and
`ratings`; the tests run it in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import approx, diagnostics, rankings
from reelstats.operators.stats import movie_stats
from reelstats.sources.parquet import films, ratings

# Shared SQL building blocks: per-id rating totals and the per-id title.
_STATS_CTE = """
stats AS (
    SELECT movie_id, COUNT(*) AS review_count, COUNT(rating) AS rated_count,
           SUM(rating) AS rating_sum, AVG(rating) AS avg_rating
    FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
),
titles AS (
    SELECT movie_id, COALESCE(MAX(title), '') AS title
    FROM films WHERE movie_id IS NOT NULL GROUP BY movie_id
)"""

_JOINED_BY_TITLE = """
FROM films f JOIN ratings r ON f.movie_id = r.movie_id
GROUP BY COALESCE(f.title, '')"""


def popularity_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.popularity(films(spark, tables_dir), ratings(spark, tables_dir), rankings.BY_MOVIE)


POPULARITY_BY_MOVIE_SQL = f"""WITH {_STATS_CTE}
SELECT s.review_count, COALESCE(t.title, '') AS title
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
ORDER BY review_count, title"""


def popularity_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.popularity(films(spark, tables_dir), ratings(spark, tables_dir), rankings.BY_TITLE)


POPULARITY_BY_TITLE_SQL = f"""
SELECT COUNT(*) AS review_count, COALESCE(f.title, '') AS title {_JOINED_BY_TITLE}
ORDER BY review_count, title"""


def top_rated_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_rated(films(spark, tables_dir), ratings(spark, tables_dir), rankings.BY_MOVIE)


def _top_rated_by_movie_sql(reviews_above: int, rating_above: float) -> str:
    return f"""WITH {_STATS_CTE}
SELECT COALESCE(t.title, '') AS title, s.avg_rating, s.review_count
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
WHERE s.review_count > {reviews_above} AND s.avg_rating > {rating_above}
ORDER BY avg_rating, title, review_count"""


TOP_RATED_BY_MOVIE_SQL = _top_rated_by_movie_sql(10, 4.0)


def top_rated_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_rated(films(spark, tables_dir), ratings(spark, tables_dir), rankings.BY_TITLE)


TOP_RATED_BY_TITLE_SQL = f"""
SELECT COALESCE(f.title, '') AS title, AVG(r.rating) AS avg_rating, COUNT(*) AS review_count
{_JOINED_BY_TITLE}
HAVING COUNT(*) > 10 AND AVG(r.rating) > 4.0
ORDER BY avg_rating, title"""


def top_rated_custom_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id-grouped top-rated list with more than 100 ratings averaging above 3.5."""
    return rankings.top_rated(
        films(spark, tables_dir),
        ratings(spark, tables_dir),
        rankings.BY_MOVIE,
        reviews_above=100,
        rating_above=3.5,
    )


TOP_RATED_CUSTOM_THRESHOLDS_SQL = _top_rated_by_movie_sql(100, 3.5)


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_stats(ratings(spark, tables_dir))


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, COUNT(*) AS review_count, COUNT(rating) AS rated_count,
       SUM(rating) AS rating_sum, AVG(rating) AS avg_rating
FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id"""


def title_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.title_rating_stats(films(spark, tables_dir), ratings(spark, tables_dir))


TITLE_RATING_STATS_SQL = f"""
SELECT COALESCE(f.title, '') AS title, COUNT(*) AS review_count, AVG(r.rating) AS avg_rating
{_JOINED_BY_TITLE}"""


def popularity_collapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.popularity_collapsed(films(spark, tables_dir), ratings(spark, tables_dir))


POPULARITY_COLLAPSED_SQL = f"""WITH {_STATS_CTE}
SELECT DISTINCT s.review_count, COALESCE(t.title, '') AS title
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
ORDER BY review_count, title"""


def top_rated_collapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_rated_collapsed(films(spark, tables_dir), ratings(spark, tables_dir))


TOP_RATED_COLLAPSED_SQL = f"""WITH {_STATS_CTE}
SELECT COALESCE(t.title, '') AS title, s.avg_rating, MIN(s.review_count) AS review_count
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id
WHERE s.review_count > 10 AND s.avg_rating > 4.0
GROUP BY 1, 2
ORDER BY avg_rating, title"""


def ranking_report_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.ranking_report(films(spark, tables_dir), ratings(spark, tables_dir))


RANKING_REPORT_BY_MOVIE_SQL = f"""WITH {_STATS_CTE}
SELECT s.movie_id, COALESCE(t.title, '') AS title, s.review_count, s.avg_rating,
       COALESCE(s.review_count > 10 AND s.avg_rating > 4.0, FALSE) AS top_rated
FROM stats s LEFT JOIN titles t ON s.movie_id = t.movie_id"""


def unknown_movie_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.unknown_movie_reviews(films(spark, tables_dir), ratings(spark, tables_dir))


UNKNOWN_MOVIE_REVIEWS_SQL = """
SELECT movie_id, COUNT(*) AS review_count FROM ratings
WHERE movie_id IS NOT NULL
  AND movie_id NOT IN (SELECT movie_id FROM films WHERE movie_id IS NOT NULL)
GROUP BY movie_id"""


def unreviewed_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.unreviewed_movies(films(spark, tables_dir), ratings(spark, tables_dir))


UNREVIEWED_MOVIES_SQL = """
SELECT movie_id, COALESCE(MAX(title), '') AS title FROM films
WHERE movie_id IS NOT NULL
  AND movie_id NOT IN (SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL)
GROUP BY movie_id"""


def repeated_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.repeated_titles(films(spark, tables_dir), ratings(spark, tables_dir))


REPEATED_TITLES_SQL = """
WITH pairs AS (
    SELECT DISTINCT title, movie_id FROM films
    WHERE title IS NOT NULL AND movie_id IS NOT NULL
),
shared AS (
    SELECT title, COUNT(*) AS id_count FROM pairs GROUP BY title HAVING COUNT(*) >= 2
)
SELECT s.title, s.id_count,
       (SELECT COUNT(*) FROM ratings r
        WHERE r.movie_id IN (SELECT p.movie_id FROM pairs p WHERE p.title = s.title)) AS review_count
FROM shared s"""


def repeated_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.repeated_movie_ids(films(spark, tables_dir))


REPEATED_MOVIE_IDS_SQL = """
SELECT movie_id, COUNT(*) AS row_count, COUNT(DISTINCT title) AS title_count,
       COALESCE(MAX(title), '') AS chosen_title
FROM films WHERE movie_id IS NOT NULL
GROUP BY movie_id HAVING COUNT(*) >= 2"""


def repeat_reviews_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.repeat_reviews_by_user(ratings(spark, tables_dir))


REPEAT_REVIEWS_BY_USER_SQL = """
SELECT user_id, movie_id, COUNT(*) AS review_count, COUNT(DISTINCT rating) AS distinct_ratings
FROM ratings WHERE movie_id IS NOT NULL
GROUP BY user_id, movie_id HAVING COUNT(*) >= 2"""


def approx_popularity_by_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_popularity_by_movie(ratings(spark, tables_dir))


def approx_popularity_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_popularity_by_title(films(spark, tables_dir), ratings(spark, tables_dir))
