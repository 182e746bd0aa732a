"""Lists by genre and by year, expected ratings and suggestions, over the tables `films` and `ratings`.

Beside the lists is SQL stating the same rows, for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import lists, taste
from reelstats.sources import storage
from reelstats.sources.parquet import films, ratings

#: 2017-01-01 00:00 UTC: earlier ratings teach, later ones are predicted.
CUTOFF = 1483228800


def top_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's own top-rated list."""
    return lists.top_rated_by_genre(films(spark, tables_dir), ratings(spark, tables_dir))


TOP_RATED_BY_GENRE_SQL = """
WITH kept AS (
    SELECT movie_id, COUNT(*) AS review_count, AVG(rating) AS avg_rating FROM ratings
    WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING COUNT(*) > 10 AND AVG(rating) > 4.0
),
titles AS (SELECT movie_id, COALESCE(MAX(title), '') AS title FROM films GROUP BY movie_id),
named AS (SELECT DISTINCT movie_id, UNNEST(string_split(genres, '|')) AS genre FROM films)
SELECT genre, RANK() OVER (PARTITION BY genre ORDER BY avg_rating DESC) AS genre_rank,
       movie_id, title, avg_rating, review_count
FROM kept JOIN titles USING (movie_id) JOIN named USING (movie_id)
WHERE genre NOT IN ('', '(no genres listed)')"""


def top_rated_changes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which movies entered or left the top-rated list in each year."""
    return lists.top_rated_changes(films(spark, tables_dir), ratings(spark, tables_dir))


TOP_RATED_CHANGES_BY_YEAR_SQL = """
WITH years AS (
    SELECT DISTINCT movie_id, CAST(year(make_timestamp(ts * 1000000)) AS INT) AS year
    FROM ratings WHERE movie_id IS NOT NULL AND ts IS NOT NULL
),
standing AS (
    SELECT y.movie_id, y.year, COUNT(*) AS review_count, AVG(r.rating) AS avg_rating,
           COALESCE(COUNT(*) > 10 AND AVG(r.rating) > 4.0, FALSE) AS listed
    FROM years y JOIN ratings r ON r.movie_id = y.movie_id AND year(make_timestamp(r.ts * 1000000)) <= y.year
    GROUP BY y.movie_id, y.year
),
compared AS (
    SELECT *, LAG(listed, 1, FALSE) OVER (PARTITION BY movie_id ORDER BY year) AS before FROM standing
),
titles AS (SELECT movie_id, MAX(title) AS title FROM films GROUP BY movie_id)
SELECT year, movie_id, COALESCE(title, '') AS title, CASE WHEN listed THEN 'entered' ELSE 'left' END AS change,
       review_count, avg_rating
FROM compared LEFT JOIN titles USING (movie_id) WHERE listed <> before"""


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings expected since the cutoff, by a model of those before it."""
    dated = ratings(spark, tables_dir).where(F.col("movie_id").isNotNull())
    model = storage.fresh_work_dir(spark, "taste")
    taste.train(dated.where(F.col("ts") < CUTOFF), model)
    return taste.predict(dated.where(F.col("ts") >= CUTOFF), model)


def recommend_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten movies for every user that they have not rated yet."""
    return taste.recommend(films(spark, tables_dir), ratings(spark, tables_dir), storage.fresh_work_dir(spark, "suggestions"))
