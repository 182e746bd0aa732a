"""Data-quality reports that explain where the id- and title-grouped rankings
differ: unknown ids, unrated movies, shared titles, repeated catalogue ids and
users who rated the same movie more than once.

All are aggregations with partial (map-side) combine; joins meet one row per
key on the aggregated side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.dealing import dealt
from reelstats.operators.stats import movie_stats, title_by_movie


def unknown_movie_reviews(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalogue, with their rating counts.

    These rows get the title '' when grouping by id and vanish when grouping
    by title.
    """
    catalogue_ids = films.where(F.col("movie_id").isNotNull()).select("movie_id")
    return (
        movie_stats(ratings)
        .select("movie_id", "review_count")
        .join(catalogue_ids, "movie_id", "left_anti")
    )


def unreviewed_movies(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue ids that no rating names, with their chosen title."""
    rated_ids = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return title_by_movie(films).join(rated_ids, "movie_id", "left_anti")


def repeated_titles(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Exact titles carried by two or more distinct ids, with the number of ids
    and the ratings of those ids (each ratings row once per title)."""
    pairs = (
        films.where(F.col("movie_id").isNotNull() & F.col("title").isNotNull())
        .select("title", "movie_id")
        .distinct()
    )
    counts = movie_stats(ratings).select("movie_id", "review_count")
    return (
        pairs.join(counts, "movie_id", "left")
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("id_count"),
            F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("review_count"),
        )
        .where(F.col("id_count") >= 2)
    )


def repeated_movie_ids(films: DataFrame) -> DataFrame:
    """Catalogue ids on two or more rows: rows, distinct non-null titles, and
    the title the id-grouped rankings use."""
    return (
        films.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("title").alias("title_count"),
            F.coalesce(F.max("title"), F.lit("")).alias("chosen_title"),
        )
        .where(F.col("row_count") >= 2)
    )


def repeat_reviews_by_user(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs rated more than once, with the number of rows and of
    distinct non-null rating values.

    The distinct count is built in two aggregation steps, first per
    (user, movie, rating) and then per pair. Nearly all pairs are unique, so
    rows are dealt out by pair once and both steps work on what is there.
    """
    rows = ratings.where(F.col("movie_id").isNotNull()).select("user_id", "movie_id", "rating")
    per_value = (
        dealt(rows, "user_id", "movie_id")
        .groupBy("user_id", "movie_id", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_value.groupBy("user_id", "movie_id")
        .agg(
            F.sum("n").alias("review_count"),
            F.count("rating").alias("distinct_ratings"),
        )
        .where(F.col("review_count") >= 2)
    )
