"""Popularity and top-rated rankings, grouped by movie id or by exact title.

Grouping by id gives every rated id one row (ids missing from the catalogue
get the title ''); grouping by title pools all ids that share a title and
drops ratings of unknown ids, as an inner join does. Thresholds are strict and
are tested after pooling, so two ids with six ratings each can qualify
together under one title although neither does alone.

Results are totally ordered with a range-partitioned parallel sort; nothing
is gathered on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.stats import movie_stats, title_by_movie, title_stats, titled_movie_stats

BY_MOVIE = "movie"
BY_TITLE = "title"

REVIEWS_ABOVE = 10
RATING_ABOVE = 4.0


def _check_by(by: str) -> None:
    if by not in (BY_MOVIE, BY_TITLE):
        raise ValueError(f"by must be {BY_MOVIE!r} or {BY_TITLE!r}, got {by!r}")


def popularity_rows(films: DataFrame, ratings: DataFrame, by: str = BY_MOVIE) -> DataFrame:
    """(review_count, title) per rated movie id or per title, unordered."""
    _check_by(by)
    if by == BY_MOVIE:
        return titled_movie_stats(films, ratings).select("review_count", "title")
    return title_stats(films, ratings).select("review_count", "title")


def popularity(films: DataFrame, ratings: DataFrame, by: str = BY_MOVIE) -> DataFrame:
    """Rating count per movie id (titled) or per title, ascending by count then title.

    Every ratings row counts: exact repeats, re-ratings, null and out-of-range
    ratings. Movies without ratings give no row. Equal rows are all kept.
    """
    return popularity_rows(films, ratings, by).orderBy("review_count", "title")


def top_rated_rows(
    films: DataFrame,
    ratings: DataFrame,
    by: str = BY_MOVIE,
    reviews_above: int = REVIEWS_ABOVE,
    rating_above: float = RATING_ABOVE,
) -> DataFrame:
    """(title, avg_rating, review_count) passing both strict thresholds, unordered.

    The filter runs on the per-id (or per-title) aggregate before the title
    join, so only qualifying ids reach the join.
    """
    _check_by(by)
    passes = (F.col("review_count") > F.lit(reviews_above)) & (
        F.col("avg_rating") > F.lit(float(rating_above))
    )
    if by == BY_MOVIE:
        kept = movie_stats(ratings).where(passes)
        return (
            kept.join(title_by_movie(films), "movie_id", "left")
            .select(F.coalesce("title", F.lit("")).alias("title"), "avg_rating", "review_count")
        )
    return title_stats(films, ratings).where(passes).select("title", "avg_rating", "review_count")


def top_rated(
    films: DataFrame,
    ratings: DataFrame,
    by: str = BY_MOVIE,
    reviews_above: int = REVIEWS_ABOVE,
    rating_above: float = RATING_ABOVE,
) -> DataFrame:
    """Movies (or titles) with more than `reviews_above` ratings and an average
    above `rating_above`, ascending by average, then title, then count.

    The average is the mean of the non-null ratings as stored, never rounded.
    """
    return top_rated_rows(films, ratings, by, reviews_above, rating_above).orderBy(
        "avg_rating", "title", "review_count"
    )


def popularity_collapsed(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Id-grouped popularity with identical (review_count, title) rows merged,
    as a sort that keys on the whole output line does."""
    return popularity_rows(films, ratings, BY_MOVIE).distinct().orderBy("review_count", "title")


def collapse_top_rated(rows: DataFrame) -> DataFrame:
    """Keep one row per (title, avg_rating); the smallest count of the group is
    kept so the result is deterministic."""
    return (
        rows.groupBy("title", "avg_rating")
        .agg(F.min("review_count").alias("review_count"))
        .orderBy("avg_rating", "title")
    )


def top_rated_collapsed(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Id-grouped top-rated rows, one per (title, avg_rating)."""
    return collapse_top_rated(top_rated_rows(films, ratings, BY_MOVIE))


def ranking_report(
    films: DataFrame,
    ratings: DataFrame,
    reviews_above: int = REVIEWS_ABOVE,
    rating_above: float = RATING_ABOVE,
) -> DataFrame:
    """Every rated movie id with its title, count, average and top-rated flag,
    from a single aggregation of the ratings."""
    stats = titled_movie_stats(films, ratings)
    qualifies = (F.col("review_count") > F.lit(reviews_above)) & (
        F.col("avg_rating") > F.lit(float(rating_above))
    )
    return stats.select(
        "movie_id",
        "title",
        "review_count",
        "avg_rating",
        F.coalesce(qualifies, F.lit(False)).alias("top_rated"),
    )


def title_rating_stats(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Pooled count and average per exact title, no thresholds, unordered."""
    return title_stats(films, ratings).select("title", "review_count", "avg_rating")
