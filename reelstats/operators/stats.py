"""Per-movie and per-title rating statistics: the shared base of every ranking.

Ratings are the large, skewed table (one movie may carry a tenth of all rows,
one user far more than anyone else). Everything here aggregates ratings by
movie id *before* any join, so Spark's partial (map-side) aggregation turns a
hot movie into one row per task ahead of the shuffle, and every later join or
regrouping sees one row per movie instead of one row per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def movie_stats(ratings: DataFrame) -> DataFrame:
    """One row per non-null movie id with its rating totals.

    review_count counts every row (repeats, re-ratings, null and out-of-range
    ratings included); rated_count and rating_sum cover the non-null ratings;
    avg_rating is their mean, null when the movie has no non-null rating.
    """
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count("rating").alias("rated_count"),
            F.sum("rating").alias("rating_sum"),
        )
        .withColumn("avg_rating", F.try_divide("rating_sum", "rated_count"))
    )


def title_by_movie(films: DataFrame) -> DataFrame:
    """One title per catalogue movie id: the greatest non-null title in binary
    order, '' when every title of the id is null.

    A repeated catalogue row (a resend or a corrected title) therefore never
    multiplies the ratings of its id and always resolves the same way.
    """
    return (
        films.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.coalesce(F.max("title"), F.lit("")).alias("title"))
    )


def titled_movie_stats(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """movie_stats with the id's catalogue title, '' for ids missing from films.

    Both sides are aggregated by movie_id, so the join meets one row per id on
    each side and reuses their hash partitioning (or broadcasts the smaller
    side when adaptive execution measures it small).
    """
    return movie_stats(ratings).join(title_by_movie(films), "movie_id", "left").withColumn(
        "title", F.coalesce("title", F.lit(""))
    )


def title_stats(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Pooled statistics per exact title over the films x ratings inner join.

    A rating whose id has k catalogue rows counts k times, as the row-level
    join would; a null title pools under ''. Ratings are reduced to one row per
    id first, so the join and the regrouping by title see one row per
    (catalogue row), never one per rating. Averages are taken after pooling.
    """
    catalogue = films.where(F.col("movie_id").isNotNull()).select(
        "movie_id", F.coalesce("title", F.lit("")).alias("title")
    )
    # The catalogue streams through the join and the per-id totals (one row
    # per id) are the side a sort-merge join buffers, so an id repeated on
    # many catalogue rows never piles up in one task's buffer.
    return (
        catalogue.join(movie_stats(ratings), "movie_id", "inner")
        .groupBy("title")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.sum("rated_count").alias("rated_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .withColumn("avg_rating", F.try_divide("rating_sum", "rated_count"))
    )
