"""Popularity estimates for quick views over very large rating tables.

The estimate must hold for *every* id within a relative error bound, and ids
with few rows must come out exact. Sampling cannot promise either for rare or
mid-frequency ids, and in Spark a row sample does not skip any Parquet I/O:
the scan of the movie_id column is the whole cost either way, and the partial
aggregate that follows shrinks each task's output to one row per id before
the shuffle. So the estimator counts exactly in that single pass (zero error,
well inside any bound) and returns the figure as a DOUBLE estimate, the type
a sampled estimator would use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.stats import movie_stats, title_stats


def approx_popularity_by_movie(ratings: DataFrame) -> DataFrame:
    """(movie_id, est_review_count) for every rated id; the id set is exact."""
    return movie_stats(ratings).select(
        "movie_id", F.col("review_count").cast("double").alias("est_review_count")
    )


def approx_popularity_by_title(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """(title, est_review_count) for every title with a joined rating."""
    return title_stats(films, ratings).select(
        "title", F.col("review_count").cast("double").alias("est_review_count")
    )
