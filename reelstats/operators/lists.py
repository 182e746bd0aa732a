"""Top-rated lists beyond the overall one: one for each genre, and how the list changed over the years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.rankings import RATING_ABOVE, REVIEWS_ABOVE
from reelstats.operators.stats import movie_stats, title_by_movie

NO_GENRES = "(no genres listed)"
#: Slices of averages per star, so that no task has to rank a whole genre.
SLICES_PER_STAR = 200


def _passes(reviews_above: int, rating_above: float) -> Column:
    passes = (F.col("review_count") > reviews_above) & (F.col("avg_rating") > float(rating_above))
    return F.coalesce(passes, F.lit(False))


def genres_by_movie(films: DataFrame) -> DataFrame:
    """(movie_id, genre), each once, over all catalogue rows of an id."""
    genre = F.explode(F.split("genres", r"\|")).alias("genre")
    named = films.where(F.col("movie_id").isNotNull()).select("movie_id", genre)
    return named.where((F.col("genre") != "") & (F.col("genre") != NO_GENRES)).distinct()


def top_rated_by_genre(
    films: DataFrame, ratings: DataFrame, reviews_above: int = REVIEWS_ABOVE, rating_above: float = RATING_ABOVE
) -> DataFrame:
    """Top-rated movie ids in each of their genres, with ``genre_rank`` from 1 for the best; equal averages share a rank.

    A movie's rank is its rank in a narrow slice of averages, plus all movies of
    the slices above. Only those counts are added up for a whole genre.
    """
    kept = movie_stats(ratings).where(_passes(reviews_above, rating_above))
    kept = kept.join(title_by_movie(films), "movie_id").join(genres_by_movie(films), "movie_id")
    kept = kept.withColumn("slice", F.floor(F.col("avg_rating") * SLICES_PER_STAR))
    higher = Window.partitionBy("genre").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    above = kept.groupBy("genre", "slice").count().select(
        "genre", "slice", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("above")
    )
    rank = F.rank().over(Window.partitionBy("genre", "slice").orderBy(F.desc("avg_rating")))
    return (
        kept.withColumn("rank", rank)
        .join(above, ["genre", "slice"])
        .select("genre", (F.col("above") + F.col("rank")).alias("genre_rank"), "movie_id", "title", "avg_rating", "review_count")
    )


def top_rated_changes(
    films: DataFrame, ratings: DataFrame, reviews_above: int = REVIEWS_ABOVE, rating_above: float = RATING_ABOVE
) -> DataFrame:
    """Movie ids that entered or left the top-rated list in each UTC calendar year, as ratings added up.

    Ratings without a time are left out; late ones count in the year of their
    time. The ratings are first reduced to totals per movie and year.
    """
    year = F.year(F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int")))
    totals = (
        ratings.where(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("movie_id", year.alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"))
    )
    by_year = Window.partitionBy("movie_id").orderBy("year")
    listed = totals.select(
        "movie_id", "year", F.sum("n").over(by_year).alias("review_count"),
        F.try_divide(F.sum("stars").over(by_year), F.sum("rated").over(by_year)).alias("avg_rating"),
    ).withColumn("listed", _passes(reviews_above, rating_above))
    changed = listed.withColumn("before", F.lag("listed", 1, False).over(by_year)).where("listed != before")
    return changed.join(title_by_movie(films), "movie_id", "left").select(
        "year", "movie_id", F.coalesce("title", F.lit("")).alias("title"),
        F.when(F.col("listed"), "entered").otherwise("left").alias("change"), "review_count", "avg_rating",
    )
