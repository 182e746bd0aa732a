"""Expected ratings, and suggestions of movies that a user has not rated yet.

The model is the overall mean, how far each movie lies from it, and how far each
user's ratings lie from those of the movies they rated. Movies and users with
few ratings are drawn towards the mean. It is learned by two aggregations and
stored as Parquet tables, so it can score later ratings without the old ones.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.operators import dealing

LOWEST, HIGHEST = 0.5, 5.0
#: Ratings at the mean that every movie and every user starts with.
MOVIE_PRIOR, USER_PRIOR = 5, 25


def usable(rating: Column | str = "rating") -> Column:
    """Whether a rating lies on the scale; nulls and other values teach nothing."""
    return F.coalesce((F.col(rating) if isinstance(rating, str) else rating).between(LOWEST, HIGHEST), F.lit(False))


def train(ratings: DataFrame, folder: str) -> None:
    """Learn from ``ratings(user_id, movie_id, rating)`` and store the model in a new folder."""
    spark = ratings.sparkSession
    known = ratings.where(usable() & F.col("movie_id").isNotNull())
    totals = known.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    totals.write.parquet(posixpath.join(folder, "totals"))
    totals = spark.read.schema(totals.schema).parquet(posixpath.join(folder, "totals"))
    mean = totals.agg(F.try_divide(F.sum("stars"), F.sum("n"))).first()[0]
    mean = (LOWEST + HIGHEST) / 2 if mean is None else mean
    spark.createDataFrame([(mean,)], "mean double").write.parquet(posixpath.join(folder, "mean"))

    movies = totals.select("movie_id", ((F.col("stars") - F.col("n") * mean) / (F.col("n") + MOVIE_PRIOR)).alias("movie_effect"))
    movies.write.parquet(posixpath.join(folder, "movies"))
    movies, _, _ = load(spark, folder, users=False)
    rest = F.col("rating") - mean - F.col("movie_effect")
    known = known.select("user_id", "movie_id", "rating")
    parts = dealing.tasks(known)
    known = dealing.joined(known, movies, "movie_id", "user_id", parts).repartition(parts, "user_id")
    users = known.groupBy("user_id").agg((F.sum(rest) / (F.count(F.lit(1)) + USER_PRIOR)).alias("user_effect"))
    users.write.parquet(posixpath.join(folder, "users"))


def load(spark: SparkSession, folder: str, users: bool = True) -> tuple[DataFrame, DataFrame | None, float]:
    """A stored model: (movie_id, movie_effect), (user_id, user_effect) and the mean."""
    read = lambda name, schema: spark.read.schema(schema).parquet(posixpath.join(folder, name))
    mean = read("mean", "mean double").first()[0]
    found = read("users", "user_id long, user_effect double") if users else None
    return read("movies", "movie_id long, movie_effect double"), found, mean


def _expected(mean: float) -> Column:
    raw = F.lit(mean) + F.coalesce("movie_effect", F.lit(0.0)) + F.coalesce("user_effect", F.lit(0.0))
    return F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), raw))


def predict(pairs: DataFrame, folder: str) -> DataFrame:
    """``predicted_rating`` for each distinct (user_id, movie_id) by a stored model; unknown ones count as average."""
    movies, users, mean = load(pairs.sparkSession, folder)
    pairs = pairs.select("user_id", "movie_id")
    parts = dealing.tasks(pairs)
    pairs = dealing.joined(pairs, movies, "movie_id", "user_id", parts, "left").repartition(parts, "user_id").distinct()
    return pairs.join(users, "user_id", "left").select(
        "user_id", "movie_id", _expected(mean).alias("predicted_rating")
    )


def _numbered(movies: DataFrame, folder: str) -> DataFrame:
    """``movies`` with their ``place`` from 1, best first, numbered in parallel: stored in order, then offset by part."""
    spark = movies.sparkSession
    ordered = movies.orderBy(F.desc("movie_effect"), "movie_id").withColumn("row", F.monotonically_increasing_id())
    ordered.write.parquet(folder)
    ordered = spark.read.schema(ordered.schema).parquet(folder).withColumn("part", F.shiftright("row", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    parts = parts.select("part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return ordered.join(parts, "part").select("movie_id", "movie_effect", (F.col("before") + F.col("row") - F.col("first") + 1).alias("place"))


def recommend(films: DataFrame, ratings: DataFrame, folder: str, count: int = 10) -> DataFrame:
    """The ``count`` movies with the highest expected rating that each user has no ratings row for.

    Movies are those of ``films`` with a usable rating, users those who gave one;
    who has fewer movies left gets all of them. The order of movies is the same
    for all users, so what a user has rated leaves gaps in it, and the first
    gaps hold the suggestions: no pairs of users and movies are compared.
    ``folder`` must be new; the model is kept there.
    """
    spark = ratings.sparkSession
    train(ratings, posixpath.join(folder, "model"))
    movies, users, mean = load(spark, posixpath.join(folder, "model"))
    listed = films.select("movie_id").distinct()
    places = _numbered(movies.join(listed, "movie_id", "left_semi"), posixpath.join(folder, "places"))

    rated = ratings.where("movie_id is not null").select("user_id", "movie_id")
    parts = dealing.tasks(rated)
    rated = dealing.joined(rated, places, "movie_id", "user_id", parts).select("user_id", "place")
    end = places.agg((F.coalesce(F.max("place"), F.lit(0)) + 1).alias("place")).first()[0]
    taken = rated.unionByName(users.select("user_id", F.lit(end).cast("long").alias("place")))
    taken = taken.repartition(parts, "user_id").distinct()
    by_place = Window.partitionBy("user_id").orderBy("place")
    gaps = taken.select(
        "user_id", "place", (F.lag("place", 1, 0).over(by_place) + 1).alias("start"), F.row_number().over(by_place).alias("nth")
    ).withColumn("rank", F.col("start") - F.col("nth") + 1)  # of the gap's first movie
    gaps = gaps.where((F.col("start") < F.col("place")) & (F.col("rank") <= count))
    last = F.least(F.col("place") - 1, F.col("start") + count - F.col("rank"))
    chosen = gaps.join(users, "user_id").select("user_id", "user_effect", "start", "rank", F.explode(F.sequence("start", last)).alias("place"))
    chosen = chosen.select("user_id", "user_effect", "place", (F.col("rank") + F.col("place") - F.col("start")).cast("int").alias("rank"))
    chosen.write.parquet(posixpath.join(folder, "chosen"))
    chosen = spark.read.schema(chosen.schema).parquet(posixpath.join(folder, "chosen"))
    chosen = dealing.joined(chosen, places, "place", "user_id", dealing.tasks(chosen))  # most users get the same few movies
    return chosen.select("user_id", "rank", "movie_id", _expected(mean).alias("predicted_rating"))
