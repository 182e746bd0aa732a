"""Ratings in the order of their time: users' sittings, and what a movie's average was before each rating.

One movie or user may have a large part of all rows. So no window spans a whole
key: rows are ordered within stretches of time, and what a stretch needs to know
of earlier ones comes from one small row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.dealing import dealt
from reelstats.sources.storage import work_table

#: Seconds in a stretch.
WEEK, MONTH = 7 * 86400, 30 * 86400


def _stretch(seconds: int) -> F.Column:
    return F.floor(F.col("ts") / seconds).alias("stretch")


def sittings(ratings: DataFrame, pause: int = 1800) -> DataFrame:
    """Runs of a user's ratings that are at most `pause` seconds apart.

    Returns user_id, sitting_start, sitting_end, review_count and movie_count
    (distinct ids). Rows without `ts` are left out. Rows of a user at the same
    second are in one sitting; a single rating is a sitting by itself.
    """
    rows = ratings.where("user_id is not null and ts is not null").select("user_id", "movie_id", "ts", _stretch(WEEK))
    within = Window.partitionBy("user_id", "stretch").orderBy("ts")
    gap = F.col("ts") - F.lag("ts").over(within)
    parts = dealt(rows, "user_id", "stretch").withColumn("begins", F.when(gap.isNull() | (gap > pause), F.col("ts")))
    parts = parts.withColumn("start", F.max("begins").over(within)).groupBy("user_id", "stretch", "start").agg(
        F.max("ts").alias("end"), F.count("*").alias("review_count"), F.count_distinct("movie_id").alias("movie_count")
    )
    parts = work_table(parts, "sittings-by-week")

    # Only what lies near the edge of a stretch can go on in another one.
    edge = (F.col("start") - F.col("stretch") * WEEK < pause) | ((F.col("stretch") + 1) * WEEK - F.col("end") <= pause)
    by_time = Window.partitionBy("user_id").orderBy("start")
    gap = F.col("start") - F.lag("end").over(by_time)
    joined = parts.where(edge).withColumn("begins", F.when(gap.isNull() | (gap > pause), F.col("start")))
    joined = joined.withColumn("sitting_start", F.max("begins").over(by_time))
    joined = work_table(joined.withColumn("parts", F.count("*").over(Window.partitionBy("user_id", "sitting_start"))), "sittings-at-edges")

    columns = ["user_id", F.col("start").alias("sitting_start"), F.col("end").alias("sitting_end"), "review_count", "movie_count"]
    single = parts.where(~edge).select(*columns).unionByName(joined.where("parts = 1").select(*columns))
    several = joined.where("parts > 1").select("user_id", "stretch", "start", "end", "sitting_start")
    several = rows.join(several, ["user_id", "stretch"]).where("ts between start and end").groupBy("user_id", "sitting_start").agg(
        F.max("ts").alias("sitting_end"), F.count("*").alias("review_count"), F.count_distinct("movie_id").alias("movie_count")
    )
    return single.unionByName(several)


def with_prior_average(ratings: DataFrame) -> DataFrame:
    """Every rating with prior_count and prior_avg: the number and mean of its movie's ratings at earlier seconds.

    Rows without `movie_id` or `ts` are left out. Null ratings stay, but count
    for no other row. Rows at the same second don't count for each other. The
    mean of none is null.
    """
    rows = ratings.where(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())
    rows = rows.select("user_id", "movie_id", "rating", "ts", _stretch(MONTH))
    earlier = Window.partitionBy("movie_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("movie_id", "stretch").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    totals = totals.select("movie_id", "stretch", F.sum("n").over(earlier).alias("n"), F.sum("total").over(earlier).alias("total"))
    within = Window.partitionBy("movie_id", "stretch").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    count = F.coalesce("n", none) + F.count("rating").over(within)
    total = F.coalesce("total", none) + F.coalesce(F.sum("rating").over(within), none)
    return rows.join(totals, ["movie_id", "stretch"]).select(
        "user_id", "movie_id", "rating", "ts", count.alias("prior_count"), F.try_divide(total, count).alias("prior_avg")
    )
