"""Deliveries that change what is stored: ratings merged into the current ones, and titles into their history.

A delivery is CSV lines with their file and number, from `read_csv_lines` or a
table of lines. What can't be used is set aside beside the result. All tables of
a delivery appear at once in their folder, or not at all, so a run that was
stopped is simply started again; one that was finished is only read.

Beside the queries is SQL stating the same rows, for DuckDB.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators.stats import title_by_movie
from reelstats.plans.line_queries import PARSE_FILM_LINES_SQL, PARSE_RATING_LINES_SQL
from reelstats.sources import csv_lines, storage
from reelstats.sources.parquet import film_lines, films, rating_lines, ratings

MALFORMED, SET_ASIDE, MERGED, HISTORY = "malformed", "set_aside", "merged", "history"
#: 2017-01-01 00:00 UTC: when the delivered catalogue takes effect.
CATALOGUE_DATE = 1483228800


def _counts() -> F.Column:
    """Whether a rating can be a user's current one."""
    return F.coalesce(F.expr("movie_id is not null and ts is not null and rating between 0.5 and 5"), F.lit(False))


def merge_ratings(current: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Merge delivered rating lines into the ratings so far: one current rating for each user and movie.

    Returns user_id, movie_id, rating, ts and changed (whether the delivery
    made it so), as stored in `<folder>/merged`. The latest rating counts, the
    greatest of those at the same second; so neither the order of rows nor a
    repeated merge makes a difference. Malformed lines are in
    `<folder>/malformed`. Ratings without movie or time, or not from 0.5 to 5,
    are in `<folder>/set_aside`, with their file and line if they were delivered.
    """
    spark = current.sparkSession
    if not storage.exists(spark, folder):
        staging = storage.staging_path(folder)
        delivered, malformed = csv_lines.store_judged(
            csv_lines.classify_rating_lines(lines), schemas.RATING_ROWS.fieldNames(), storage.fresh_work_dir(spark, "delivery")
        )
        malformed.write.parquet(posixpath.join(staging, MALFORMED))
        stored = current.select(F.lit(None).cast("string").alias("file"), F.lit(None).cast("long").alias("line_no"), *schemas.RATINGS.fieldNames())
        every = stored.union(delivered)
        every.where(~_counts()).write.parquet(posixpath.join(staging, SET_ASIDE))
        rating = F.struct("ts", "rating")
        merged = every.where(_counts()).groupBy("user_id", "movie_id").agg(
            F.max(rating).alias("now"), F.max(F.when(F.col("file").isNull(), rating)).alias("before")
        )
        changed = ~F.col("now").eqNullSafe(F.col("before"))
        merged = merged.select("user_id", "movie_id", "now.rating", "now.ts", changed.alias("changed"))
        merged.write.parquet(posixpath.join(staging, MERGED))
        storage.rename(spark, staging, folder)
    return spark.read.parquet(posixpath.join(folder, MERGED))


def merge_rating_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating of each movie, after a delivery."""
    folder = storage.fresh_work_dir(spark, "merged-ratings")
    return merge_ratings(ratings(spark, tables_dir), rating_lines(spark, tables_dir), folder)


MERGE_RATING_DELIVERY_SQL = f"""
WITH delivered AS ({PARSE_RATING_LINES_SQL}),
every AS (
    SELECT user_id, movie_id, rating, ts, FALSE AS new FROM ratings
    UNION ALL SELECT user_id, movie_id, rating, ts, TRUE FROM delivered
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC, new) AS place
    FROM every WHERE movie_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5
)
SELECT user_id, movie_id, rating, ts, new AS changed FROM ranked WHERE place = 1"""


def first_history(catalogue: DataFrame) -> DataFrame:
    """The titles of a catalogue(movie_id, title, ...), valid at all times."""
    unknown = F.lit(None).cast("long")
    return title_by_movie(catalogue).select("movie_id", "title", unknown.alias("valid_from"), unknown.alias("valid_to"))


def apply_catalogue(history: DataFrame, lines: DataFrame, at: int, folder: str) -> DataFrame:
    """The history of titles after delivered movie lines took effect at second `at`.

    Returns movie_id, title, valid_from and valid_to (null where open), as
    stored in `<folder>/history`. A movie delivered with another title gets a
    new period and its last one ends; one that isn't delivered, or with the same
    title or an empty one, stays as it is. So applying a delivery again changes
    nothing. Malformed lines are in `<folder>/malformed`.
    """
    spark = history.sparkSession
    if not storage.exists(spark, folder):
        staging = storage.staging_path(folder)
        judged = csv_lines.classify_film_lines(lines)
        delivered, malformed = csv_lines.store_judged(judged, schemas.FILM_ROWS.fieldNames(), storage.fresh_work_dir(spark, "delivery"))
        malformed.write.parquet(posixpath.join(staging, MALFORMED))
        new = title_by_movie(delivered).withColumnRenamed("title", "new_title")
        joined = history.withColumn("known", F.lit(True)).join(new, "movie_id", "full_outer")
        is_open = F.col("known") & F.col("valid_to").isNull()
        replaced = F.coalesce(is_open & (F.col("new_title") != "") & (F.col("new_title") != F.col("title")), F.lit(False))
        period = lambda title, start, end: F.struct(F.col(title).alias("title"), start.alias("valid_from"), end.alias("valid_to"))
        unknown, start = F.lit(None).cast("long"), F.lit(at).cast("long")
        begun = period("new_title", start, unknown)
        periods = (
            F.when(F.col("known").isNull(), F.array(begun))
            .when(replaced, F.array(period("title", F.col("valid_from"), start), begun))
            .otherwise(F.array(period("title", F.col("valid_from"), F.col("valid_to"))))
        )
        joined.select("movie_id", F.explode(periods).alias("period")).select("movie_id", "period.*").write.parquet(posixpath.join(staging, HISTORY))
        storage.rename(spark, staging, folder)
    return spark.read.parquet(posixpath.join(folder, HISTORY))


def count_by_period(history: DataFrame, ratings: DataFrame) -> DataFrame:
    """The history with review_count: the movie's ratings rows while the title was valid, 0 if none.

    Ratings are first counted between the dates at which any title changed;
    these are few, one for each delivery. Rows without `ts` are in no period.
    """
    dates = sorted(x[0] for x in history.where("valid_from is not null").select("valid_from").distinct().collect())
    era = sum((F.when(F.col("ts") >= x, 1).otherwise(0) for x in dates), F.lit(0))
    counts = ratings.where("movie_id is not null and ts is not null").groupBy("movie_id", era.alias("era")).agg(F.count("*").alias("n"))
    place = lambda x, none: F.coalesce(*(F.when(F.col(x) == date, i) for i, date in enumerate(dates, 1)), F.lit(none))
    periods = history.withColumn("first_era", place("valid_from", 0)).withColumn("end_era", place("valid_to", len(dates) + 1))
    within = [periods["movie_id"] == counts["movie_id"], counts["era"] >= periods["first_era"], counts["era"] < periods["end_era"]]
    found = periods.join(counts, within, "left").select(*(periods[x] for x in history.columns), "n")
    return found.groupBy(*history.columns).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("review_count"))


def update_catalogue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All titles of every movie with their dates, and the ratings given under each."""
    folder = storage.fresh_work_dir(spark, "catalogue-history")
    history = apply_catalogue(first_history(films(spark, tables_dir)), film_lines(spark, tables_dir), CATALOGUE_DATE, folder)
    return count_by_period(history, ratings(spark, tables_dir))


UPDATE_CATALOGUE_HISTORY_SQL = f"""
WITH delivered AS ({PARSE_FILM_LINES_SQL}),
old AS (SELECT movie_id, COALESCE(MAX(title), '') AS title FROM films GROUP BY movie_id),
new AS (SELECT movie_id, COALESCE(MAX(title), '') AS title FROM delivered GROUP BY movie_id),
changed AS (
    SELECT new.movie_id, new.title, old.movie_id IS NOT NULL AS known FROM new LEFT JOIN old USING (movie_id)
    WHERE old.movie_id IS NULL OR (new.title <> '' AND new.title <> old.title)
),
periods AS (
    SELECT old.movie_id, old.title, CAST(NULL AS BIGINT) AS valid_from,
           CASE WHEN changed.movie_id IS NOT NULL THEN {CATALOGUE_DATE} END AS valid_to
    FROM old LEFT JOIN changed USING (movie_id)
    UNION ALL SELECT movie_id, title, {CATALOGUE_DATE}, NULL FROM changed
)
SELECT p.movie_id, p.title, p.valid_from, p.valid_to, COUNT(r.ts) AS review_count
FROM periods p LEFT JOIN ratings r
  ON r.movie_id = p.movie_id AND r.ts >= COALESCE(p.valid_from, r.ts) AND (p.valid_to IS NULL OR r.ts < p.valid_to)
GROUP BY p.movie_id, p.title, p.valid_from, p.valid_to"""
