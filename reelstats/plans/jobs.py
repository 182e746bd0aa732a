"""End-to-end ranking jobs over delivered CSV files, and result exports.

A job reads the movie and rating CSV files, judges every line once, keeps
malformed lines in quarantine tables (with file and line number), ranks the
valid rows, and writes:

    <out>/films/quarantine, <out>/ratings/quarantine   Parquet (file, line_no, line)
    <out>/films/judged, <out>/ratings/judged           parsed lines by kind
    <out>/films/splits, <out>/ratings/splits           where each file split starts
    <out>/rejected                                     rows whose title cannot be TSV
    <out>/unsorted/                                    TSV result folder, parallel parts
    <out>/sorted.tsv                                   one TSV file in result order

Everything is written under a hidden staging folder and moved to `<out>` at
the end, so `<out>` either does not exist or is complete; an existing `<out>`
is never overwritten. Judged lines are written once as Parquet (split by
kind) and re-read, which cuts the lineage after the expensive parse and lets
a lost executor recompute from that table instead of the raw text.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import rankings
from reelstats.sources import csv_lines, storage, tsv

SORTED_FILE = "sorted.tsv"


def ranking_job(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    out_dir: str,
    kind: str = tsv.POPULARITY,
    by: str = rankings.BY_MOVIE,
    title: str = csv_lines.TITLE_CLEAN,
    collapse: bool = False,
    reviews_above: int = rankings.REVIEWS_ABOVE,
    rating_above: float = rankings.RATING_ABOVE,
    strict: bool = False,
) -> str:
    """Run a ranking job from CSV files to TSV outputs; returns the sorted file.

    kind: 'popularity' (count, title) or 'top_rated' (title, average, count).
    by: group by movie id or by exact title.
    title: 'clean' parsed titles, or a legacy raw reading ('raw_field',
        'raw_tail') to reproduce old outputs byte for byte.
    collapse: merge rows with equal sort keys, as the old sorted outputs did.
    strict: raise MalformedLine for the first malformed line instead of
        ranking the valid ones; nothing is published then.
    """
    storage.refuse_existing(spark, out_dir)
    staging = storage.staging_path(out_dir)

    film_judged = csv_lines.classify_film_lines(
        csv_lines.read_split_lines(spark, movies_path), csv_lines.HEADER_MATCH
    ).withColumn("title", F.when(F.col("kind") == csv_lines.VALID, csv_lines.title_reading(title)))
    films, bad_films = csv_lines.store_judged(
        film_judged, list(schemas.FILMS.fieldNames()), posixpath.join(staging, "films")
    )
    rating_judged = csv_lines.classify_rating_lines(
        csv_lines.read_split_lines(spark, ratings_path), csv_lines.HEADER_MATCH
    )
    ratings, bad_ratings = csv_lines.store_judged(
        rating_judged, list(schemas.RATINGS.fieldNames()), posixpath.join(staging, "ratings")
    )
    if strict:
        csv_lines.refuse_malformed(bad_films)
        csv_lines.refuse_malformed(bad_ratings)

    if kind == tsv.POPULARITY:
        rows = rankings.popularity_rows(films, ratings, by)
        if collapse:
            rows = rows.distinct()
    elif kind == tsv.TOP_RATED:
        rows = rankings.top_rated_rows(films, ratings, by, reviews_above, rating_above)
        if collapse:
            rows = rows.groupBy("title", "avg_rating").agg(F.min("review_count").alias("review_count"))
    else:
        raise ValueError(f"unknown result kind {kind!r}")

    # The result is small (one row per movie or title); store it once so the
    # three outputs below do not recompute the aggregation.
    rows.write.parquet(posixpath.join(staging, "result"))
    result = spark.read.parquet(posixpath.join(staging, "result"))
    tsv.unwritable(result).write.parquet(posixpath.join(staging, "rejected"))
    tsv.write_folder(result, kind, posixpath.join(staging, "unsorted"))
    tsv.write_sorted_file(result, kind, posixpath.join(staging, SORTED_FILE))

    storage.rename(spark, staging, out_dir)
    return posixpath.join(out_dir, SORTED_FILE)


def popularity_job(
    spark: SparkSession, movies_path: str, ratings_path: str, out_dir: str, **options
) -> DataFrame:
    """Id-grouped popularity job; returns the rows of the sorted file in order."""
    path = ranking_job(spark, movies_path, ratings_path, out_dir, kind=tsv.POPULARITY, **options)
    return tsv.read_sorted_result(spark, path, tsv.POPULARITY)


def top_rated_job(
    spark: SparkSession, movies_path: str, ratings_path: str, out_dir: str, **options
) -> DataFrame:
    """Id-grouped top-rated job; returns the rows of the sorted file in order."""
    path = ranking_job(spark, movies_path, ratings_path, out_dir, kind=tsv.TOP_RATED, **options)
    return tsv.read_sorted_result(spark, path, tsv.TOP_RATED)


def legacy_popularity_output(
    spark: SparkSession, movies_path: str, ratings_path: str, out_dir: str
) -> DataFrame:
    """The original id-grouped popularity output: raw CSV title field, equal
    (count, title) rows merged."""
    return popularity_job(
        spark, movies_path, ratings_path, out_dir, title=csv_lines.TITLE_RAW_FIELD, collapse=True
    )


def legacy_top_rated_output(
    spark: SparkSession, movies_path: str, ratings_path: str, out_dir: str
) -> DataFrame:
    """The original id-grouped top-rated output: the raw line tail (genres
    included) as title, one row per (title, average)."""
    return top_rated_job(
        spark, movies_path, ratings_path, out_dir, title=csv_lines.TITLE_RAW_TAIL, collapse=True
    )


def export_sorted(rows: DataFrame, kind: str, path: str) -> DataFrame:
    """Write `rows` as one sorted TSV file at `path` (which must not exist);
    returns the rows that were not written because their title holds a tab
    or a line break."""
    tsv.write_sorted_file(rows, kind, path)
    return tsv.unwritable(rows)
