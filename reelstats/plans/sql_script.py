"""The SQL-script form of the rankings: named CSV tables in a database,
loaded from delivered files with overwrite, queried by qualified name.

`declare_tables` creates `movies` and `reviews` as CSV tables (declared
schema, ',' separator, '"' quote and escape, first line of each file is a
header). `load_table` plays the part of LOAD DATA ... OVERWRITE: it reads the
delivered files as lines, skips the first line of every file, drops lines
that do not parse, and replaces the table contents with the valid rows, so a
second load of the same files leaves every line once. Spark's own CSV reader
is lenient ('NaN', spaces, extra fields), which is why the files are judged
line by line before they reach the table.

The ranking SQL reduces reviews to one row per movie id before the join, so
a hot movie is combined map-side and the join sees one row per id.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from reelstats import schemas
from reelstats.sources import csv_lines, storage

MOVIES = "movies"
REVIEWS = "reviews"

_CSV_OPTIONS = (
    "header 'true', lineSep '\\n', sep ',', quote '\"', escape '\"', "
    "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', mode 'FAILFAST'"
)

_TABLES = {MOVIES: schemas.FILMS, REVIEWS: schemas.RATINGS}


def declare_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and its two CSV tables if they do not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, schema in _TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({schemas.ddl(schema)}) "
            f"USING csv OPTIONS ({_CSV_OPTIONS}) "
            f"LOCATION '{posixpath.join(location, name)}'"
        )


def load_table(
    spark: SparkSession, database: str, table: str, files_path: str, header: str = csv_lines.HEADER_FIRST, strict: bool = False
) -> None:
    """Replace the contents of `database.table` with the valid rows of the
    delivered CSV files at `files_path`.

    With `strict`, the first malformed line raises MalformedLine, which names
    its file and number, before anything is replaced.
    """
    if table not in _TABLES:
        raise ValueError(f"unknown table {table!r}")
    classify = csv_lines.classify_film_lines if table == MOVIES else csv_lines.classify_rating_lines
    work = storage.fresh_work_dir(spark, f"load-{table}")
    try:
        judged = classify(csv_lines.read_split_lines(spark, files_path), header)
        rows, malformed = csv_lines.store_judged(judged, _TABLES[table].fieldNames(), work, header)
        if strict:
            csv_lines.refuse_malformed(malformed)
        rows.write.insertInto(f"{database}.{table}", overwrite=True)
    finally:
        storage.delete_own(spark, work)


def setup(
    spark: SparkSession, database: str, location: str, movies_path: str, reviews_path: str
) -> None:
    """Declare both tables and load both sets of files with overwrite."""
    declare_tables(spark, database, location)
    load_table(spark, database, MOVIES, movies_path)
    load_table(spark, database, REVIEWS, reviews_path)


def popularity_sql(database: str) -> str:
    """Reviews per exact title over the movies x reviews join, ordered."""
    return f"""
SELECT CAST(SUM(r.n) AS BIGINT) AS review_count, COALESCE(m.title, '') AS title
FROM {database}.{MOVIES} m
JOIN (SELECT movie_id, COUNT(*) AS n FROM {database}.{REVIEWS} GROUP BY movie_id) r
  ON m.movie_id = r.movie_id
GROUP BY COALESCE(m.title, '')
ORDER BY review_count, title"""


def top_rated_sql(database: str, reviews_above: int = 10, rating_above: float = 4.0) -> str:
    """Titles with more than `reviews_above` pooled reviews averaging above
    `rating_above`, ordered by average then title."""
    return f"""
SELECT COALESCE(m.title, '') AS title,
       try_divide(SUM(r.s), SUM(r.c)) AS avg_rating,
       CAST(SUM(r.n) AS BIGINT) AS review_count
FROM {database}.{MOVIES} m
JOIN (SELECT movie_id, COUNT(*) AS n, COUNT(rating) AS c, SUM(rating) AS s
      FROM {database}.{REVIEWS} GROUP BY movie_id) r
  ON m.movie_id = r.movie_id
GROUP BY COALESCE(m.title, '')
HAVING review_count > {reviews_above} AND avg_rating > {float(rating_above)}
ORDER BY avg_rating, title"""


def popularity_job(
    spark: SparkSession, database: str, location: str, movies_path: str, reviews_path: str
) -> DataFrame:
    """Declare, load with overwrite, and fetch title-grouped popularity."""
    setup(spark, database, location, movies_path, reviews_path)
    return spark.sql(popularity_sql(database))


def top_rated_job(
    spark: SparkSession, database: str, location: str, movies_path: str, reviews_path: str
) -> DataFrame:
    """Declare, load with overwrite, and fetch the title-grouped top-rated list."""
    setup(spark, database, location, movies_path, reviews_path)
    return spark.sql(top_rated_sql(database))
