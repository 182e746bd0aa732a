"""Reading the typed Parquet tables (films, ratings, film_lines, rating_lines).

Only the columns a query uses are read (Catalyst prunes the scan), and filters
such as `movie_id IS NOT NULL` or a time range reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelstats import schemas

_SCHEMAS = {
    "films": schemas.FILMS,
    "ratings": schemas.RATINGS,
    "film_lines": schemas.LINES,
    "rating_lines": schemas.LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`, projected to the declared columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = _SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "films")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def film_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "film_lines")


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_lines")
