"""Tab-separated result files: unquoted, no header, one line per row.

TSV has no escaping, so a title holding a tab or a line break would shift or
split its line. Such rows are never written; they are returned separately so
the caller can report them. Numbers are written as Spark prints them: counts
in decimal, averages as the shortest decimal that reads back as the same
double (4.5, 4.083333333333333), so a round trip is exact to the bit.

A result folder is written in parallel (one part file per task). A single
sorted file is sorted and written by one task, then moved into place; the
target must not exist.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import storage
from reelstats.sources.csv_lines import read_csv_lines

POPULARITY = "popularity"
TOP_RATED = "top_rated"

_UNSAFE = r"[\t\n\r]"


def _line(kind: str) -> Column:
    if kind == POPULARITY:
        return F.concat_ws("\t", F.col("review_count").cast("string"), F.col("title"))
    if kind == TOP_RATED:
        return F.concat_ws(
            "\t",
            F.col("title"),
            F.col("avg_rating").cast("string"),
            F.col("review_count").cast("string"),
        )
    raise ValueError(f"unknown result kind {kind!r}")


def _order(kind: str) -> list[str]:
    return ["review_count", "title"] if kind == POPULARITY else ["avg_rating", "title", "review_count"]


def writable(rows: DataFrame) -> DataFrame:
    """Rows whose title can be written as TSV."""
    return rows.where(~F.col("title").rlike(_UNSAFE))


def unwritable(rows: DataFrame) -> DataFrame:
    """Rows whose title holds a tab or a line break; reported, not written."""
    return rows.where(F.col("title").rlike(_UNSAFE))


def to_lines(rows: DataFrame, kind: str) -> DataFrame:
    """One `value` text line per writable row (unordered)."""
    return writable(rows).select(_line(kind).alias("value"))


def write_folder(rows: DataFrame, kind: str, path: str) -> None:
    """Write the rows as a TSV result folder; fails if `path` exists.

    The folder appears only once complete."""
    spark = rows.sparkSession
    storage.refuse_existing(spark, path)
    staging = storage.staging_path(path)
    to_lines(rows, kind).write.mode("errorifexists").text(staging)
    storage.rename(spark, staging, path)


def write_sorted_file(rows: DataFrame, kind: str, path: str) -> None:
    """Write the rows as one TSV file in result order; fails if `path` exists.

    One file has one writer: its task gets all rows, already aggregated to one
    for each movie or title, and sorts them, on disk where memory is short.
    """
    spark = rows.sparkSession
    storage.refuse_existing(spark, path)
    staging = storage.staging_path(path)
    ordered = writable(rows).repartition(1).sortWithinPartitions(*_order(kind)).select(_line(kind).alias("value"))
    ordered.write.mode("errorifexists").text(staging)
    parts = [n for n in storage.list_names(spark, staging) if n.startswith("part-")]
    if parts:
        storage.rename(spark, posixpath.join(staging, parts[0]), path)
    else:
        storage.create_empty(spark, path)
    storage.delete_own(spark, staging)


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a written file, numbered from 1."""
    return read_csv_lines(spark, path).select("line_no", "line")


def read_result(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a TSV result (file or folder) back into typed rows.

    Popularity lines split at the first tab only; an empty title reads as ''.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    if kind == POPULARITY:
        parts = F.split("value", "\t", 2)
        return text.select(
            F.get(parts, 0).cast("bigint").alias("review_count"),
            F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        )
    if kind == TOP_RATED:
        parts = F.split("value", "\t")
        return text.select(
            F.coalesce(F.get(parts, 0), F.lit("")).alias("title"),
            F.get(parts, 1).cast("double").alias("avg_rating"),
            F.get(parts, 2).cast("bigint").alias("review_count"),
        )
    raise ValueError(f"unknown result kind {kind!r}")


def read_sorted_result(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Typed rows of a single sorted file, in file order."""
    lines = read_file_lines(spark, path)
    if kind == POPULARITY:
        parts = F.split("line", "\t", 2)
        typed = lines.select(
            "line_no",
            F.get(parts, 0).cast("bigint").alias("review_count"),
            F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        )
    else:
        parts = F.split("line", "\t")
        typed = lines.select(
            "line_no",
            F.coalesce(F.get(parts, 0), F.lit("")).alias("title"),
            F.get(parts, 1).cast("double").alias("avg_rating"),
            F.get(parts, 2).cast("bigint").alias("review_count"),
        )
    return typed.orderBy("line_no").drop("line_no")
