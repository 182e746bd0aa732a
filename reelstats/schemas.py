"""Declared schemas of the inputs and results.

Every reader applies one of these schemas instead of inferring types, so a
malformed value is caught by validation rather than silently retyped.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The movie catalogue: one row per catalogue line (ids may repeat).
FILMS = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

# One row per rating event.
RATINGS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("ts", LongType()),
    ]
)

# Delivered CSV text: one row per physical line of a file.
LINES = StructType(
    [
        StructField("file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)

# Parsed catalogue and rating lines keep where they came from.
FILM_ROWS = StructType(LINES.fields[:2] + FILMS.fields)
RATING_ROWS = StructType(LINES.fields[:2] + RATINGS.fields)

# Results.
POPULARITY = StructType(
    [
        StructField("review_count", LongType()),
        StructField("title", StringType()),
    ]
)

TOP_RATED = StructType(
    [
        StructField("title", StringType()),
        StructField("avg_rating", DoubleType()),
        StructField("review_count", LongType()),
    ]
)

MOVIE_STATS = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("review_count", LongType()),
        StructField("rated_count", LongType()),
        StructField("rating_sum", DoubleType()),
        StructField("avg_rating", DoubleType()),
    ]
)

RANKING_REPORT = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("review_count", LongType()),
        StructField("avg_rating", DoubleType()),
        StructField("top_rated", BooleanType()),
    ]
)


def ddl(schema: StructType) -> str:
    """The schema as a DDL column list, for CREATE TABLE statements."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
