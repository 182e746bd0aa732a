"""Queries over delivered CSV lines (`film_lines`, `rating_lines` tables, or
files read with `read_csv_lines`): parsing, quarantine, file validation and
the legacy raw title readings. Quarantine tables go to a fresh folder of the
shared work root.

Beside each query is SQL stating the same rows over views named `film_lines`
and `rating_lines`, written for DuckDB (RE2 regular expressions); the tests
run it as an independent check of the Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats import schemas
from reelstats.sources import csv_lines, storage
from reelstats.sources.parquet import film_lines, rating_lines


def parse_film_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows; malformed lines go to a quarantine table."""
    judged = csv_lines.classify_film_lines(film_lines(spark, tables_dir))
    return csv_lines.store_judged(judged, schemas.FILM_ROWS.fieldNames(), storage.fresh_work_dir(spark, "parse-films"))[0]


def parse_film_lines_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.film_rows(film_lines(spark, tables_dir), csv_lines.HEADER_FIRST)


def parse_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows; malformed lines go to a quarantine table."""
    judged = csv_lines.classify_rating_lines(rating_lines(spark, tables_dir))
    return csv_lines.store_judged(judged, schemas.RATING_ROWS.fieldNames(), storage.fresh_work_dir(spark, "parse-ratings"))[0]


def parse_rating_lines_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.rating_rows(rating_lines(spark, tables_dir), csv_lines.HEADER_FIRST)


def _quarantined(malformed: DataFrame) -> DataFrame:
    """Malformed lines, written to a table of their own."""
    folder = storage.fresh_work_dir(malformed.sparkSession, "quarantine")
    malformed.write.parquet(folder)
    return malformed.sparkSession.read.schema(malformed.schema).parquet(folder)


def quarantine_film_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quarantined(csv_lines.quarantine_film_lines(film_lines(spark, tables_dir)))


def quarantine_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _quarantined(csv_lines.quarantine_rating_lines(rating_lines(spark, tables_dir)))


def validate_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.validate_rating_files(rating_lines(spark, tables_dir))


def film_titles_raw_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.film_titles_raw_field(film_lines(spark, tables_dir))


def film_titles_raw_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.film_titles_raw_tail(film_lines(spark, tables_dir))


# Reference SQL (DuckDB). A field is quoted ("" inside stands for ") or plain.
_F = '("(?:[^"]|"")*"|[^,"]*)'
_FILM_SHAPE = f"{_F},{_F},{_F}"
_RATING_SHAPE = f"{_F},{_F},{_F},{_F}"


def _unq(expr: str) -> str:
    return f"""replace(regexp_replace({expr}, '^"|"$', '', 'g'), '""', '"')"""


def _int_ok(expr: str) -> str:
    return f"(regexp_full_match({expr}, '-?[0-9]+') AND TRY_CAST({expr} AS BIGINT) IS NOT NULL)"


_FILM_FIELDS_SQL = f"""
texts AS (
    SELECT file, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM film_lines
),
fields AS (
    SELECT file, line_no, line, text,
           regexp_full_match(text, '{_FILM_SHAPE}') AS shaped,
           {_unq(f"regexp_extract(text, '^{_F}(,|$)', 1)")} AS first_value,
           {_unq(f"regexp_extract(text, '^{_FILM_SHAPE}$', 1)")} AS f1,
           {_unq(f"regexp_extract(text, '^{_FILM_SHAPE}$', 2)")} AS f2,
           {_unq(f"regexp_extract(text, '^{_FILM_SHAPE}$', 3)")} AS f3,
           regexp_extract(text, '^{_FILM_SHAPE}$', 2) AS raw2
    FROM texts
),
judged AS (
    SELECT *, shaped AND {_int_ok("f1")} AS valid FROM fields
)"""

_RATING_FIELDS_SQL = f"""
texts AS (
    SELECT file, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM rating_lines
),
fields AS (
    SELECT file, line_no, line, text,
           regexp_full_match(text, '{_RATING_SHAPE}') AS shaped,
           {_unq(f"regexp_extract(text, '^{_F}(,|$)', 1)")} AS first_value,
           {_unq(f"regexp_extract(text, '^{_RATING_SHAPE}$', 1)")} AS f1,
           {_unq(f"regexp_extract(text, '^{_RATING_SHAPE}$', 2)")} AS f2,
           {_unq(f"regexp_extract(text, '^{_RATING_SHAPE}$', 3)")} AS f3,
           {_unq(f"regexp_extract(text, '^{_RATING_SHAPE}$', 4)")} AS f4
    FROM texts
),
judged AS (
    SELECT *, shaped AND {_int_ok("f1")} AND {_int_ok("f2")}
              AND (f3 = '' OR regexp_full_match(f3, '[0-9]+(\\.[0-9]+)?'))
              AND (f4 = '' OR {_int_ok("f4")}) AS valid
    FROM fields
)"""

PARSE_FILM_LINES_SQL = f"""WITH {_FILM_FIELDS_SQL}
SELECT file, line_no, CAST(f1 AS BIGINT) AS movie_id, f2 AS title, NULLIF(f3, '') AS genres
FROM judged WHERE valid AND text <> '' AND first_value <> 'movieId'"""

PARSE_FILM_LINES_POSITIONAL_SQL = f"""WITH {_FILM_FIELDS_SQL}
SELECT file, line_no, CAST(f1 AS BIGINT) AS movie_id, f2 AS title, NULLIF(f3, '') AS genres
FROM judged WHERE valid AND line_no <> 1"""

PARSE_RATING_LINES_SQL = f"""WITH {_RATING_FIELDS_SQL}
SELECT file, line_no, CAST(f1 AS BIGINT) AS user_id, CAST(f2 AS BIGINT) AS movie_id,
       CAST(NULLIF(f3, '') AS DOUBLE) AS rating, CAST(NULLIF(f4, '') AS BIGINT) AS ts
FROM judged WHERE valid AND text <> '' AND first_value <> 'userId'"""

PARSE_RATING_LINES_POSITIONAL_SQL = f"""WITH {_RATING_FIELDS_SQL}
SELECT file, line_no, CAST(f1 AS BIGINT) AS user_id, CAST(f2 AS BIGINT) AS movie_id,
       CAST(NULLIF(f3, '') AS DOUBLE) AS rating, CAST(NULLIF(f4, '') AS BIGINT) AS ts
FROM judged WHERE valid AND line_no <> 1"""

QUARANTINE_FILM_LINES_SQL = f"""WITH {_FILM_FIELDS_SQL}
SELECT file, line_no, line FROM judged
WHERE NOT valid AND text <> '' AND first_value <> 'movieId'"""

QUARANTINE_RATING_LINES_SQL = f"""WITH {_RATING_FIELDS_SQL}
SELECT file, line_no, line FROM judged
WHERE NOT valid AND text <> '' AND first_value <> 'userId'"""

VALIDATE_RATING_FILES_SQL = f"""WITH {_RATING_FIELDS_SQL},
flagged AS (
    SELECT file, line_no, (NOT valid AND text <> '' AND first_value <> 'userId') AS bad FROM judged
)
SELECT file, COUNT(*) AS line_count, COUNT(*) FILTER (WHERE bad) AS malformed_count,
       MIN(line_no) FILTER (WHERE bad) AS first_malformed_line
FROM flagged GROUP BY file"""

FILM_TITLES_RAW_FIELD_SQL = f"""WITH {_FILM_FIELDS_SQL}
SELECT file, line_no, CAST(f1 AS BIGINT) AS movie_id,
       regexp_replace(raw2, '^"|"$', '', 'g') AS title_raw
FROM judged WHERE valid AND text <> '' AND first_value <> 'movieId'"""

FILM_TITLES_RAW_TAIL_SQL = f"""WITH {_FILM_FIELDS_SQL}
SELECT file, line_no, CAST(f1 AS BIGINT) AS movie_id,
       regexp_replace(substr(text, strpos(text, ',') + 1), '^"|"$', '', 'g') AS title_tail
FROM judged WHERE valid AND text <> '' AND first_value <> 'movieId'"""
