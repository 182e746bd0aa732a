"""Movie and rating CSV files as delivered: reading them as numbered lines,
parsing lines into typed rows, and setting malformed lines aside.

Delivered files are dirty: some have no header, some repeat the header in
mid-file (concatenated files), some end every line with a carriage return,
and a few lines are malformed. Parsing therefore works on *lines* with their
file and 1-based line number, which is also what a quarantine table needs to
point back at the source.

Files are read in parallel, every split of every file by its own task, so a
line's number is known only once the lines of earlier splits are counted.
Lines therefore carry their split and a row id through the parse. Judged lines
are stored, a small table with one row for each split gives the numbers, and
only lines that need one are joined to it.

Two header conventions are supported:

* HEADER_MATCH: a line whose first field is exactly the header's first name
  (`movieId`, `userId`) is a header wherever it occurs and is dropped.
* HEADER_FIRST: the first line of every file is skipped whatever it holds;
  a header elsewhere is simply a malformed line (the SQL-table convention).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.functions import csv_fields as C

HEADER_MATCH = "match"
HEADER_FIRST = "first"

VALID = "valid"
HEADER = "header"
BLANK = "blank"
FIRST_LINE = "first_line"
MALFORMED = "malformed"

FILM_HEADER = "movieId"
RATING_HEADER = "userId"

_FILM_FIELDS = 3


# What places a line: numbered lines have the first two, lines of files the others until they are numbered.
_NUMBERED = ["file", "line_no"]
_SPLIT = ["file", "_path", "_block", "_row"]


def read_split_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files, each with its file, split and row id.

    `line` is the text without its newline; a carriage return before the
    newline is kept so it can be judged (and quarantined) as delivered.
    """
    return with_split_columns(spark.read.option("lineSep", "\n").text(path))


def with_split_columns(text: DataFrame) -> DataFrame:
    """Add the file path, name, split start and a row id to a text DataFrame
    (from `spark.read.text`, or a batch of `spark.readStream.text`)."""
    # File names come percent-encoded, with `+` as itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return text.select(
        F.col("_metadata.file_path").alias("_path"),
        name.alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )


def split_offsets(lines: DataFrame) -> DataFrame:
    """One row for each split of a file: its first row id and how many lines come before it.

    Row ids are consecutive within a task, and one task reads a whole split.
    """
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("_path", "_block").agg(F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_rows"))
    return splits.select("_path", "_block", "_first_row", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))


def number_lines(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    """Lines with `line_no`, counted from 1 in each file, in place of their split and row id."""
    number = F.col("_before") + F.col("_row") - F.col("_first_row") + 1
    return lines.join(offsets, ["_path", "_block"]).withColumn("line_no", number).drop(*_SPLIT[1:], "_first_row", "_before")


def read_csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files into (file, line_no, line), in two scans."""
    lines = read_split_lines(spark, path)
    return number_lines(lines, split_offsets(lines)).select("file", "line_no", "line")


def _kind(first: Column, text: Column, valid: Column, header_name: str, header: str) -> Column:
    if header == HEADER_FIRST:
        kind = F.when(first, F.lit(FIRST_LINE)).when(text == "", F.lit(BLANK))
    elif header == HEADER_MATCH:
        kind = F.when(text == "", F.lit(BLANK)).when(
            C.first_value(text) == header_name, F.lit(HEADER)
        )
    else:
        raise ValueError(f"header must be {HEADER_MATCH!r} or {HEADER_FIRST!r}, got {header!r}")
    return kind.when(valid, F.lit(VALID)).otherwise(F.lit(MALFORMED))


def _places(lines: DataFrame) -> list[str]:
    return _NUMBERED if "line_no" in lines.columns else _SPLIT


def _first(lines: DataFrame) -> Column:
    """Whether a line is its file's first; of lines without numbers, none is known to be."""
    return F.col("line_no") == 1 if "line_no" in lines.columns else F.lit(False)


def _split(lines: DataFrame, n_fields: int) -> DataFrame:
    """Lines with their text (one trailing CR removed), shape flag and the
    values of their `n_fields` fields as strings."""
    places = _places(lines)
    text = lines.select(*places, "line", C.strip_cr(F.col("line")).alias("_text"))
    shaped, values = C.split_fields(F.col("_text"), n_fields)
    return text.select(
        *places,
        "line",
        "_text",
        shaped.alias("_shaped"),
        *[v.alias(f"_f{i}") for i, v in enumerate(values, start=1)],
    )


def classify_film_lines(lines: DataFrame, header: str = HEADER_MATCH) -> DataFrame:
    """Every movie line with its kind (valid, header, blank, first_line,
    malformed) and, for valid lines, movie_id, title and genres.

    A valid line has exactly three well-formed fields and an integer id that
    fits 64 bits; an empty title reads as '' and empty genres as null.
    """
    fields = _split(lines, _FILM_FIELDS)
    movie_id = C.to_long(F.col("_f1"))
    valid = F.col("_shaped") & movie_id.isNotNull()
    return fields.select(
        *_places(lines),
        "line",
        _kind(_first(lines), F.col("_text"), valid, FILM_HEADER, header).alias("kind"),
        F.when(valid, movie_id).alias("movie_id"),
        F.when(valid, F.col("_f2")).alias("title"),
        F.when(valid & (F.col("_f3") != ""), F.col("_f3")).alias("genres"),
    )


def classify_rating_lines(lines: DataFrame, header: str = HEADER_MATCH) -> DataFrame:
    """Every rating line with its kind and, for valid lines, the typed values.

    A valid line has exactly four well-formed fields, integer user and movie
    ids, a rating that is empty (null) or unsigned digits with an optional
    fraction, and a timestamp that is empty (null) or an integer. Spaces,
    'NaN' and words make a line malformed.
    """
    places = _places(lines)
    text = C.strip_cr(F.col("line"))
    # No field of a valid line has commas or quotes within.
    values = F.when(text.rlike(C.RATING_LINE), F.split(F.replace(text, F.lit('"'), F.lit("")), ",", -1))
    field = lambda i: F.get("_values", i)
    whole = lambda i: field(i).try_cast("bigint")
    typed = lines.select(*places, "line", values.alias("_values")).select(
        *places, "line", whole(0).alias("user_id"), whole(1).alias("movie_id"),
        field(2).try_cast("double").alias("rating"), whole(3).alias("ts"), (field(3) == "").alias("_no_ts"),
    )
    valid = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & (F.col("_no_ts") | F.col("ts").isNotNull())
    judged = typed.withColumn("kind", _kind(_first(lines), text, valid, RATING_HEADER, header))
    known = [F.when(F.col("kind") == VALID, F.col(x)).alias(x) for x in ("user_id", "movie_id", "rating", "ts")]
    return judged.select(*places, "line", "kind", *known)


def film_rows(lines: DataFrame, header: str = HEADER_MATCH) -> DataFrame:
    """Typed catalogue rows (file, line_no, movie_id, title, genres), one per
    valid line; resent lines stay repeated."""
    return (
        classify_film_lines(lines, header)
        .where(F.col("kind") == VALID)
        .select(*schemas.FILM_ROWS.fieldNames())
    )


def rating_rows(lines: DataFrame, header: str = HEADER_MATCH) -> DataFrame:
    """Typed rating rows (file, line_no, user_id, movie_id, rating, ts)."""
    return (
        classify_rating_lines(lines, header)
        .where(F.col("kind") == VALID)
        .select(*schemas.RATING_ROWS.fieldNames())
    )


class MalformedLine(ValueError):
    """A line that stops a strict load."""

    def __init__(self, file: str, line_no: int, line: str) -> None:
        super().__init__(f"{file}, line {line_no} is malformed: {line!r}")
        self.file, self.line_no, self.line = file, line_no, line


def store_judged(classified: DataFrame, keep: list[str], folder: str, header: str = HEADER_MATCH) -> tuple[DataFrame, DataFrame]:
    """Write judged lines once, split by kind, and write the quarantine as
    its own table; returns (valid rows with the `keep` columns, quarantine).

    Takes numbered lines and those of `read_split_lines`, whose text is thus
    read once. Of these, only malformed lines are numbered, and valid ones if
    `keep` has `line_no`. The line text is stored for malformed lines only.
    """
    spark = classified.sparkSession

    def stored(rows: DataFrame, name: str, **options) -> DataFrame:
        path = posixpath.join(folder, name)
        rows.write.parquet(path, **options)
        return spark.read.schema(rows.schema).parquet(path)

    columns = [*dict.fromkeys([*_places(classified), *(x for x in keep if x != "line_no")])]
    text = F.when(F.col("kind") == MALFORMED, F.col("line")).alias("line")
    judged = stored(classified.select(*columns, text, "kind"), "judged", partitionBy="kind")
    valid, malformed = (judged.where(F.col("kind") == x) for x in (VALID, MALFORMED))
    if "line_no" not in columns:
        offsets = stored(split_offsets(judged), "splits")
        malformed = number_lines(malformed, offsets)
        if header == HEADER_FIRST:
            malformed = malformed.where("line_no > 1")
            valid = valid.join(offsets.where("_before = 0").select(F.col("_first_row").alias("_row")), "_row", "left_anti")
        if "line_no" in keep:
            valid = number_lines(valid, offsets)
    return valid.select(*keep), stored(malformed.select("file", "line_no", "line"), "quarantine")


def refuse_malformed(quarantine: DataFrame) -> None:
    """Raise MalformedLine for the first quarantined line by file and number, if there is any."""
    for line in quarantine.orderBy("file", "line_no").limit(1).collect():
        raise MalformedLine(line["file"], line["line_no"], line["line"])


def malformed_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows (file, line_no, line) of a classified line set; the
    line is kept exactly as delivered, carriage return included."""
    return classified.where(F.col("kind") == MALFORMED).select("file", "line_no", "line")


def quarantine_film_lines(lines: DataFrame, header: str = HEADER_MATCH) -> DataFrame:
    return malformed_lines(classify_film_lines(lines, header))


def quarantine_rating_lines(lines: DataFrame, header: str = HEADER_MATCH) -> DataFrame:
    return malformed_lines(classify_rating_lines(lines, header))


def validate_rating_files(lines: DataFrame) -> DataFrame:
    """Per file: all lines, malformed lines and the first malformed line
    number, so a strict load can stop before it starts."""
    classified = classify_rating_lines(lines, HEADER_MATCH)
    bad = F.col("kind") == MALFORMED
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(bad, F.lit(1))).alias("malformed_count"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_malformed_line"),
    )


TITLE_CLEAN = "clean"
TITLE_RAW_FIELD = "raw_field"
TITLE_RAW_TAIL = "raw_tail"


def title_reading(reading: str) -> Column:
    """The title column for a title reading: the parsed CSV value (clean) or
    one of the two legacy raw readings of the movie line."""
    if reading == TITLE_CLEAN:
        return F.col("title")
    if reading == TITLE_RAW_FIELD:
        return C.legacy_title_field(F.col("line"))
    if reading == TITLE_RAW_TAIL:
        return C.legacy_title_tail(F.col("line"))
    raise ValueError(f"unknown title reading {reading!r}")


def film_titles_raw_field(lines: DataFrame, header: str = HEADER_MATCH) -> DataFrame:
    """Valid movie lines with the second field as written (doubled quotes
    kept), minus one leading and one trailing quote."""
    return (
        classify_film_lines(lines, header)
        .where(F.col("kind") == VALID)
        .select("file", "line_no", "movie_id", title_reading(TITLE_RAW_FIELD).alias("title_raw"))
    )


def film_titles_raw_tail(lines: DataFrame, header: str = HEADER_MATCH) -> DataFrame:
    """Valid movie lines with everything after the first comma (genres
    included), minus one leading and one trailing quote."""
    return (
        classify_film_lines(lines, header)
        .where(F.col("kind") == VALID)
        .select("file", "line_no", "movie_id", title_reading(TITLE_RAW_TAIL).alias("title_tail"))
    )
