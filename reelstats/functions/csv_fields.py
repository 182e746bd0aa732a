"""CSV field expressions for one delivered line, built from Spark's regex
functions so parsing stays in the JVM (whole-stage codegen, no Python rows).

Grammar of a line of n fields: fields separated by commas; a field is either
quoted (starts and ends with a double quote, a quote inside written as two
quotes, commas allowed) or plain. A plain field may hold quoted stretches, in
which commas don't split; its quotes belong to the value. A line that does not
match the grammar for its table's field count is malformed: too few or
too many fields, or an unbalanced quote. The quantifiers are possessive, so
matching is linear in the line length and never backtracks through a long
quoted title.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
PLAIN_FIELD = r'[^,"]*+(?:"[^"]*+"[^,"]*+)*+'
FIELD = f"(?:{QUOTED_FIELD}|{PLAIN_FIELD})"

# Whole numbers with an optional minus sign.
INTEGER = r"\A-?[0-9]+\z"
# User, movie, rating (unsigned, with an optional fraction, or empty) and time (or empty), each quoted or not.
RATING_LINE = r'\A("?+)-?[0-9]++\1,("?+)-?[0-9]++\2,("?+)(?:[0-9]++(?:\.[0-9]++)?)?\3,("?+)(?:-?[0-9]++)?\4\z'


def line_pattern(n_fields: int) -> str:
    """Anchored pattern matching a line of exactly `n_fields` fields, one
    capturing group per field."""
    groups = ",".join(f"({FIELD})" for _ in range(n_fields))
    return rf"\A{groups}\z"


FIRST_FIELD = rf"\A({FIELD})(?:,|\z)"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def has_fields(line: Column, n_fields: int) -> Column:
    """True when the line is well formed with exactly `n_fields` fields."""
    return line.rlike(line_pattern(n_fields))


def raw_field(line: Column, n_fields: int, index: int) -> Column:
    """Field `index` (1-based) as written, quotes and doubled quotes kept.
    Only meaningful where has_fields(line, n_fields) holds."""
    return F.regexp_extract(line, line_pattern(n_fields), index)


def unquote(field: Column) -> Column:
    """Value of a well-formed field: a quoted field loses its outer quotes and
    each doubled quote becomes one; a plain field is returned as is."""
    value = F.regexp_replace(F.regexp_replace(field, r'\A"|"\z', ""), '""', '"')
    return F.when(field.rlike(rf"\A{QUOTED_FIELD}\z"), value).otherwise(field)


def split_fields(line: Column, n_fields: int) -> tuple[Column, list[Column]]:
    """(well formed, field values) of a line that should have `n_fields`.

    Lines without any quote, the vast majority, take a fast path: a plain
    split at commas, no regular expression. Lines with quotes go through the
    full field grammar.
    """
    quoted = line.contains('"')
    plain = F.split(line, ",", -1)
    shaped = F.when(quoted, has_fields(line, n_fields)).otherwise(F.size(plain) == n_fields)
    values = [
        F.when(quoted, unquote(raw_field(line, n_fields, i))).otherwise(F.get(plain, i - 1))
        for i in range(1, n_fields + 1)
    ]
    return shaped, values


def first_value(line: Column) -> Column:
    """Value of the first field, with the same fast path for unquoted lines."""
    return F.when(line.contains('"'), first_field(line)).otherwise(F.substring_index(line, ",", 1))


def first_field(line: Column) -> Column:
    """Value of the first field ('' when the line does not start with one)."""
    return unquote(F.regexp_extract(line, FIRST_FIELD, 1))


def to_long(value: Column) -> Column:
    """The value as BIGINT when it is a whole number that fits 64 bits, else null."""
    return F.when(value.rlike(INTEGER), value.try_cast("bigint"))


def strip_outer_quotes(value: Column) -> Column:
    """Remove one leading and one trailing double quote, each if present."""
    return F.regexp_replace(value, r'\A"|"\z', "")


def legacy_title_field(line: Column) -> Column:
    """The second field of a movie line as written (doubled quotes kept),
    minus one leading and one trailing quote: how the id-grouped popularity
    job of the original delivery read titles."""
    return strip_outer_quotes(raw_field(strip_cr(line), 3, 2))


def legacy_title_tail(line: Column) -> Column:
    """Everything after the first comma of a movie line (genres included),
    minus one leading and one trailing quote: how the id-grouped top-rated
    job of the original delivery read titles."""
    return strip_outer_quotes(F.split(strip_cr(line), ",", 2).getItem(1))
