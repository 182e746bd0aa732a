"""Catalogue titles that differ by a slip of the keyboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _one_error(a: str, b: str) -> Column:
    """Whether two different texts are one insertion, deletion, replacement or swap of neighbours apart."""
    swapped = f"""exists(sequence(1, greatest(length({a}) - 1, 1)), i ->
        {b} = concat(substring({a}, 1, i - 1), substring({a}, i + 1, 1), substring({a}, i, 1), substring({a}, i + 2)))"""
    near = F.levenshtein(a, b, 2)
    return (near == 1) | ((near == 2) & (F.length(a) == F.length(b)) & F.expr(swapped))


def misspelt_titles(films: DataFrame) -> DataFrame:
    """Pairs of stored titles that differ only by case and outer spaces (errors = 0) or also by one typing error (errors = 1).

    Returns title_a < title_b and errors. Titles with other digits are
    different movies. Null titles are left out and repeated rows change nothing.

    Two texts one error apart are equal once a character is left out of one or
    both. So every text is indexed by all its forms with up to one character
    left out, as hashes, and only texts that share one are compared.
    """
    titles = films.where("title is not null").select("title").distinct()
    titles = titles.withColumn("form", F.trim(F.lower("title")))
    forms = titles.select("form", F.regexp_replace("form", "[^0-9]", "").alias("digits")).distinct()
    places = F.explode(F.sequence(F.lit(0), F.length("form"))).alias("i")
    left_out = F.expr("if(i = 0, form, concat(substring(form, 1, i - 1), substring(form, i + 1)))")
    index = forms.select("form", "digits", places).select("form", F.xxhash64("digits", left_out).alias("key"), "digits").distinct()
    a, b = (index.select("key", F.col("form").alias(x), F.col("digits").alias(f"{x}_digits")) for x in "ab")
    # Every text also meets itself: the costly comparison comes after the others, never beside them.
    compared = F.when(F.expr("a < b and a_digits = b_digits"), _one_error("a", "b"))
    pairs = a.join(b, "key").where(compared).select("a", "b").distinct()

    spelt = lambda x: titles.select(F.col("title").alias(f"title_{x}"), F.col("form").alias(x))
    alike = titles.select(F.col("form").alias("a"), F.col("form").alias("b"), F.lit(0).alias("errors")).distinct()
    pairs = pairs.withColumn("errors", F.lit(1)).union(alike).join(spelt("a"), "a").join(spelt("b"), "b")
    pairs = pairs.where("errors = 1 or title_a < title_b")
    return pairs.select(F.least("title_a", "title_b").alias("title_a"), F.greatest("title_a", "title_b").alias("title_b"), "errors")
