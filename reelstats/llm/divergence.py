"""How far the sources of a language differ in their words, and by which words each stands out.

Every term that enough documents of a language have gets a share of each
source's words, slightly smoothed, in whole billionths. The distance of two
sources is the sum of (p - q)^2 / (p + q) over all terms, each rounded down.

Sources meet in pairs as sorted arrays of term numbers and counts. The shorter
array is looked up in the longer one; terms of both, of one only and of neither
each have their price. Arrays are cut into shards of bounded length, and tasks
take the pairs of two small blocks of sources, so that an array is sent once to
a block and not once to every other source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.tables import WorkTables
from reelstats.llm.terms import count_terms
from reelstats.llm.words import LOWER

#: Terms in a shard of a source's array, on average, and sources in a block.
SHARD_TERMS, BLOCK_SOURCES = 1 << 16, 16
UNIT = 10**9

#: Terms are runs of letters; what is not ASCII counts as a letter, and A to Z as a to z.
LETTERS = np.array([x if x > 127 or chr(x).isalpha() else 32 for x in LOWER], np.uint8)


def prices(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (counts + 2) / (total + 2 * terms)), by long division so that 64 bits suffice."""
    divisor = total + 2 * terms
    quotient, rest = np.zeros(len(counts), np.int64), counts + 2
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, divisor)
        quotient = quotient * 1000 + digit
    return quotient + 1


def distances(p: np.ndarray, q: np.ndarray | int) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _price(count: str, total: str) -> str:
    return f"1 + ({UNIT}BD * cast({count} + 2 as decimal(20, 0))) div cast({total} + 2 * terms as decimal(20, 0))"


def _compare(left: pa.Table, right: pa.Table) -> pa.Table:
    """Every pair of a source on the left and one on the right; in a block with itself, each pair once."""
    sides = []
    for side in (left, right):
        rows = []
        for row in side.select(["source", "total", "terms"]).to_pylist():
            entries = side["entries"][len(rows)].values
            ids, counts = (entries.field(x).to_numpy() if entries is not None else np.zeros(0, np.int64) for x in ("id", "n"))
            price = prices(np.append(counts, 0), row["total"], row["terms"]) if row["terms"] else np.ones(1, np.int64)
            rows.append((row["source"], ids, price[:-1], int(price[-1])))
        sides.append(rows)
    found = []
    within = left["i"][0].as_py() == left["j"][0].as_py() if len(left) else False
    for a, a_ids, a_prices, a_absent in sides[0]:
        for b, b_ids, b_prices, b_absent in sides[1]:
            if within and a >= b:
                continue
            (ids, price, absent), (long_ids, long_price, long_absent) = sorted(
                ((a_ids, a_prices, a_absent), (b_ids, b_prices, b_absent)), key=lambda x: len(x[0])
            )
            alone = np.ones(len(long_ids), bool)
            places = np.searchsorted(long_ids, ids)
            both = np.append(long_ids, -1)[places] == ids
            alone[places[both]] = False
            value = distances(price[both], long_price[places[both]]).sum()
            value += distances(price[~both], long_absent).sum() + distances(long_price[alone], absent).sum()
            neither = distances(np.array([a_absent]), b_absent)[0]
            found.append((a, b, int(value), len(ids) + int(alone.sum()), int(neither)))
    names = ["a", "b", "value", "present", "neither"]
    columns = [pa.array([x[i] for x in found], pa.string() if i < 2 else pa.int64()) for i in range(len(names))]
    language = [*left["lang"].to_pylist(), *right["lang"].to_pylist()][0]
    terms = [*left["terms"].to_pylist(), *right["terms"].to_pylist()][0]
    return pa.table([pa.array([language] * len(found), pa.string()), *columns, pa.array([terms] * len(found), pa.int64())], ["lang", *names, "terms"])


def _pair_values(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and their distance, both ways."""
    sizes = groups.groupBy("lang").agg(
        F.greatest(F.ceil(F.max("terms") / SHARD_TERMS), F.lit(1)).cast("int").alias("shards"),
        F.ceil(F.count("*") / BLOCK_SOURCES).cast("int").alias("blocks"),
    )
    dealt = counts.join(sizes, "lang").withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
    arrays = dealt.groupBy("lang", "source", "shard").agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("entries"))
    every = groups.join(sizes, "lang").withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int"))
    every = every.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    rows = every.join(arrays, ["lang", "source", "shard"], "left")
    columns = [F.col(x).alias(x) for x in ("lang", "shard", "source", "total", "terms", "entries")]  # each side with columns of its own
    left = rows.select(*columns, F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"))
    right = rows.select(*columns, F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"))
    keys = ["lang", "shard", "i", "j"]
    schema = "lang string, a string, b string, value long, present long, neither long, terms long"
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compare, schema)
    whole = F.sum("value") + (F.first("terms") - F.sum("present")) * F.first("neither")
    pairs = pairs.groupBy("lang", "a", "b").agg(whole.alias("value"))
    ways = F.array(*(F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")))
    return pairs.select("lang", F.explode(ways).alias("way"), "value").select("lang", "way.*", "value")


def _ranked(values: DataFrame, part: str, most: int | None) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = values.select("lang", "source", F.lit(part).alias("part"), "item", "value", place)
    return ranked if most is None else ranked.where(F.col("rank") <= most)


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """What sets the sources of each language in ``docs(text, lang, source, ...)`` apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has the distance to every other source of the language. Part
    ``term`` has the ``top_terms`` terms that are more frequent in the source
    than in the whole language, by what each adds to the distance from it.
    Terms count if ``least_documents`` documents of the language have them.
    Ranks go by value, then item.

    Nulls count as ``''``, also as a language or source of its own. Repeated
    rows are documents of their own; whole texts count. A source without terms
    is compared like any other; in a language without terms all distances are
    0. Other columns are ignored. An empty table gives no rows.
    """
    work = WorkTables(docs)
    texts = docs.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("text", "lang", "source")))
    counted = work.store(count_terms(texts, ["lang", "source"], LETTERS).drop("code"), "term-counts")
    kept = counted.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("everywhere"), F.sum("documents").alias("having"))
    kept = kept.where(F.col("having") >= least_documents).select("lang", "term", "everywhere", F.monotonically_increasing_id().alias("id"))
    kept = work.store(kept, "kept-terms")
    counts = work.store(counted.where("term != ''").join(kept, ["lang", "term"]).select("lang", "source", "term", "id", "n", "everywhere"), "kept-counts")

    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("everywhere").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counted.where("term = ''").select("lang", "source").distinct().join(languages, "lang", "left")
    groups = work.store(groups.join(totals, ["lang", "source"], "left").fillna(0, ["terms", "lang_total", "total"]), "sources")

    pairs = _ranked(_pair_values(counts.select("lang", "source", "id", "n"), groups), "pair", None)
    own = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), F.expr(_price("n", "total")).alias("p"), F.expr(_price("everywhere", "lang_total")).alias("q")
    )
    terms = own.where("p > q").select("lang", "source", "item", F.expr("((p - q) * (p - q)) div (p + q)").alias("value"))
    return work.finish(pairs.unionByName(_ranked(terms, "term", top_terms)), "source-divergence")
