"""URL filtering by rules and by lists of domains, kept in a cascade of Bloom filters.

The first filter holds the listed keys. Of all other keys that the corpus has,
the few that pass it by chance go into a second filter; the listed ones that
pass that one by chance into a third, and so on until none is left. A key is
looked up in turn until a filter lacks it: whose turn it is tells whether it is
listed. For every key of the corpus the answer is exact, with no join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import WorkTables
from reelstats.llm.words import mix

BITS_PER_KEY, PROBES = 10, 5
#: Most keys in one filter: what every task holds is 1.25 bytes for each.
MOST_KEYS = 100_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _spots(keys: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    for probe in range(PROBES):
        yield mix(keys.view(np.uint64) + np.uint64(level * PROBES + probe + 1)) % np.uint64(bits)


@dataclass
class FilterCascade:
    """Filters as 64-bit numbers; keys are 64-bit hashes."""

    levels: list[np.ndarray]

    def passes(self, level: int, keys: np.ndarray) -> np.ndarray:
        words = self.levels[level]
        found = np.ones(len(keys), bool)
        for spots in _spots(keys, level, 64 * len(words)):
            found &= (words[spots >> np.uint64(6)] >> (spots & np.uint64(63))) & np.uint64(1) > 0
        return found

    def listed(self, keys: np.ndarray) -> np.ndarray:
        answer, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
        for level in range(len(self.levels)):
            open_ = open_[self.passes(level, keys[open_])]
            answer[open_] = level % 2 == 0
        return answer


def _add_level(cascade: FilterCascade, keys: DataFrame, count: int) -> None:
    if count > MOST_KEYS:
        raise ValueError(f"{count} keys are too many for one filter; split the list")
    level, words = len(cascade.levels), count * BITS_PER_KEY // 64 + 1

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = np.unique(np.concatenate(list(_spots(batch["key"].to_numpy(), level, 64 * words))))
            slots, first = np.unique(spots >> np.uint64(6), return_index=True)
            values = np.bitwise_or.reduceat(np.uint64(1) << (spots & np.uint64(63)), first) if len(first) else spots
            yield pa.record_batch({"slot": pa.array(slots.astype(np.int64)), "bits": pa.array(values.view(np.int64))})

    found = keys.select("key").mapInArrow(bits, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toPandas()
    filled = np.zeros(words, np.uint64)
    filled[found["slot"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    cascade.levels.append(filled)


def build_cascade(universe: DataFrame) -> FilterCascade:
    """Filters for ``universe(key, listed)``: distinct 64-bit keys, and whether each is listed."""
    work = WorkTables(universe)
    cascade = FilterCascade([])
    sides = {x: universe.where("listed" if x else "not listed") for x in (True, False)}
    inside = True
    count = sides[True].count()
    while count:
        _add_level(cascade, sides[inside], count)
        last = len(cascade.levels) - 1
        shared = universe.sparkSession.sparkContext.broadcast(cascade)

        def passing(batches: Iterator[pa.RecordBatch], last: int = last, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(shared.value.passes(last, batch["key"].to_numpy())))

        inside = not inside
        sides[inside] = work.store(sides[inside].select("key").mapInArrow(passing, "key long"), "passing")
        count = sides[inside].count()
    return cascade


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """An address's host, A to Z in lower case, and its path up to ``?`` or ``#``. Both are empty for a null and without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def domain_keys(host: Column | str) -> Column:
    """Hashes of a host and of each domain that it belongs to."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.xxhash64(F.array_join(F.slice(labels, i, F.size(labels)), ".")))


def judge_urls(pages: DataFrame, listed: Iterable[str] | DataFrame, allow: Iterable[str] = (), block: Iterable[str] = ()) -> DataFrame:
    """``pages(url, ...)`` with ``host``, ``path``, ``rule`` and ``verdict``, which replace columns of those names.

    ``allow`` and ``block`` are rules like ``example.org/news/``: a host, which
    stands for its subdomains too, and how the path starts. The longest rule
    that fits decides, and is given as ``rule``. Elsewhere ``rule`` is null, and
    an address is blocked if its host or a domain above it is ``listed``:
    domains, or a DataFrame whose first column has them. Rows stay as they are,
    repeated ones too; a null url is allowed.
    """
    spark = pages.sparkSession
    host, path = host_and_path("url")
    pages = pages.withColumns({"host": host, "path": path})
    if not isinstance(listed, DataFrame):
        listed = spark.createDataFrame([(x,) for x in listed], "domain string")
    listed = listed.select(F.xxhash64(listed.columns[0]).alias("key")).distinct().withColumn("listed", F.lit(True))
    known = pages.select("host").distinct().select(F.explode(domain_keys("host")).alias("key")).distinct()
    universe = WorkTables(pages).store(
        known.join(listed, "key", "full").select("key", F.coalesce("listed", F.lit(False)).alias("listed")), "domain-keys"
    )
    cascade = spark.sparkContext.broadcast(build_cascade(universe))

    @F.pandas_udf("boolean")
    def any_listed(keys):
        lengths = keys.map(len).to_numpy()
        flags = cascade.value.listed(np.concatenate([*keys, np.zeros(0, np.int64)]).astype(np.int64))
        return type(keys)(np.bincount(np.repeat(np.arange(len(lengths)), lengths), flags, len(lengths)) > 0)

    rule = verdict = None
    rules = [(x, "allow") for x in allow] + [(x, "block") for x in block]
    for text, says in sorted(rules, key=lambda x: -len(x[0])):
        domain, slash, start = text.partition("/")
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{domain}") & F.col("path").startswith(slash + start)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(F.col("rule") == text, says) if verdict is None else verdict.when(F.col("rule") == text, says)
    pages = pages.withColumn("rule", F.lit(None).cast("string") if rule is None else rule)
    by_list = F.when(any_listed(domain_keys("host")), "block").otherwise("allow")
    return pages.withColumn("verdict", by_list if verdict is None else verdict.otherwise(by_list))
