"""Phrases of a few words that belong together, from counts of all phrases in a corpus.

The counts come from truncated suffixes: at every word begins one, of as many
words as a phrase may have, cut at the end of its piece of text and before any
word that is too rare. All suffixes with the same beginning make a subtree,
whose nodes are phrases and whose leaves add up to their counts.

Subtrees are dealt out by memory: beginnings of one word are grouped until
their suffixes fill the budget of a task. Beginnings with more than that are
made longer, up to the first word that is within the budget by itself; so the
longer beginning is too. A task then builds its subtrees without the others,
level by level, and goes on only below phrases that are frequent enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.tables import WorkTables
from reelstats.llm.terms import BLOCK_BYTES, count_terms, row_codes, word_codes
from reelstats.llm.words import LOWER, mix, word_blocks

#: Suffixes whose subtrees are built in one task at a time.
BUDGET = 1 << 20
#: Words that tasks know by a short number, the most frequent ones; any others go by their hashes.
NUMBERED_WORDS = 1 << 20
#: Suffixes that are sorted by task before they are sent.
SENT_TOGETHER = 1 << 20

_BY_HASH = np.uint64(1 << 63)

#: Bytes of a text with pieces parted by line feeds and words by spaces, A to Z as a to z.
PIECES = LOWER.copy()
PIECES[list(b".,;:!?\n\x0b\x0c\r")] = 10


@dataclass
class Partition:
    """Which beginning goes to which group. Numbers run from 1 by falling frequency; 0 is no word."""

    codes: np.ndarray  # of the numbered words, by number
    groups: np.ndarray  # of the numbered words, by number
    common: int  # the first so many exceed the budget
    first_common: int  # groups for longer beginnings, from here
    first_hashed: int  # groups for words that go by their hashes, from here
    end: int

    def __post_init__(self) -> None:
        self.numbers = np.argsort(self.codes, kind="stable").astype(np.uint64)
        self.ordered = self.codes[self.numbers]

    @classmethod
    def plan(cls, codes: np.ndarray, counts: np.ndarray, hashed: int, budget: int) -> Partition:
        """``hashed`` is how often all words that have no number occur together."""
        order = np.lexsort((codes, -counts))
        codes, counts = (np.append(0, x[order]) for x in (codes, counts))
        common = int(np.count_nonzero(counts > budget))
        rest = np.where(counts > budget, 0, counts)
        groups = (np.cumsum(rest) - rest) // budget
        first_common = int(groups.max()) + 1
        first_hashed = first_common + -(-2 * int(counts[1 : common + 1].sum()) // budget)
        return cls(codes.astype(np.uint64), groups, common, first_common, first_hashed, first_hashed + -(-hashed // budget))

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        places = np.minimum(np.searchsorted(self.ordered, codes), len(self.ordered) - 1)
        others = codes | _BY_HASH if self.end > self.first_hashed else np.uint64(0)
        return np.where(self.ordered[places] == codes, self.numbers[places], others)

    def words(self, symbols: np.ndarray) -> np.ndarray:
        """The codes again."""
        hashed = symbols >= _BY_HASH
        return np.where(hashed, symbols & ~_BY_HASH, self.codes[np.where(hashed, 0, symbols).astype(np.int64)]).astype(np.int64)

    def is_common(self, symbols: np.ndarray) -> np.ndarray:
        return symbols - np.uint64(1) < np.uint64(self.common)

    def group(self, suffixes: list[np.ndarray]) -> np.ndarray:
        first = suffixes[0]
        hashed = first >= _BY_HASH
        groups = self.groups[np.where(hashed, 0, first).astype(np.int64)]
        if hashed.any():
            groups[hashed] = self.first_hashed + (mix(first[hashed]) % np.uint64(self.end - self.first_hashed)).astype(np.int64)
        longer = np.flatnonzero(self.is_common(first))
        if len(longer):
            beginning, grows = mix(first[longer]), np.ones(len(longer), bool)
            for symbols in suffixes[1:]:
                beginning = np.where(grows, mix(beginning ^ symbols[longer]), beginning)
                grows &= self.is_common(symbols[longer])
            groups[longer] = self.first_common + (beginning % np.uint64(self.first_hashed - self.first_common)).astype(np.int64)
        return groups


def _truncated_suffixes(batches: Iterator[pa.RecordBatch], plan: Partition, longest: int) -> Iterator[list[np.ndarray]]:
    """Suffixes of two words or more: the first words, the second ones and so on."""
    for batch in batches:
        if not len(batch):
            continue
        rows = row_codes(batch, ["lang"])
        for words in word_blocks(batch["text"], PIECES, BLOCK_BYTES):
            owners, pieces = words.owners, np.cumsum(words.data == 10)[words.starts]
            begins = np.append(True, (pieces[1:] != pieces[:-1]) | (owners[1:] != owners[:-1]))[: len(owners)]
            spaced = np.zeros(len(owners) + int(begins.sum()) + longest, np.uint64)  # a 0 between pieces
            spaced[np.arange(len(owners)) + np.cumsum(begins) - 1] = plan.symbols(word_codes(words, rows))
            columns = [spaced[i : len(spaced) - longest + i] for i in range(longest)]
            columns = [x[(columns[0] > 0) & (columns[1] > 0)] for x in columns]
            for before, column in zip(columns, columns[1:]):
                column[before == 0] = 0
            yield columns


def _pack(columns: list[np.ndarray], plan: Partition) -> pa.RecordBatch:
    """Suffixes by group, equal ones as one with its count, compressed by byte planes."""
    groups, key = plan.group(columns), columns[-1]
    for column in columns[-2::-1]:
        key = mix(column ^ mix(key + np.uint64(1)))
    order = np.argsort((groups.astype(np.uint64) << np.uint64(40)) | (key >> np.uint64(24)))
    columns, groups = [x[order] for x in columns], groups[order]
    new = np.append(True, np.any([x[1:] != x[:-1] for x in columns], axis=0))
    first = np.flatnonzero(new)
    columns, groups = [*(x[first] for x in columns), np.diff(np.append(first, len(order))).astype(np.uint64)], groups[first]
    edges = np.append(np.flatnonzero(np.append(True, groups[1:] != groups[:-1])), len(groups))
    packed = []
    for a, b in zip(edges[:-1], edges[1:]):
        planes = np.stack([x[a:b] for x in columns]).view(np.uint8).reshape(-1, 8).T
        packed.append(pa.compress(np.ascontiguousarray(planes), codec="zstd", asbytes=True))
    return pa.record_batch({"group": pa.array(groups[edges[:-1]]), "suffixes": pa.array(np.diff(edges)), "packed": pa.array(packed, pa.binary())})


def _unpack(table: pa.Table, columns: int) -> np.ndarray:
    parts = []
    for n, packed in zip(table["suffixes"].to_pylist(), table["packed"], strict=True):
        planes = np.frombuffer(pa.decompress(packed.as_buffer(), n * columns * 8, codec="zstd"), np.uint8)
        parts.append(np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).reshape(columns, n))
    return np.concatenate(parts, axis=1)


def _subtree(table: pa.Table, plan: Partition, longest: int, least: int) -> pa.Table:
    """The nodes below the first word with their counts, without those that are too rare.

    What begins with common words only may also be in other groups: those nodes are kept.
    """
    *columns, counts = _unpack(table, longest + 1)
    nodes, partial = np.unique(columns[0], return_inverse=True)[1], plan.is_common(columns[0])
    words, edges, found = [], [np.zeros(1, np.int64)], []
    for depth in range(1, longest):
        there = np.flatnonzero(columns[depth] > 0)
        columns, counts, nodes, partial = [x[there] for x in columns], counts[there], nodes[there], partial[there]
        if not len(there):
            break
        partial = partial & plan.is_common(columns[depth]) & (depth < longest - 1)
        kinds, kind = np.unique(columns[depth], return_inverse=True)
        _, first, nodes = np.unique(nodes * len(kinds) + kind, return_index=True, return_inverse=True)
        totals = np.bincount(nodes, counts).astype(np.int64)
        kept = (totals >= least) | partial[first]
        some = first[kept]
        words.append(np.stack([plan.words(x[some]) for x in columns[: depth + 1]], axis=1).ravel())
        edges.append(edges[-1][-1] + np.arange(1, len(some) + 1) * (depth + 1))
        found.append(totals[kept])
        alive = kept[nodes]
        columns, counts, nodes, partial = [x[alive] for x in columns], counts[alive], nodes[alive], partial[alive]
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.table({"words": pa.ListArray.from_arrays(pa.array(np.concatenate(edges), pa.int32()), pa.array(join(words))), "a": pa.array(join(found))})


def _plan(frequent: DataFrame, numbered: int, budget: int) -> Partition:
    """Number the most frequent words, as many as may be; the rest count only as a sum."""
    level = F.floor(F.log2("n")).alias("level")
    levels = sorted(frequent.groupBy(level).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect(), reverse=True)
    within = np.cumsum([x.words for x in levels]) <= numbered
    hashed = sum(x.n for x, some in zip(levels, within, strict=True) if not some)
    known = frequent.where(level >= min((x.level for x, some in zip(levels, within, strict=True) if some), default=64))
    known = known.select("code", "n").toArrow()
    return Partition.plan(known["code"].to_numpy(), known["n"].to_numpy(), hashed, budget)


def count_phrases(texts: DataFrame, frequent: DataFrame, longest: int, least: int, numbered: int = NUMBERED_WORDS, budget: int = BUDGET) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times in their language: ``words``, as codes, and ``a``.

    ``frequent(code, n)`` are the words of ``texts(text, lang)`` that occur so often.
    """
    plan = texts.sparkSession.sparkContext.broadcast(_plan(frequent, numbered, budget))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list = []
        for columns in _truncated_suffixes(batches, plan.value, longest):
            waiting.append(columns)
            if sum(len(x[0]) for x in waiting) >= SENT_TOGETHER:
                yield _pack([np.concatenate(x) for x in zip(*waiting, strict=True)], plan.value)
                waiting = []
        if sum(len(x[0]) for x in waiting):
            yield _pack([np.concatenate(x) for x in zip(*waiting, strict=True)], plan.value)

    sent = texts.mapInArrow(send, "group long, suffixes long, packed binary")
    nodes = sent.groupBy("group").applyInArrow(lambda table: _subtree(table, plan.value, longest, least), "words array<long>, a long")
    return nodes.groupBy("words").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _best_cuts(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """Each phrase's language and score, with the counts on both sides of the cut that gives the lowest."""
    parts = phrases.select("words", "a", F.lit(None).cast("string").alias("lang")).union(frequent.select(F.array("code"), "n", "lang"))
    part = lambda words, n: parts.select(F.col("words").alias(words), F.col("a").alias(n))
    cuts = phrases.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("slice(words, 1, k)").alias("head"), F.expr("slice(words, k + 1, size(words))").alias("tail"))
    heads = parts.select(F.col("words").alias("head"), F.col("a").alias("l"), "lang")
    cuts = cuts.join(heads, "head").join(part("tail", "r"), "tail")
    score = F.expr("(2000000BD * cast(a as decimal(20, 0))) div cast(l + r as decimal(20, 0))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("words").agg(F.first("a").alias("a"), F.max("lang").alias("lang"), lowest).select("words", "a", "lang", "cut.score", "cut.l", "cut.r")


def _not_within_longer(phrases: DataFrame, scored: DataFrame, percent: int) -> DataFrame:
    """Without phrases that are mostly part of some longer one."""
    inner = "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"
    longer = phrases.where("size(words) > 2").select(F.explode(F.expr(inner)).alias("words"), F.col("a").alias("longer"))
    longer = longer.groupBy("words").agg(F.max("longer").alias("longer"))
    mostly = 100 * F.col("longer") >= percent * F.col("a")
    return scored.join(longer, "words", "left").where(~F.coalesce(mostly, F.lit(False))).drop("longer")


def mine_collocations(docs: DataFrame, least: int = 30, longest: int = 4, within_percent: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of ``docs(text, lang, ...)`` that belong together most, for each language.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (how often it occurs), ``l``
    and ``r`` (its two parts), ``n`` (all words of the language) and ``score``.
    A phrase has 2 to ``longest`` words within a piece of text that no
    punctuation or line break parts, and occurs ``least`` times, overlaps
    included. It is cut in two where 2000000 * a / (l + r) is lowest, at the
    first such place. It is left out if a longer phrase that contains it occurs
    ``within_percent`` as often. The first ``top`` of a language are returned, by
    score, then ``a``, then the phrase.

    A null text is empty and a null language is ``und``. Repeated rows count
    each, whole texts count, and other columns are ignored. An empty table
    gives no rows, and neither does a language without such phrases.
    """
    work = WorkTables(docs)
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    words = count_terms(texts, ["lang"], PIECES).drop("documents").where((F.col("n") >= least) | (F.col("term") == ""))
    words = work.store(words, "frequent-words")
    frequent = words.where("term != ''")
    phrases = work.store(count_phrases(texts, frequent, longest, least), "phrases")

    scored = _not_within_longer(phrases, _best_cuts(phrases, frequent), within_percent)
    # The best of each partition first, so that no task has all phrases of a language to sort.
    scored = scored.withColumn("part", F.spark_partition_id())
    order = [F.desc("score"), F.desc("a")]
    for keys in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.rank().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    best = work.store(scored.drop("rank", "part"), "best-phrases")

    spelt = best.select("words", F.posexplode("words").alias("place", "code")).join(frequent.select("code", "term"), "code")
    spelt = spelt.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("place", "term"))).alias("terms"))
    spelt = best.join(spelt, "words").withColumn("phrase", F.array_join("terms.term", " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")
    ranked = spelt.withColumn("rank", rank).where(F.col("rank") <= top)
    ranked = ranked.join(words.where("term = ''").select("lang", "n"), "lang")
    return work.finish(ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), "collocations")
