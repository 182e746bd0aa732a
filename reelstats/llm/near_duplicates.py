"""Near-duplicate documents by banded MinHash, odd sketches and exact confirmation.

Two documents are linked when their sets of word shingles overlap by at least
``similarity`` (intersection over union). The work goes in steps that each stay
linear in the input:

1. Every document gets MinHash samples. Bands of them give bucket keys; folded
   by parity into a small bitmap they give an *odd sketch*: the set bits of two
   sketches' XOR estimate how many samples differ, most sharply where
   documents are alike.
2. Documents with equal sets form one class, and classes take part from here.
3. In each bucket every class is held against the bucket's smallest. Pairs that
   sizes or sketches rule out go; the others are confirmed on their full sets.
4. Where the links leave a bucket in several components, its members of
   different components are compared with each other, in blocks of bounded
   size, so that no link is lost for want of a common neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.tables import WorkTables
from reelstats.llm.words import BLOCK_DOCUMENTS, LOWER, Words, mix, window_hashes, word_blocks

#: MinHash samples in a band, and bands: two sets that overlap by 0.8 share a band in all but 2 of a million cases.
BAND_ROWS, BANDS = 4, 28
SAMPLES = BAND_ROWS * BANDS
SKETCH_LONGS = 8
#: Most members of one bucket that are compared in one task, on either side.
BLOCK_MEMBERS = 1500

_MULTIPLIERS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_OWNER_BITS = BLOCK_DOCUMENTS.bit_length() - 1


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document, sorted, as 50-bit hashes, and each document's bounds in them.

    A document with fewer than ``size`` words has its whole sequence as one
    shingle; one without words has none.
    """
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(words.documents + 1, np.int64)
    counts, owners = np.diff(words.bounds), words.owners
    values = np.zeros(n, np.uint64)
    full = window_hashes(words.hashes, size)
    values[: len(full)] = full
    there = np.arange(size, n + size) <= words.bounds[1:][owners]
    for length in range(1, size):
        short = words.bounds[:-1][counts == length]
        values[short] = mix(window_hashes(words.hashes, length)[short] + np.uint64(length)) if len(short) else 0
        there[short] = True
    shift = np.uint64(64 - _OWNER_BITS)
    packed = np.sort((owners[there].astype(np.uint64) << shift) | (values[there] >> np.uint64(_OWNER_BITS)))
    packed = packed[np.append(True, packed[1:] != packed[:-1])]
    bounds = np.searchsorted(packed, np.arange(words.documents, dtype=np.uint64) << shift)
    return packed & ((np.uint64(1) << shift) - np.uint64(1)), np.append(bounds, len(packed))


def _set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set; equal sets have equal keys."""
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(1))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def _samples(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash samples, a row for each set that begins at ``starts``."""
    spread = mix(shingles + np.uint64(0x51ED270B))
    found = np.empty((len(starts), SAMPLES), np.uint64)
    for i, by in enumerate(_MULTIPLIERS):
        found[:, i] = np.minimum.reduceat(spread * by, starts)
    return found


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples: bit p is set if an odd number of them fall on p."""
    bits = SKETCH_LONGS * 64
    spots = mix(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(bits)
    rows = np.arange(len(samples), dtype=np.int64)[:, None] * bits
    parity = np.bincount((rows + spots.astype(np.int64)).ravel(), minlength=len(samples) * bits) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").view(np.int64).reshape(-1, SKETCH_LONGS)


def most_different_bits(similarity: float) -> int:
    """Set bits of two sketches' XOR that sets of this similarity stay under, but for one case in a million."""
    differ = SAMPLES * (1 - similarity) + 5 * (SAMPLES * similarity * (1 - similarity)) ** 0.5
    bits = SKETCH_LONGS * 64
    expected = bits / 2 * (1 - np.exp(-4 * min(differ, SAMPLES) / bits))
    return int(expected + 2 * expected**0.5)


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"], LOWER):
                shingles, bounds = shingle_sets(words, size)
                counts = np.diff(bounds)
                some = counts > 0
                samples = _samples(shingles, bounds[:-1][some])
                keys = np.zeros((len(samples), BANDS), np.uint64)
                for i in range(BAND_ROWS):
                    keys = mix(keys + samples[:, i::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
                filled = np.append(0, np.cumsum(some))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][words.first : words.first + words.documents],
                        "n_shingles": pa.array(counts),
                        "set_key": pa.array(_set_keys(shingles, bounds).view(np.int64), mask=~some),
                        "bands": pa.ListArray.from_arrays(
                            pa.array(filled * BANDS, pa.int32()), pa.array(keys.view(np.int64).ravel())
                        ),
                        "sketch": pa.ListArray.from_arrays(
                            pa.array(filled * SKETCH_LONGS, pa.int32()), pa.array(odd_sketches(samples).ravel())
                        ),
                    }
                )

    return sign


def _full_sets(size: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"], LOWER):
                shingles, bounds = shingle_sets(words, size)
                wanted = batch["set_key"].to_numpy()[words.first : words.first + words.documents]
                found = np.flatnonzero(_set_keys(shingles, bounds).view(np.int64) == wanted)
                yield pa.record_batch(
                    {
                        "set_key": pa.array(wanted[found]),
                        "shingles": pa.array([shingles[bounds[i] : bounds[i + 1]].tobytes() for i in found], pa.binary()),
                    }
                )

    return gather


def overlap_reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted distinct values."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def _confirm(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch["a_shingles"], batch["b_shingles"], strict=True)
            kept = [overlap_reaches(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), percent) for pair in sets]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return keep


def _link_members(percent: int, most_bits: int):
    """Links between a block's queries and targets that join different components, tried from the most alike down."""

    def link(table: pa.Table) -> pa.Table:
        queries, targets = (table.filter(pc.equal(table["is_query"], x)) for x in (True, False))
        keys, components, sketches, sets = [], [], [], []
        for side in (queries, targets):
            side = side.combine_chunks()
            keys.append(side["set_key"].to_numpy())
            components.append(side["component"].to_numpy())
            sketches.append(np.array(side["sketch"].to_pylist(), np.int64).reshape(-1, SKETCH_LONGS).view(np.uint64))
            sets.append([np.frombuffer(x.as_buffer(), np.uint64) for x in side["shingles"]])
        roots = {x: x for side in components for x in side.tolist()}

        def root(x: int) -> int:
            while roots[x] != x:
                roots[x] = x = roots[roots[x]]
            return x

        sizes = [np.array([len(x) for x in side]) for side in sets]
        tried = []
        for i in range(len(keys[0])):
            bits = np.bitwise_count(sketches[1] ^ sketches[0][i]).sum(axis=1, dtype=np.int64)
            alike = 100 * np.minimum(sizes[1], sizes[0][i]) >= percent * np.maximum(sizes[1], sizes[0][i])
            near = np.flatnonzero((bits <= most_bits) & alike & (components[1] != components[0][i]))
            tried.append(np.stack((bits[near], np.full(len(near), i), near), axis=1))
        tried = np.concatenate(tried) if tried else np.zeros((0, 3), np.int64)
        found = []
        for _, i, j in tried[np.argsort(tried[:, 0], kind="stable")].tolist():
            a, b = root(int(components[0][i])), root(int(components[1][j]))
            if a != b and overlap_reaches(sets[0][i], sets[1][j], percent):
                roots[a] = b
                found.append((keys[0][i], keys[1][j]))
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    return link


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The near-duplicate group of each row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id``, ``n_shingles`` (size of the document's set),
    ``component_id`` (smallest doc_id that links reach, its own included) and
    ``kept`` (whether that is its own). Words are lower-cased (A to Z).
    ``similarity`` counts in whole percent.

    A null or empty text has an empty set and is linked with nothing. Rows that
    share a doc_id are documents of their own; if they are the smallest of
    their group, all of them are kept. A null doc_id counts only where a group
    has no other. Other columns are ignored. An empty table gives no rows.
    """
    percent, most_bits = round(100 * similarity), most_different_bits(similarity)
    work = WorkTables(docs)
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = work.store(
        texts.mapInArrow(
            _signatures(shingle_words),
            f"doc_id {id_type}, n_shingles long, set_key long, bands array<long>, sketch array<long>",
        ),
        "signatures",
    )
    members = signed.select("set_key", F.explode("bands").alias("band")).distinct()
    buckets = members.groupBy("band").agg(F.count("*").alias("size"), F.min("set_key").alias("a")).where("size > 1")
    members = work.store(members.join(buckets, "band").where("set_key != a"), "members")
    pairs = members.select("a", F.col("set_key").alias("b")).distinct()

    classes = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")
    )
    involved = members.select(F.explode(F.array("a", "set_key")).alias("set_key")).distinct()
    involved = classes.join(involved, "set_key")
    sources = texts.join(involved.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")))
    sets = sources.select("set_key", "text").mapInArrow(_full_sets(shingle_words), "set_key long, shingles binary")
    sets = sets.dropDuplicates(["set_key"])  # rows may repeat
    sets = work.store(sets, "sets")
    involved = work.store(involved.select("set_key", "n", "sketch"), "involved")

    side = lambda x: involved.select(F.col("set_key").alias(x), F.col("n").alias(f"{x}_n"), F.col("sketch").alias(f"{x}_sketch"))
    full = lambda x: sets.select(F.col("set_key").alias(x), F.col("shingles").alias(f"{x}_shingles"))
    differing = sum((F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
    likely = (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n"))
        .where(differing <= most_bits).select("a", "b")
    )
    links = work.store(
        likely.join(full("a"), "a").join(full("b"), "b").mapInArrow(_confirm(percent), "a long, b long"), "confirmed"
    )
    groups = connected_components(links)

    more = _links_across(members, groups, involved, sets, percent, most_bits)
    more = work.store(more, "links-across")
    if more.take(1):
        groups = connected_components(links.union(more))

    labels = signed.select("doc_id", "set_key").where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("smallest"))
    labels = labels.join(groups, labels["set_key"] == groups["node"], "left").select(
        "set_key", "smallest", F.coalesce("component", "set_key").alias("component")
    )
    smallest = labels.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labels = labels.join(smallest, "component").select("set_key", "component_id")
    result = signed.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    result = result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    return work.finish(result, "near-duplicates")


def _links_across(members: DataFrame, groups: DataFrame, involved: DataFrame, sets: DataFrame, percent: int, most_bits: int) -> DataFrame:
    """Links between members of one bucket that the links to its smallest member left in different components.

    All but the bucket's largest component are queries against the whole
    bucket. Queries and targets are dealt into blocks, and each pair of blocks
    is a task's group: its size is bounded whatever the bucket's.
    """
    in_group = members.where("size > 2").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    in_group = in_group.select("band", "set_key", F.coalesce("component", "set_key").alias("component"))
    weights = in_group.groupBy("component").agg(F.count("*").alias("weight"))
    in_group = in_group.join(weights, "component")
    open_buckets = (
        in_group.groupBy("band")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("weight", "component"))["component"].alias("main"),
            F.min("component").alias("least"), F.max("component").alias("most"),
            F.bit_xor(F.xxhash64("set_key")).alias("who"),
        )
        .where("least != most")
    )
    once = open_buckets.groupBy("size", "who").agg(F.min("band").alias("band"), F.first("main").alias("main"))
    rows = in_group.join(once, "band").withColumn("outside", F.col("component") != F.col("main"))
    outside = rows.where("outside").groupBy("band").agg(F.count("*").alias("queries"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_MEMBERS).cast("int")
    rows = rows.join(outside, "band").select(
        "band", "set_key", "component", "outside", blocks("size").alias("t"), blocks("queries").alias("q"),
        F.pmod(F.xxhash64("set_key"), F.lit(1 << 30)).cast("int").alias("deal"),
    )
    targets = rows.select("*", F.lit(False).alias("is_query"), (F.col("deal") % F.col("t")).alias("target"), F.explode(F.sequence(F.lit(0), F.col("q") - 1)).alias("query"))
    queries = rows.where("outside").select("*", F.lit(True).alias("is_query"), F.explode(F.sequence(F.lit(0), F.col("t") - 1)).alias("target"), (F.col("deal") % F.col("q")).alias("query"))
    dealt = targets.unionByName(queries).select("band", "target", "query", "is_query", "set_key", "component")
    return (
        dealt.join(involved.select("set_key", "sketch"), "set_key").join(sets, "set_key")
        .groupBy("band", "target", "query")
        .applyInArrow(_link_members(percent, most_bits), "a long, b long")
    )
