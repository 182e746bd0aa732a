"""Near-duplicate documents by SimHash fingerprints, found through signatures with one bit left out.

A fingerprint has 64 bits. Where two differ in at most two, one of their halves
differs in at most one. So each half is indexed once for each of its bits, with
that bit blanked out: halves that are equal but for one bit share an entry, and
equality joins find all pairs to verify.

Entries that very many fingerprints share would give a pair for every two of
them. Their members are indexed again by the whole fingerprint with two bits
blanked out. No more than four different fingerprints fit such an entry, and
all of them are links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.tables import WorkTables
from reelstats.llm.words import LOWER, joined_spans, word_blocks

BITS, HALF = 64, 32
#: Members of an index entry that are held against each other; entries with more are indexed by two blanked bits.
MOST_MEMBERS = 512
#: Shingles whose bits are counted at a time.
SHINGLES = 1 << 16

_SEED = 42


def fingerprints(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """The fingerprints of documents in blocks, each with the first one's place."""
    for words in word_blocks(texts, LOWER):
        joined = joined_spans(words.data, words.starts, words.ends).tobytes()
        ends = np.cumsum(words.ends - words.starts + 1)
        starts = np.append(0, ends)[:-1]
        counts = np.diff(words.bounds)
        shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        edges = np.append(0, np.cumsum(shingles))
        first = np.arange(edges[-1]) + np.repeat(words.bounds[:-1] - edges[:-1], shingles)
        last = np.minimum(first + size, np.repeat(words.bounds[1:], shingles)) - 1
        spans = zip(starts[first].tolist(), (ends[last] - 1).tolist(), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans), np.uint64, edges[-1])
        yield words.first, _majorities(hashes, edges)


def _majorities(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each stretch of hashes, the bits that are set in over half of them."""
    ones = np.zeros((len(edges) - 1, BITS), np.int64)
    owners = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    for start in range(0, len(hashes), SHINGLES):
        part, whose = hashes[start : start + SHINGLES], owners[start : start + SHINGLES]
        cuts = np.flatnonzero(np.append(True, whose[1:] != whose[:-1]))
        bits = np.unpackbits(part.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones[whose[cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int32)
    over = (2 * ones > np.diff(edges)[:, None]).astype(np.uint8)
    return np.packbits(over, axis=1, bitorder="little").view("<u8").ravel()


def _half_signatures(prints: DataFrame) -> DataFrame:
    """Each fingerprint's halves, once for each bit with that bit blanked out; the kind, half and bit, stands before them."""
    half = f"shiftrightunsigned(print, {HALF} * (kind div {HALF})) & {(1 << HALF) - 1}"
    each = prints.select("print", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("kind"))
    blanked = F.expr(f"({half} & ~shiftleft(1L, kind % {HALF})) | shiftleft(cast(kind as long), {HALF})")
    return each.select("print", blanked.alias("signature"))


def _pair_signatures(prints: DataFrame) -> DataFrame:
    """Each fingerprint, once for each two bits with those blanked out."""
    each = prints.select("print", F.explode(F.sequence(F.lit(1), F.lit(BITS - 1))).alias("i"))
    each = each.select("print", "i", F.explode(F.sequence(F.lit(0), F.col("i") - 1)).alias("j"))
    return each.select("print", "i", "j", F.expr("print & ~(shiftleft(1L, i) | shiftleft(1L, j))").alias("rest"))


def _first_kind(differing: Column) -> Column:
    """The first kind of signature that two fingerprints share, by the bits in which they differ."""
    low, high = differing.bitwiseAND(F.lit((1 << HALF) - 1)), F.shiftrightunsigned(differing, HALF)
    place = lambda half: F.when(half == 0, 0).otherwise(F.bit_count(half - 1))
    return F.when(F.bit_count(low) <= 1, place(low)).otherwise(HALF + place(high))


def _shared_signatures(prints: DataFrame) -> DataFrame:
    """The signatures that several fingerprints have, with their number of ``members``.

    Each fingerprint has 64 signatures, so neither side of the join may be held whole, however small the files of ``prints`` are.
    """
    index = _half_signatures(prints)
    shared = index.groupBy("signature").agg(F.count("*").alias("members")).where("members > 1")
    return index.join(shared.hint("merge"), "signature")


def _links(prints: DataFrame, work: WorkTables) -> DataFrame:
    """Links between the different fingerprints of ``prints(print)`` that hold together all that differ by two bits or fewer."""
    index = work.store(_shared_signatures(prints), "shared-signatures")

    few = index.where(F.col("members") <= MOST_MEMBERS)
    a, b = (few.select("signature", F.col("print").alias(x)) for x in "ab")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    once = F.shiftrightunsigned("signature", HALF) == _first_kind(differing)
    pairs = a.join(b.hint("merge"), "signature").where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= 2) & once).select("a", "b")

    many = index.where(F.col("members") > MOST_MEMBERS).select("print").distinct()
    entries = _pair_signatures(many).groupBy("i", "j", "rest")
    stars = entries.agg(F.min("print").alias("a"), F.collect_set("print").alias("all")).where("size(all) > 1")
    return pairs.union(stars.select("a", F.explode("all").alias("b")).where("a != b"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """The near-duplicate group of each row of ``docs(doc_id, text, ...)`` by SimHash.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest doc_id that links reach, its own included.
    Fingerprints are linked if they differ in two bits or fewer. A bit is set
    if it is in over half of the hashes (XXH64, seed 42) of the text's runs of
    ``shingle_words`` words, repeats included; words are lower-cased (A to Z).

    Fewer words are one run; a text that is null or has no word has the
    fingerprint zero and is linked like any other. Texts are taken whole.
    Repeated rows each give a row, and a null doc_id counts only where a group
    has no other. Other columns are ignored. An empty table gives no rows.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found in fingerprints(batch["text"], shingle_words):
                yield pa.record_batch({"doc_id": batch["doc_id"][first : first + len(found)], "print": pa.array(found.view(np.int64))})

    work = WorkTables(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = work.store(docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {id_type}, print long"), "fingerprints")
    classes = work.store(signed.groupBy("print").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("size")), "classes")
    links = work.store(_links(classes.select("print"), work), "links")

    # Nodes sort by doc_id, nulls last, so that a component's smallest node has its smallest doc_id.
    node = lambda x: F.struct(F.col("smallest").isNull().alias("missing"), F.col("smallest").alias("doc_id"), F.col("print").alias("print")).alias(x)
    # Their table is small in files only, so it is merged with the links, not sent to every executor.
    nodes = lambda x: classes.select(F.col("print").alias(x), node(f"{x}_node")).hint("merge")
    linked = links.join(nodes("a"), "a").join(nodes("b"), "b").select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    groups = connected_components(linked).select(F.col("node.print").alias("print"), F.col("component.doc_id").alias("reached"))
    labels = classes.join(groups.hint("merge"), "print", "left").where("size > 1 or reached is not null")
    labels = labels.select("print", F.coalesce("reached", "smallest").alias("component_id"))
    result = signed.join(labels, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return work.finish(result, "simhash-groups")
