"""Packing documents into training sequences of one length, next to documents on like subjects.

Token ids are terms with BM25 weights, whose rarity is that in the whole corpus.
Planning needs only a light row for each document: its length and its distinct
terms. These rows are sorted by rare terms that enough others have, so documents
that share them meet from anywhere, and cut into shards with an inverted index
each.

A shard lays its documents end to end. The document that opens a window is the
query: its best unused neighbours follow it until the window is full; the last
one is cut at the end, and its rest opens the next window. So windows are full,
and what stands together in one is related. A document's place in its shard
says where it is cut. With that, the token ids are moved once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import WorkTables
from reelstats.llm.tokenizing import Tokenizer

#: Documents of a shard, on average and at most.
SHARD_DOCUMENTS, MOST_DOCUMENTS = 1 << 12, 1 << 14
#: Terms that a query looks up, its rarest ones. With these, nine of the ten best neighbours are those of all terms.
QUERY_TERMS = 128
#: Terms that documents are sorted by, and for how many windows a term must have documents to be one.
SORT_TERMS, TERM_WINDOWS = 8, 4
#: Neighbours that are ranked at a time.
RANKED = 64
K1, B = 1.2, 0.75


@dataclass
class Corpus:
    """What BM25 weights need to know of all documents."""

    documents: int
    mean_length: float
    having: np.ndarray  # for each term, how many documents have it

    def weigh(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A document's terms, the rarest first, and their BM25 weights."""
        terms, counts = np.unique(ids, return_counts=True)
        order = np.argsort(self.having[terms], kind="stable")
        terms, counts = terms[order], counts[order]
        having = self.having[terms]
        rarity = np.log1p((self.documents - having + 0.5) / (having + 0.5))
        return terms, rarity * counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(ids) / self.mean_length))

    def sort_key(self, terms: np.ndarray, length: int) -> bytes:
        """The rarest terms that enough documents have to fill windows, as bytes that sort like them.

        Rarity is the same for all documents, so those that share such terms have them in the same order.
        """
        return terms[self.having[terms] * self.mean_length >= TERM_WINDOWS * length][:SORT_TERMS].astype(">u4").tobytes()


class ShardIndex:
    """An inverted index of a shard: the documents that have each term, with their weights."""

    def __init__(self, terms: list[np.ndarray], weights: list[np.ndarray]) -> None:
        self.terms = terms
        flat = np.concatenate(terms)
        order = np.argsort(flat, kind="stable")
        self.edges = np.searchsorted(flat[order], np.arange(int(flat.max(initial=0)) + 2))
        self.documents = np.repeat(np.arange(len(terms)), [len(x) for x in terms])[order]
        self.weights = np.concatenate(weights).astype(np.float32)[order]

    def neighbours(self, document: int, unused: np.ndarray, most: int = RANKED, terms: int = QUERY_TERMS) -> list[int]:
        """Unused documents that share terms with this one, best first."""
        asked = self.terms[document][:terms]
        spans = [slice(a, b) for a, b in zip(self.edges[asked].tolist(), self.edges[asked.astype(np.int64) + 1].tolist(), strict=True)]
        if not spans:
            return []
        found = np.concatenate([self.documents[x] for x in spans])
        scores = np.bincount(found, np.concatenate([self.weights[x] for x in spans]), len(unused)) * unused
        best = np.argpartition(-scores, most)[:most] if len(scores) > most else np.arange(len(scores))
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))].tolist()


def lay_out(index: ShardIndex, sizes: list[int], length: int) -> Iterator[tuple[int, int]]:
    """Every document of a shard with its place, the tokens before it."""
    unused, place, upcoming, seed = np.ones(len(sizes), bool), 0, 0, None
    ranked: Iterator[int] = iter(())
    for _ in sizes:
        document = next((x for x in ranked if unused[x]), None)
        if document is None and seed is not None:
            ranked = iter(index.neighbours(seed, unused))
            document = next(ranked, None)
        if document is None:
            while not unused[upcoming]:
                upcoming += 1
            document, seed = upcoming, None
        unused[document] = False
        yield document, place
        opens = place % length == 0 or place // length != (place + sizes[document]) // length
        place += sizes[document]
        if opens:
            seed, ranked = (document if place % length else None), iter(())


def pieces(place: int, size: int, total: int, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Where a document is cut: start, length, number of the sequence and offset there.

    What is left over at the end of ``total`` tokens makes sequences whose
    lengths are powers of two, so that none needs padding.
    """
    start, whole = 0, total // length
    while start < size:
        at = place + start
        if at < whole * length:
            sequence, room, offset = at // length, length, at % length
        else:
            offset, left, sequence = at - whole * length, total % length, whole
            room = 1 << (left.bit_length() - 1)
            while offset >= room:
                offset, left, sequence = offset - room, left - room, sequence + 1
                room = 1 << (left.bit_length() - 1)
        n = min(room - offset, size - start)
        yield start, n, sequence, offset
        start += n


def _describe(tokens: DataFrame, narrow: str) -> Corpus:
    """Count all documents, their tokens and the documents that have each term: one row a term and task is exchanged."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, documents, length = np.zeros(1 << 16, np.int64), 0, 0
        for batch in batches:
            for ids in batch["ids"]:
                ids = np.frombuffer(ids.as_buffer(), narrow)
                if ids.max() >= len(having):
                    having = np.append(having, np.zeros(int(ids.max()) + 1 - len(having), np.int64))
                there = np.zeros(len(having), bool)
                there[ids] = True
                having += there
                documents, length = documents + 1, length + len(ids)
        terms = np.flatnonzero(having)
        yield pa.record_batch({"term": pa.array(np.append(terms, [-1, -2])), "n": pa.array(np.append(having[terms], [documents, length]))})

    found = tokens.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {x.term: x.n for x in found}
    documents, length = counts.pop(-1, 0), counts.pop(-2, 0)
    having = np.zeros(max(counts, default=0) + 1, np.int64)
    having[list(counts)] = list(counts.values())
    return Corpus(documents, max(1.0, length / max(1, documents)), having)


def _plan(tokens: DataFrame, corpus: Corpus, narrow: str, length: int) -> DataFrame:
    """For each row of ``tokens(row, ids)`` its ``shard``, its ``place`` there and the shard's ``total`` of tokens."""
    shared = tokens.sparkSession.sparkContext.broadcast(corpus)  # 8 bytes for each id of the vocabulary

    def lighten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for ids in batch["ids"]:
                ids = np.frombuffer(ids.as_buffer(), narrow)
                terms, weights = shared.value.weigh(ids)
                found.append((len(ids), terms.tobytes(), weights.astype(np.float16).tobytes(), shared.value.sort_key(terms, length)))
            columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.int64(), pa.binary(), pa.binary(), pa.binary()))]
            yield pa.record_batch([batch["row"], *columns], ["row", "size", "terms", "weights", "key"])

    def shard_plan(rows: list, number: int) -> pa.RecordBatch:
        index = ShardIndex([np.frombuffer(x[2], narrow) for x in rows], [np.frombuffer(x[3], np.float16) for x in rows])
        sizes = [x[1] for x in rows]
        laid = list(lay_out(index, sizes, length))
        constant = lambda x: pa.array(np.full(len(rows), x, np.int64))
        return pa.record_batch(
            [pa.array([rows[i][0] for i, _ in laid], pa.int64()), constant(number), pa.array([x for _, x in laid], pa.int64()), constant(sum(sizes))],
            ["row", "shard", "place", "total"],
        )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, number = [], TaskContext.get().partitionId() << 8
        for batch in batches:
            for row in zip(*(batch[x].to_pylist() for x in ("row", "size", "terms", "weights")), strict=True):
                rows.append(row)
                if len(rows) == MOST_DOCUMENTS:
                    yield shard_plan(rows, number)
                    rows, number = [], number + 1
        if rows:
            yield shard_plan(rows, number)

    light = tokens.select("row", "ids").mapInArrow(lighten, "row long, size long, terms binary, weights binary, key binary")
    work = WorkTables(tokens)
    light = work.store(light, "light-rows")  # sorting by ranges reads them twice
    shards = -(-corpus.documents // SHARD_DOCUMENTS)
    sorted_rows = light.repartitionByRange(max(1, shards), "key", "row").sortWithinPartitions("key", "row")
    return work.finish(sorted_rows.mapInArrow(plan, "row long, shard long, place long, total long"), "packing-plan")


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """All of ``docs(doc_id, text)`` as pieces of sequences of ``length`` tokens.

    Returns for each piece ``doc_id``, ``start`` (the document's tokens before
    it), ``ids`` (little-endian unsigned 32-bit numbers), ``length``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there).
    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``, on every machine. Each
    document ends with ``end_id``; a null or empty text is that id alone. Every
    sequence is full, but for the last few of a shard, which are as long as some
    power of two. Whole texts are packed, however long. Repeated rows are packed
    each on their own, other columns are ignored, and an empty table gives no
    rows.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    narrow = "<u2" if end_id < 1 << 16 else "<u4"  # between steps: the vocabulary's own ids, some 50,000, fit 16 bits
    work = WorkTables(docs)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(tokenizer_dir)
        for batch in batches:
            ids = [np.append(x, np.uint32(end_id)).astype(narrow).tobytes() for x in tokenizer.texts(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners = [], []
            for i, (ids, shard, place, total) in enumerate(zip(batch["ids"], *(batch[x].to_pylist() for x in ("shard", "place", "total")), strict=True)):
                ids = np.frombuffer(ids.as_buffer(), narrow).astype("<u4")
                for start, n, sequence, offset in pieces(place, len(ids), total, length):
                    found.append((start, ids[start : start + n].tobytes(), n, len(ids), (shard << 32) + sequence, offset))
                    owners.append(i)
            names = ["start", "ids", "length", "doc_tokens", "sequence_id", "offset"]
            columns = [pa.array([x[i] for x in found], pa.binary() if name == "ids" else pa.int64()) for i, name in enumerate(names)]
            yield pa.record_batch([batch["doc_id"].take(pa.array(owners, pa.int64())), *columns], ["doc_id", *names])

    tokens = docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {id_type}, ids binary")
    tokens = work.store(tokens.withColumn("row", F.monotonically_increasing_id()), "token-ids")
    plan = _plan(tokens, _describe(tokens, narrow), narrow, length)
    schema = f"doc_id {id_type}, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long"
    return tokens.join(plan, "row").select("doc_id", "ids", "shard", "place", "total").mapInArrow(cut, schema)
