"""Benchmark items in documents, found by exact pieces and confirmed by edit distance.

Texts count as lower-case words without punctuation. An item may differ from a
passage by some words. Cut into one piece more than that budget, at least one
piece must occur unchanged: pieces are looked up at every word of the corpus,
and around each hit the smallest edit distance is computed with one machine
word operation for all of an item's words (Myers' bit-parallel method).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import PLAIN, window_hashes, word_blocks

#: Text of items that is looked up in one pass over the documents.
PASS_BYTES = 16 << 20
_TABLE_BITS = 22


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any stretch of ``text``, and the end of the first such stretch."""
    at: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        at[word] |= 1 << i
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, distance = every, 0, len(item)
    best, end = distance, 0
    for i, word in enumerate(text.tolist()):
        equal = at.get(word, 0)
        across = (((equal & more) + more) ^ more) | equal
        up, down = less | (every & ~(across | more)), more & across
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1) & every, (down << 1) & every
        equal |= less
        more, less = down | (every & ~(equal | up)), up & equal
        if distance < best:
            best, end = distance, i + 1
    return best, end


class ItemPieces:
    """Items as word hashes, and where their pieces are, by the pieces' lengths and hashes."""

    def __init__(self, items: pa.Table, edits: float) -> None:
        self.ids, self.words, self.budgets = items["item_id"], [], []
        found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for words in word_blocks(pc.utf8_lower(items["text"]), PLAIN):
            for begin, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
                item = words.hashes[begin:end]
                budget = int(edits * len(item))
                edges = np.linspace(0, len(item), budget + 2).astype(int) if len(item) else []
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    found[int(b - a)].append((int(window_hashes(item[a:b], int(b - a))[0]), len(self.words), int(a)))
                self.words.append(item)
                self.budgets.append(budget)
        self.pieces = {}
        for length, rows in found.items():
            rows.sort()
            self.pieces[length] = tuple(np.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (np.uint64, np.int64, np.int64), strict=True))

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items of which a piece occurs, and where the item would begin."""
        for length, (keys, items, offsets) in self.pieces.items():
            there = np.zeros(1 << _TABLE_BITS, bool)
            there[keys >> np.uint64(64 - _TABLE_BITS)] = True
            windows = window_hashes(hashes, length)
            places = np.flatnonzero(there[windows >> np.uint64(64 - _TABLE_BITS)])
            low, high = (np.searchsorted(keys, windows[places], side) for side in ("left", "right"))
            n = high - low
            rows = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield items[rows], np.repeat(places, n) - offsets[rows]


def _search(pieces):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: ItemPieces = pieces.value
        for batch in batches:
            for words in word_blocks(pc.utf8_lower(batch["text"]), PLAIN):
                hits = [np.stack(x) for x in known.hits(words.hashes)]
                found = np.unique(np.concatenate(hits, axis=1), axis=1) if hits else np.zeros((2, 0), np.int64)
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                last_item, done = -1, 0
                for item, begin in found.T.tolist():
                    size, budget = len(known.words[item]), known.budgets[item]
                    # a piece may lie over two documents' border: the one where most of the item would be, and the next, are tried
                    if item == last_item and begin + size + budget <= done:
                        continue
                    low, high = max(0, begin - budget), min(len(words.hashes), begin + size + 2 * budget)
                    last_item, done = item, high
                    first, last = np.searchsorted(words.bounds, (low, high - 1), "right") - 1
                    for document in range(int(first), int(last) + 1):
                        a, b = max(low, int(words.bounds[document])), min(high, int(words.bounds[document + 1]))
                        if b - a < size - budget:
                            continue
                        distance, end = best_match(known.words[item], words.hashes[a:b])
                        if distance <= budget:
                            key = (document, item)
                            best[key] = min(best.get(key, (distance, a + end, 0)), (distance, a + end, 0))
                rows = sorted(best)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(pa.array([words.first + d for d, _ in rows], pa.int64())),
                        "item_id": known.ids.combine_chunks().take(pa.array([i for _, i in rows], pa.int64())),
                        "edits": pa.array([best[x][0] for x in rows], pa.int32()),
                        "item_words": pa.array([len(known.words[i]) for _, i in rows], pa.int32()),
                        "end_word": pa.array([best[x][1] - int(words.bounds[x[0]]) for x in rows], pa.int64()),
                    }
                )

    return search


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edits: float = 0.15) -> DataFrame:
    """Each item of ``benchmark(item_id, text)`` that a document of ``docs(doc_id, text)`` contains.

    Returns ``doc_id``, ``item_id``, ``edits`` (words inserted, left out or
    replaced, at best), ``item_words``, and ``end_word`` (the document's words
    up to the end of that passage). The budget is ``edits`` times the item's
    words, rounded down. Null texts and items without a letter or digit match
    nothing; repeated documents and items are matched each on their own; other
    columns are ignored. Large benchmarks are looked up in several passes.
    """
    docs, items = docs.select("doc_id", "text"), benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, edits int, item_words int, end_word long"
    found = None
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow()
        pieces = docs.sparkSession.sparkContext.broadcast(ItemPieces(part, edits))
        rows = docs.mapInArrow(_search(pieces), schema)
        found = rows if found is None else found.unionByName(rows)
    return found
