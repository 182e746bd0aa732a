"""Counting the words of whole texts by group, combined in every block of text before anything is exchanged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import Words, mix, word_blocks

#: Bytes of text whose words are combined at a time; a longer document is a block of its own.
BLOCK_BYTES = 1 << 21


def span_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Some stretches of bytes as strings."""
    lengths = ends - starts
    edges = np.append(0, np.cumsum(lengths))
    places = np.arange(edges[-1]) + np.repeat(starts - edges[:-1], lengths)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(data[places])])


def row_codes(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """A 64-bit hash of each row's keys, which are strings."""
    rows = pa.table({x: batch[x] for x in keys}).group_by(keys).aggregate([]).to_pylist()
    codes = {tuple(x.values()): xxhash.xxh64_intdigest("\0".join(x.values())) for x in rows}
    return np.fromiter((codes[x] for x in zip(*(batch[x].to_pylist() for x in keys), strict=True)), np.uint64, len(batch))


def word_codes(words: Words, rows: np.ndarray) -> np.ndarray:
    """A 63-bit hash of each word together with its document's row code."""
    return mix(words.hashes ^ mix(rows[words.first + words.owners] + np.uint64(1))) >> np.uint64(1)


def count_terms(docs: DataFrame, keys: list[str], table: np.ndarray) -> DataFrame:
    """How often each group of ``docs(text, *keys)`` has each word.

    Returns the keys, ``term``, ``code`` (see ``word_codes``), ``n`` and
    ``documents`` (those that have the term). The term ``''`` counts all words
    and documents of the group, also where there are none. Keys are strings
    without nulls; ``table`` translates the bytes of texts first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = row_codes(batch, keys)
            for words in word_blocks(batch["text"], table, BLOCK_BYTES):
                codes, owners = word_codes(words, rows), words.owners
                order = np.argsort(codes, kind="stable")
                codes, owners = codes[order], owners[order]
                new = np.append(True, codes[1:] != codes[:-1])[: len(codes)]
                first = np.flatnonzero(new)
                having = np.add.reduceat(new | np.append(True, owners[1:] != owners[:-1]), first, dtype=np.int64) if len(first) else first
                some = order[first]
                yield pa.record_batch(
                    {
                        **{x: batch[x].take(pa.array(words.first + owners[first])) for x in keys},
                        "term": span_strings(words.data, words.starts[some], words.ends[some]).cast(pa.string()),
                        "code": pa.array(codes[first].view(np.int64)),
                        "n": pa.array(np.diff(np.append(first, len(codes)))),
                        "documents": pa.array(having),
                    }
                )
                of_block = rows[words.first : words.first + words.documents]
                _, first, group = np.unique(of_block, return_index=True, return_inverse=True)
                yield pa.record_batch(
                    {
                        **{x: batch[x].take(pa.array(words.first + first)) for x in keys},
                        "term": pa.array([""] * len(first)),
                        "code": pa.array(np.zeros(len(first), np.int64)),
                        "n": pa.array(np.bincount(group, np.diff(words.bounds)).astype(np.int64)),
                        "documents": pa.array(np.bincount(group)),
                    }
                )

    schema = ", ".join(f"{x} string" for x in [*keys, "term"]) + ", code long, n long, documents long"
    counted = docs.select("text", *keys).mapInArrow(count, schema)
    return counted.groupBy(*keys, "term", "code").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
