"""Words of whole texts as flat arrays, for use inside Spark tasks.

A word is a run of characters other than the space and the control characters
``\\x09`` to ``\\x0D``. Texts are cut at byte level: UTF-8 never uses those bytes
inside another character. One pass gives the words of many documents with a
64-bit hash each, without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at a time; a longer document is a block of its own.
BLOCK_BYTES = 1 << 20
#: Documents in a block, at most.
BLOCK_DOCUMENTS = 1 << 14

WHITE = np.zeros(256, bool)
WHITE[[32, *range(9, 14)]] = True
#: What bytes count as: A to Z as a to z; and with that, ASCII other than letters and digits as spaces.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PLAIN = np.array([x if x > 127 or chr(x).isalnum() else 32 for x in LOWER], np.uint8)
_BASE = 0x9E3779B97F4A7C1B
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums and products of them are sound hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown when a longer block comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (
                np.concatenate(([np.uint64(1)], np.cumprod(np.full(n, base, np.uint64)))) for base in (_BASE, _BASE_INVERSE)
            )
        return self.up[:n], self.down[:n]


_powers = _Powers()


@dataclass
class Words:
    """The words of documents ``first`` to ``first + len(bounds) - 1`` of a column.

    ``bounds[i]:bounds[i + 1]`` are the words of document ``first + i``;
    ``starts`` and ``ends`` are their places in ``data``, and ``edges`` the documents'.
    """

    first: int
    data: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def documents(self) -> int:
        return len(self.bounds) - 1

    @property
    def owners(self) -> np.ndarray:
        """For each word, its document's place in this block."""
        return np.repeat(np.arange(self.documents), np.diff(self.bounds))


def text_blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in blocks: the first one's place, the bytes, and each text's bounds in them. A null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, first + BLOCK_DOCUMENTS, len(texts))
        yield first, content[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_blocks(texts: pa.Array | pa.ChunkedArray, table: np.ndarray | None = None, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Every document's words, in blocks of whole documents; a null text has none. ``table`` translates the bytes first."""
    for first, data, offsets in text_blocks(texts, block_bytes):
        yield _block(first, data if table is None else table[data], offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch of bytes."""
    up, down = _powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def joined_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, after: str = " ") -> np.ndarray:
    """Some stretches of bytes strung together, each followed by one ASCII character."""
    lengths = ends - starts
    stops = np.cumsum(lengths)
    nth = np.arange(int(lengths.sum()))
    out = np.full(len(nth) + len(lengths), ord(after), np.uint8)
    out[nth + np.repeat(np.arange(len(lengths)), lengths)] = data[nth + np.repeat(starts - stops + lengths, lengths)]
    return out


def _block(first: int, data: np.ndarray, edges: np.ndarray) -> Words:
    white = np.ones(len(data) + 2, bool)
    white[1:-1] = WHITE[data]
    inside = ~white[1:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[edges] = True
    starts = np.flatnonzero(inside & (white[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (white[2:] | edge[1:])) + 1
    return Words(first, data, edges, starts, ends, np.searchsorted(starts, edges), span_hashes(data, starts, ends))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive values, in order; shorter input gives none."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total *= np.uint64(_BASE)
        total += hashes[i : i + n]
    return mix(total)
