"""Token ids of whole texts by a byte-level BPE vocabulary, each distinct word encoded once.

The vocabulary's splitting rule never joins text across the start of the white
space before a word. So a text falls into chunks, white space and the word after
it, whose ids can be found one by one and strung together.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from reelstats.llm.words import WHITE, Words, joined_spans, span_hashes, word_blocks

#: How this vocabulary splits a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: White space beyond ASCII, and control characters that count as such: with them, a text isn't cut.
OTHER_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
BLOCK_BYTES = 4 << 20
#: Distinct chunks that a task remembers between blocks.
REMEMBERED = 1_000_000


@functools.cache
def encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: 50256})


class Tokenizer:
    def __init__(self, folder: str) -> None:
        self._encode = functools.partial(encoding(folder).encode_to_numpy, allowed_special="all")
        self._forget()

    def _forget(self) -> None:
        self.keys, self.bounds, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text in order, its ids as 32-bit numbers; a null counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, OTHER_SPACE).to_numpy(zero_copy_only=False)
        for words in word_blocks(texts, block_bytes=BLOCK_BYTES):
            ids, bounds = self._block(words)
            for i in range(words.documents):
                if whole[words.first + i]:
                    yield self._encode(texts[words.first + i].as_py())
                else:
                    yield ids[bounds[i] : bounds[i + 1]]

    def _block(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's texts, and each text's bounds in them."""
        if len(self.keys) > REMEMBERED:
            self._forget()
        # a chunk for each word, from the end of the one before, and one for what follows a text's last word
        documents = np.arange(words.documents)
        ends = np.empty(len(words.ends) + words.documents, np.int64)
        ends[np.arange(len(words.ends)) + words.owners] = words.ends
        ends[words.bounds[1:] + documents] = words.edges[1:]
        begins = np.append(0, ends[:-1])
        distinct, first, which = np.unique(span_hashes(words.data, begins, ends), return_index=True, return_inverse=True)
        fresh = ~np.isin(distinct, self.keys, assume_unique=True)
        self._learn(distinct[fresh], words.data, begins[first[fresh]], ends[first[fresh]])
        at = np.searchsorted(self.keys, distinct)[which]
        ids, stops = _take(self.ids, self.bounds, at)
        return ids, np.append(0, stops[words.bounds[1:] + documents])

    def _learn(self, keys: np.ndarray, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> None:
        """Encode words after one space or none in one go, a line each, and any other chunks by themselves."""
        if not len(keys):
            return
        padded = np.append(data, [10, 10]).astype(np.uint8)
        spaced = begins + (padded[begins] == 32)
        plain = ~WHITE[padded[spaced]] & (spaced < ends)
        text = joined_spans(data, begins[plain], ends[plain], "\n").tobytes().decode()
        if END_OF_TEXT in text:
            plain[:], text = False, ""
        lines = self._encode(text)
        breaks = np.flatnonzero(lines == self._encode("\n")[0])
        spans = zip(begins[~plain].tolist(), ends[~plain].tolist(), strict=True)
        others = [self._encode(data[a:b].tobytes().decode()) for a, b in spans]
        lengths = np.concatenate((np.diff(breaks, prepend=-1) - 1, np.fromiter(map(len, others), np.int64, len(others))))
        ids = np.concatenate((self.ids, np.delete(lines, breaks), *others))
        bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(lengths))
        keys = np.concatenate((self.keys, keys[plain], keys[~plain]))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids, stops = _take(ids, bounds, order)
        self.bounds = np.append(0, stops)


def _take(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of some rows strung together, and where each row then ends."""
    lengths = np.diff(bounds)[rows]
    stops = np.cumsum(lengths)
    return values[np.arange(lengths.sum()) + np.repeat(bounds[rows] - stops + lengths, lengths)], stops
