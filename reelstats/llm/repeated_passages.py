"""Removing passages that occur earlier in the corpus, by recompression of the word sequences.

Every document's words are parsed in rounds. A round gives runs of one symbol,
and then pairs of neighbouring symbols, names of their own. The names are
hashes of what they stand for, so they are the same in every document and every
task without any exchange, and equal passages are parsed into equal symbols but
for a few at their ends.

For each symbol the rounds keep the words that decided it. Any window of
``window`` words then has symbols that its own words decide alone; the first of
the highest round stands for the window. Equal windows have equal such symbols:
only windows under one symbol need comparing, which a short hash of each does.
The symbols share out the work, a fraction of one for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelstats.llm.words import Words, joined_spans, mix, window_hashes, word_blocks

ROUNDS = 5
#: Text that is parsed at once, and text whose windows are compared in one group, in bytes.
PARSED_BYTES, GROUP_BYTES = 4 << 20, 16 << 20

_NAME = np.uint64(0x9E3779B97F4A7C15)


class Symbols:
    """The symbols of a block after some rounds: names, and the words ``since`` to ``until`` that decide each."""

    def __init__(self, words: Words) -> None:
        n = len(words.hashes)
        self.names, self.since, self.until = words.hashes, np.arange(n), np.arange(1, n + 1)
        self.opens = np.zeros(n + 1, bool)
        self.opens[words.bounds] = True
        self.opens[n] = True

    def _take(self, names: np.ndarray, first: np.ndarray, last: np.ndarray, look_back: np.ndarray, look_on: np.ndarray) -> None:
        """Join symbols first to last into new ones, which some neighbours help to decide; beyond a document's ends, nothing can."""
        since, until = self.since[first], self.until[last]
        before = np.where(self.opens[first], since - 1, np.minimum(since, self.since[first - 1]))
        after = np.where(self.opens[last + 1], until + 1, np.maximum(until, self.until[np.minimum(last + 1, len(self.until) - 1)]))
        self.names = names
        self.since, self.until = np.where(look_back, before, since), np.where(look_on, after, until)
        self.opens = np.append(self.opens[first], True)

    def name_runs(self) -> None:
        fresh = np.append(True, self.names[1:] != self.names[:-1]) | self.opens[:-1]
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(fresh)) - 1
        length = (last - first + 1).astype(np.uint64)
        names = np.where(length > 1, mix(self.names[first] * _NAME + length), self.names[first])
        always = np.ones(len(first), bool)
        self._take(names, first, last, always, always)

    def name_pairs(self, turn: int) -> None:
        """A hash deals the symbols to two sides; each left one joins a right one that follows it."""
        left = (mix(self.names + np.uint64(turn)) >> np.uint64(63)).astype(bool)
        joins = np.append(left[:-1] & ~left[1:] & ~self.opens[1:-1], False)
        first = np.flatnonzero(~np.append(False, joins[:-1]))
        paired = joins[first]
        last = first + paired
        names = np.where(paired, mix(self.names[first] * _NAME + self.names[last]), self.names[first])
        self._take(names, first, last, ~paired & ~left[first], ~paired & left[first])


def window_symbols(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each window of the block starts, and the name of the symbol that stands for it."""
    starts = np.flatnonzero(np.arange(window, len(words.hashes) + window) <= words.bounds[1:][words.owners])
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    symbols = Symbols(words)
    levels = [(symbols.names, symbols.since, symbols.until)]
    for turn in range(ROUNDS):
        if not turn:
            symbols.name_runs()
        symbols.name_pairs(turn)
        levels.append((symbols.names, symbols.since, symbols.until))
    found, open_ = np.zeros(len(starts), np.uint64), np.arange(len(starts))
    for level, (names, since, until) in reversed(list(enumerate(levels))):
        at = np.minimum(np.searchsorted(since, starts[open_]), len(since) - 1)
        inside = (since[at] >= starts[open_]) & (until[at] <= starts[open_] + window)
        found[open_[inside]] = mix(names[at[inside]] + np.uint64(level))
        open_ = open_[~inside]
    return starts, found


def _first_of_each(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each entry, the smallest place among those with its key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    first = np.empty(len(keys), places.dtype)
    first[order] = np.repeat(np.minimum.reduceat(places[order], heads), np.diff(np.append(heads, len(keys))))
    return first


def _pack(*arrays: np.ndarray) -> bytes:
    return b"".join(np.ascontiguousarray(x).tobytes() for x in arrays)


class _Unpacked:
    def __init__(self, data: bytes) -> None:
        self.data, self.at = data, 0

    def take(self, kind: type, n: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, n, self.at)
        self.at += found.nbytes
        return found


GROUPS = "bucket long, ids binary, windows binary"
REPEATS = "doc_id long, text_key long, starts binary"


def _homes(ids: np.ndarray, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket in which a document's repeats meet; copies under other ids have others."""
    return mix(keys.view(np.uint64) ^ mix(ids.view(np.uint64))) % np.uint64(buckets)


def _ranks(ids: np.ndarray, keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each document, its rank by id and then text; rows alike in both share one."""
    order = np.lexsort((keys, ids))
    step = np.append(False, (ids[order][1:] != ids[order][:-1]) | (keys[order][1:] != keys[order][:-1]))
    ranks = np.empty(len(ids), np.int64)
    ranks[order] = np.cumsum(step)
    return ranks[owners]


def _deal_windows(window: int, buckets: int):
    """Each task's windows by bucket of their symbol, packed.

    A window that occurs twice in one block goes out once, with its earliest
    place: the others are known to be repeats, and go to the bucket of their
    document as such. So no passage, however common, fills a bucket.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids, all_keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
            for words in word_blocks(batch["text"], block_bytes=PARSED_BYTES):
                starts, symbols = window_symbols(words, window)
                if not len(starts):
                    continue
                ids, keys = (x[words.first : words.first + words.documents] for x in (all_ids, all_keys))
                owners = words.owners[starts]
                checks = window_hashes(words.hashes, window)[starts]
                places = (_ranks(ids, keys, owners) << 40) | (starts - words.bounds[owners])
                earliest = _first_of_each(mix(symbols) ^ checks, places)
                known = places != earliest
                to = np.where(known, _homes(ids, keys, buckets)[owners], symbols % np.uint64(buckets))
                order = np.argsort(to.astype(np.uint32), kind="stable")
                edges = np.flatnonzero(np.append(True, np.diff(to[order]) != 0))
                for begin, end in zip(edges, np.append(edges[1:], len(order)), strict=True):
                    yield _packed(int(to[order[begin]]), ids, keys, owners, starts - words.bounds[owners], known, symbols, checks, order[begin:end])

    return deal


def _packed(bucket, ids, keys, owners, offsets, known, symbols, checks, rows) -> pa.RecordBatch:
    """One row: documents, runs of windows with one symbol, and for each window 5 bytes of its hash."""
    there, place = np.unique(owners[rows], return_inverse=True)
    breaks = np.append(True, (np.diff(rows) != 1) | (np.diff(symbols[rows]) != 0) | (np.diff(place) != 0) | (np.diff(known[rows]) != 0))
    heads = np.flatnonzero(breaks)
    runs = rows[heads]
    fresh = rows[~known[rows]]
    windows = _pack(
        np.array([len(runs), len(fresh)], np.int64), np.diff(np.append(heads, len(rows))).astype(np.uint32),
        place[heads].astype(np.uint32), offsets[runs].astype(np.int64).astype(np.uint32), known[runs],
        (symbols[runs] >> np.uint64(32)).astype(np.uint32), checks[fresh].astype(np.uint32), (checks[fresh] >> np.uint64(32)).astype(np.uint8),
    )
    return pa.record_batch({"bucket": [bucket], "ids": [_pack(ids[there], keys[there])], "windows": [windows]})


def _find_repeats(groups: pa.Table, buckets: int) -> pa.Table:
    """The windows of a bucket that occur earlier, by document, packed for the documents' own buckets."""
    ids, keys, owners, offsets, known, names = [], [], [], [], [], []
    documents = 0
    for id_data, data in zip(groups["ids"], groups["windows"], strict=True):
        both = np.frombuffer(id_data.as_buffer(), np.int64).reshape(2, -1)
        packed = _Unpacked(data.as_buffer())
        n_runs, n_fresh = packed.take(np.int64, 2).tolist()
        lengths, place, first = (packed.take(np.uint32, n_runs).astype(np.int64) for _ in range(3))
        seen, symbol = packed.take(np.bool_, n_runs), packed.take(np.uint32, n_runs)
        low, high = packed.take(np.uint32, n_fresh), packed.take(np.uint8, n_fresh)
        run = np.repeat(np.arange(n_runs), lengths)
        ids.append(both[0]), keys.append(both[1])
        owners.append(place[run] + documents)
        offsets.append(first[run] + np.arange(len(run)) - np.repeat(np.cumsum(lengths) - lengths, lengths))
        known.append(seen[run])
        name = np.zeros(len(run), np.uint64)
        fresh = ~known[-1]
        name[fresh] = mix((high.astype(np.uint64) << np.uint64(32)) | low) ^ mix(symbol[run[fresh]].astype(np.uint64) + _NAME)
        names.append(name)
        documents += both.shape[1]
    ids, keys, owners, offsets, known, names = map(np.concatenate, (ids, keys, owners, offsets, known, names))
    repeated = known.copy()
    fresh = np.flatnonzero(~known)
    if len(fresh):
        places = (_ranks(ids, keys, owners[fresh]) << 40) | offsets[fresh]
        repeated[fresh] = places != _first_of_each(names[fresh], places)
    rows = np.flatnonzero(repeated)
    home = _homes(ids, keys, buckets)[owners[rows]]
    order = np.lexsort((offsets[rows], owners[rows], home))
    rows, home = rows[order], home[order]
    packed = []
    for part in np.split(rows, np.flatnonzero(np.diff(home)) + 1) if len(rows) else ():
        there, counts = np.unique(owners[part], return_counts=True)
        packed.append((_pack(ids[there], keys[there], counts), _pack(offsets[part].astype(np.uint32))))
    heads = home[np.append(True, np.diff(home) != 0)[: len(home)]].astype(np.int64)
    ids, windows = (pa.array([x[i] for x in packed], pa.binary()) for i in (0, 1))
    return pa.table({"bucket": pa.array(heads), "ids": ids, "windows": windows})


def _gather_repeats(groups: pa.Table) -> pa.Table:
    """Each document's repeats from all buckets."""
    ids, keys, counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int64).reshape(3, -1) for x in groups["ids"]], axis=1)
    starts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in groups["windows"]])
    ranks = _ranks(ids, keys, np.arange(len(ids)))
    first = np.unique(ranks, return_index=True)[1]
    ranks = np.repeat(ranks, counts)
    parts = np.split(starts[np.argsort(ranks, kind="stable")], np.cumsum(np.bincount(ranks))[:-1])
    return pa.table({"doc_id": pa.array(ids[first]), "text_key": pa.array(keys[first]), "starts": pa.array([x.tobytes() for x in parts], pa.binary())})


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch["text"]):
                repeats = batch["_repeats_starts"][words.first : words.first + words.documents]
                covered = np.zeros(len(words.hashes) + 1, np.int32)
                for i, starts in enumerate(repeats):
                    if starts.is_valid:
                        begins = np.frombuffer(starts.as_buffer(), np.uint32) + words.bounds[i]
                        np.add.at(covered, begins, 1)
                        np.add.at(covered, begins + window, -1)
                gone = np.cumsum(covered[:-1]) > 0
                removed = np.append(0, np.cumsum(gone))[words.bounds]
                texts = _joined(words, ~gone)
                part = batch.slice(words.first, words.documents).drop_columns(["_repeats_starts"])
                part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
                yield part.append_column("n_words", pa.array(np.diff(words.bounds))).append_column("n_removed", pa.array(np.diff(removed)))

    return cut


def _joined(words: Words, kept: np.ndarray) -> list[bytes]:
    """Each document's kept words, joined by one space."""
    starts, ends = words.starts[kept], words.ends[kept]
    data = joined_spans(words.data, starts, ends).tobytes()
    stops = np.append(0, np.cumsum(ends - starts + 1))[np.append(0, np.cumsum(kept))[words.bounds]].tolist()
    return [data[a : max(a, b - 1)] for a, b in zip(stops[:-1], stops[1:], strict=True)]


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs(doc_id, text, ...)`` without passages that occur earlier.

    A word goes if a window of ``window`` consecutive words covers it whose
    words also begin earlier: in a document of smaller doc_id, or before it in
    the same one. Windows are judged on the texts as given. ``text`` becomes the
    kept words joined by one space; ``n_words`` (before) and ``n_removed`` are
    added, and replace columns of those names. Other columns stay.

    A null text has no words and becomes empty. Rows that share a doc_id are
    told apart by their texts; rows alike in both are treated alike, and none of
    them counts as the earlier. A null doc_id comes first. Two windows pass for
    equal if 72 bits of hashes agree within a group. An empty table gives no rows.
    """
    docs = docs.drop("n_words", "n_removed")
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id")
    keyed = docs.select(own, F.xxhash64("text").alias("text_key"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES + 1)
    windows = keyed.mapInArrow(_deal_windows(window, buckets), GROUPS)
    repeats = windows.groupBy("bucket").applyInArrow(lambda table: _find_repeats(table, buckets), GROUPS)
    repeats = repeats.groupBy("bucket").applyInArrow(_gather_repeats, REPEATS)
    repeats = repeats.withColumnsRenamed({"doc_id": "_repeats_id", "text_key": "_repeats_key", "starts": "_repeats_starts"})
    joined = docs.join(repeats, (own == F.col("_repeats_id")) & (F.xxhash64("text") == F.col("_repeats_key")), "left").drop("_repeats_id", "_repeats_key")
    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return joined.mapInArrow(_cut(window), schema)
