"""How far each user's ratings can be trusted, by agreement with movie scores in which reliable users count more.

Ratings are dealt once into blocks, by a part of the users and a part of the
movies, and stay where they are. Rounds only send weights and scores to the
blocks, and sums back: a number for each user or movie and block, not for each
rating.
"""

from __future__ import annotations

import operator
import posixpath
from collections.abc import Callable, Iterator
from itertools import chain
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.sources import storage

ROUND = "round="
SCORES, WEIGHTS = "scores", "weights"
#: Ratings in a block, about, if that gives every core one; and those that a task holds at a time.
BLOCK, PIECE = 8_000_000, 1 << 20


def _part(key: str, side: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(side))


def _by_part(rows: DataFrame, side: int) -> RDD:
    """(part, (ids, values)) from rows of an id and a value, in the order of the ids."""
    key, value = rows.columns

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by(key)
        return pa.table({"part": table["part"][:1]} | {x: pa.array([table[x].to_numpy().tobytes()]) for x in (key, value)})

    rows = rows.select(_part(key, side).alias("part"), key, F.col(value).cast("double"))
    packed = rows.groupBy("part").applyInArrow(pack, f"part long, {key} binary, {value} binary")
    return packed.rdd.map(lambda x: (x[0], (np.frombuffer(x[1], np.int64), np.frombuffer(x[2], np.float64))))


def _write(spark: SparkSession, parts: RDD, path: str, **types: str) -> None:
    """Write columns, given as arrays for each part, as a table of rows."""
    arrow = {"long": pa.int64(), "double": pa.float64()}

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in chain.from_iterable(x["columns"].to_pylist() for x in batches):
            arrays = [pa.Array.from_buffers(arrow[t], len(x) // 8, [None, pa.py_buffer(x)]) for x, t in zip(columns, types.values(), strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=list(types))

    packed = spark.createDataFrame(parts.map(lambda x: ([c.tobytes() for c in x[1]],)), "columns array<binary>")
    packed.mapInArrow(unpack, ", ".join(f"{x} {t}" for x, t in types.items())).write.parquet(path)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratings packed by their block, many batches at a time."""

    def packed() -> pa.RecordBatch:
        block, *columns = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(block, kind="stable")
        blocks, starts = np.unique(block[order], return_index=True)
        columns = [[x.tobytes() for x in np.split(c[order], starts[1:])] for c in columns]
        return pa.RecordBatch.from_arrays([pa.array(blocks), *map(pa.array, columns)], names=["block", "users", "movies", "ratings"])

    held, n = [], 0
    for batch in batches:
        held.append([x.to_numpy() for x in batch.columns])
        n += batch.num_rows
        if n >= PIECE:
            yield packed()
            held, n = [], 0
    if n:
        yield packed()


def _place(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Ratings with the places of their users and movies among those of the block's parts, whose ids come first."""
    ids, held = {}, {}

    def placed(block: int) -> tuple:
        users, movies, ratings = (np.concatenate(x) for x in zip(*held.pop(block), strict=True))
        known = ids[block, "users"], ids[block, "movies"]
        places = (np.searchsorted(a, b).astype(np.int32) for a, b in zip(known, (users, movies), strict=True))
        return block, ("ratings", (*places, ratings, *map(len, known)))

    for block, (kind, x) in rows:
        if kind != "ratings":
            ids[block, kind] = x
            continue
        held.setdefault(block, []).append(x)
        if sum(len(y[0]) for y in held[block]) >= PIECE:
            yield placed(block)
    yield from map(placed, list(held))


def _add_scores(weights: np.ndarray, users: np.ndarray, movies: np.ndarray, ratings: np.ndarray, _: int, n: int) -> np.ndarray:
    """For each movie, the sums of its weighed ratings and of the weights."""
    weights = weights[users]
    return np.array([np.bincount(movies, weights * ratings, n), np.bincount(movies, weights, n)])


def _add_deviations(scores: np.ndarray, users: np.ndarray, movies: np.ndarray, ratings: np.ndarray, n: int, _: int) -> np.ndarray:
    """For each user, the sum of squared differences from the scores."""
    return np.bincount(users, (ratings - scores[movies]) ** 2, n)


class _Blocks:
    """Ratings in `side` by `side` blocks: one for each part of the users and part of the movies."""

    def __init__(self, used: DataFrame):
        self.counts = counts = storage.work_table(used.groupBy("user_id").agg(F.count("*").alias("n")), "ratings-given")
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        self.side = side = ceil(sqrt(max(total / BLOCK, used.sparkSession.sparkContext.defaultParallelism)))
        movies = used.groupBy("movie_id").agg(F.count("*").alias("n"))
        self.users, self.movies = (_by_part(x, side).partitionBy(side).persist(StorageLevel.DISK_ONLY) for x in (counts, movies))

        block = _part("user_id", side) * side + _part("movie_id", side)
        rows = used.select(block.alias("block"), "user_id", "movie_id", F.col("rating").cast("double"))
        rows = rows.mapInArrow(_split, "block long, users binary, movies binary, ratings binary").rdd
        types = np.int64, np.int64, np.float64
        rows = rows.map(lambda x: (x[0], ("ratings", [np.frombuffer(y, t) for y, t in zip(x[1:], types, strict=True)])))
        ids = self._sent(self.users, "users", 0).union(self._sent(self.movies, "movies", 0))
        self.ratings = ids.union(rows.partitionBy(side * side)).mapPartitions(_place, True).persist(StorageLevel.DISK_ONLY)

    def _sent(self, parts: RDD, kind: str, column: int) -> RDD:
        """A column of each part of the users or movies, sent to all blocks of that part."""
        side, (own, other) = self.side, (self.side, 1) if kind == "users" else (1, self.side)
        return parts.flatMap(lambda x: [(x[0] * own + k * other, (kind, x[1][column])) for k in range(side)]).partitionBy(side * side)

    def _summed(self, values: DataFrame, kind: str, add: Callable[..., np.ndarray]) -> RDD:
        """(part, sums) over all ratings, for the movies by values of the users or the other way round."""
        side = self.side

        def sums(rows: Iterator[tuple]) -> Iterator[tuple]:
            sent, found = {}, {}
            for block, (what, x) in rows:  # values come before the ratings
                if what != "ratings":
                    sent[block] = x
                else:
                    new = add(sent[block], *x)
                    found[block] = found[block] + new if block in found else new
            return ((block % side if kind == "users" else block // side, x) for block, x in found.items())

        # Both are dealt alike, so union() lays their partitions together and moves no ratings.
        return self._sent(_by_part(values, side), kind, 1).union(self.ratings).mapPartitions(sums).reduceByKey(operator.add, side)

    def scores(self, weights: DataFrame) -> RDD:
        """movie_id and score, as arrays."""
        found = self.movies.join(self._summed(weights, "users", _add_scores), self.side)
        return found.mapValues(lambda x: (x[0][0], x[1][0] / x[1][1]))

    def weights(self, scores: DataFrame) -> RDD:
        """user_id, rating_count and weight, as arrays."""
        found = self.users.join(self._summed(scores, "movies", _add_deviations), self.side)
        return found.mapValues(lambda x: (x[0][0], x[0][1].astype(np.int64), 1 / (0.25 + x[1] / x[0][1])))

    def close(self) -> None:
        for x in (self.users, self.movies, self.ratings):
            x.unpersist()


def weigh_raters(ratings: DataFrame, folder: str, rounds: int = 10) -> DataFrame:
    """user_id, rating_count and weight after `rounds` rounds, each kept under `folder`.

    All weights begin as 1. In each round a movie's score becomes the mean of
    its ratings by their users' weights, and a user's weight 1 / (0.25 + mean
    squared difference between their ratings and the scores). Ratings from 0.5
    to 5 count, repeats included; rows without `user_id` or `movie_id` don't.

    `<folder>/round=k` holds the tables `scores` and `weights` of round k and
    appears only when both are complete. A run that was stopped goes on from
    the last one, so a folder belongs to one set of ratings.
    """
    spark = ratings.sparkSession
    path = lambda k, name: posixpath.join(folder, f"{ROUND}{k}", name)
    done = storage.list_names(spark, folder) if storage.exists(spark, folder) else []
    last = max((int(x.removeprefix(ROUND)) for x in done if x.startswith(ROUND)), default=0)
    if last < rounds:
        used = ratings.where("user_id is not null and movie_id is not null and rating between 0.5 and 5")
        blocks = _Blocks(used)
        equal = blocks.counts.withColumn("weight", F.lit(1.0))
        for k in range(last + 1, rounds + 1):
            before = spark.read.parquet(path(k - 1, WEIGHTS)) if k > 1 else equal
            staging = storage.staging_path(posixpath.join(folder, f"{ROUND}{k}"))
            scores = posixpath.join(staging, SCORES)
            _write(spark, blocks.scores(before.select("user_id", "weight")), scores, movie_id="long", score="double")
            weights = blocks.weights(spark.read.parquet(scores))
            _write(spark, weights, posixpath.join(staging, WEIGHTS), user_id="long", rating_count="long", weight="double")
            storage.rename(spark, staging, posixpath.join(folder, f"{ROUND}{k}"))
        blocks.close()
    return spark.read.parquet(path(rounds, WEIGHTS)).select("user_id", "rating_count", "weight")
