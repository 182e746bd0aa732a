"""Connected components of a table of links, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import WorkTables


def _nearest(links: DataFrame) -> DataFrame:
    """For each node, the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))


def _closer(links: DataFrame) -> DataFrame:
    """The links after one pass.

    Nodes and links are much smaller in files than in memory. Chosen by their
    files, a side of these joins would be too large to hold on the driver; so
    both are sorted and merged.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    far = both.where("b > a").join(_nearest(both).hint("merge"), "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    far = far.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    near = far.join(_nearest(far).hint("merge"), "a").select(
        F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("link")
    )
    return near.select("link.*").where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node of ``links(a, b)``: ``node`` and ``component``, its smallest reachable node.

    Each pass points every node's larger neighbours, then its smaller ones, at
    the smallest node known near it, until all point at their component's
    smallest. The number of links never grows and passes grow with the
    logarithm of a component's diameter. A node with very many links costs one
    partial minimum for each task. Nodes are of one sortable type; null nodes
    and links of a node with itself are ignored; no links give no rows.
    """
    work = WorkTables(links)
    now = work.store(links.where("a != b").select("a", "b").distinct(), "links")
    state = _state(now)
    while state[0]:
        after = work.store(_closer(now), "links")
        before, state = state, _state(after)
        work.drop(now)
        now = after
        if state == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
