"""Dealing rows out by key, over as many tasks as their number needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Rows in a task, about: what it holds to group or sort them stays the same however large the table is.
ROWS = 1_000_000


def tasks(rows: DataFrame) -> int:
    """How many tasks ``rows`` need; counting reads their source once."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-rows.count() // ROWS))


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with equal keys in one partition, of which there are more the more rows there are.

    A number of shuffle partitions that suits small tables would let each
    task's memory grow with a large one. Counting reads the rows' source once.
    """
    return rows.repartition(tasks(rows), *keys)


def joined(rows: DataFrame, table: DataFrame, key: str, spread: str, parts: int, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``table``, which has each ``key`` once, in ``parts`` tasks of like size.

    Rows of a key that alone would fill a task are split by ``spread``, and each
    share meets a copy of the key's row. Finding such keys, fewer than ``parts``,
    reads ``rows`` twice.
    """
    n, full = F.col("count"), max(1, -(-rows.count() // parts))
    frequent = rows.groupBy(key).count().where((n > full) & F.col(key).isNotNull()).select(key, F.ceil(n / full).cast("int")).collect()
    frequent = rows.sparkSession.createDataFrame(frequent, StructType([rows.schema[key], StructField("shares", IntegerType())]))
    shares = F.coalesce("shares", F.lit(1))
    share = F.pmod(F.xxhash64(spread), shares).cast("int")
    rows = rows.join(F.broadcast(frequent), key, "left").withColumn("share", share).drop("shares")
    copies = F.explode(F.sequence(F.lit(0), shares - 1))
    table = table.join(F.broadcast(frequent), key, "left").withColumn("share", copies).drop("shares")
    return rows.repartition(parts, key, "share").join(table, [key, "share"], how).drop("share")
