"""Intermediate tables in the cluster's shared work folder.

Writing a result and reading it back cuts its lineage: a lost executor costs
the tasks that ran on it, not the whole chain of earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelstats.sources import storage


class WorkTables:
    """Tables written by one run, which drops those that its result doesn't read."""

    def __init__(self, df: DataFrame) -> None:
        self.spark = df.sparkSession
        self._made: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = storage.fresh_work_dir(self.spark, name)
        df.write.parquet(path)
        self._made.append((self.spark.read.schema(df.schema).parquet(path), path))
        return self._made[-1][0]

    def drop(self, *tables: DataFrame) -> None:
        for table, path in self._made:
            if any(table is x for x in tables):
                storage.delete_own(self.spark, path)
        self._made = [x for x in self._made if not any(x[0] is y for y in tables)]

    def finish(self, result: DataFrame, name: str) -> DataFrame:
        """Store the result and drop all tables that it was made from."""
        others = [table for table, _ in self._made]
        result = self.store(result, name)
        self.drop(*others)
        return result
