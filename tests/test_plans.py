"""Physical plans: no Python in the row path, no cartesian products, partial
aggregation ahead of every shuffle of ratings, pruned and filtered scans.
And tables that are loaded from CSV files."""

from __future__ import annotations

import pytest

from reelstats.plans import sql_script
from reelstats.plans import table_queries as q
from reelstats.sources import csv_lines

CORE = [
    "popularity_by_movie",
    "popularity_by_title",
    "top_rated_by_movie",
    "top_rated_by_title",
    "ranking_report_by_movie",
    "repeated_titles",
    "repeat_reviews_by_user",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_plan_stays_in_the_jvm_and_pre_aggregates(spark, sf_small, name):
    plan = _plan(getattr(q, name)(spark, sf_small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "partial_count" in plan or "partial_sum" in plan


def test_rating_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(q.popularity_by_movie(spark, sf_small))
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(movie_id)]" in plan


def test_tables_keep_carriage_returns_within_fields(spark, tmp_path):
    """Made-up lines: the first of two returns at the end belongs to the last field."""
    files = tmp_path / "in"
    files.mkdir()
    (files / "movies.csv").write_bytes(b'movieId,title,genres\n-10,Neg,Drama\r\r\n11,"a\rb",Comedy\r\n')
    database = "carriage_returns"
    sql_script.declare_tables(spark, database, str(tmp_path / "db"))
    sql_script.load_table(spark, database, sql_script.MOVIES, str(files))
    found = spark.table(f"{database}.movies").orderBy("movie_id").collect()
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert [tuple(x) for x in found] == [(-10, "Neg", "Drama\r"), (11, "a\rb", "Comedy")]


def test_files_are_reported_by_their_own_names(spark, tmp_path):
    name = "my file+é%.csv"
    (tmp_path / name).write_text("only,two\n")
    assert [x.file for x in csv_lines.read_csv_lines(spark, str(tmp_path)).collect()] == [name]
