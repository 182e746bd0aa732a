"""Yearly merges of per-movie statistics and the refreshed top-rated table."""

from __future__ import annotations

import os

from reelstats.operators import rankings
from reelstats.plans import incremental
from reelstats.plans import table_queries as q
from tests.oracle import same_rows


def test_merge_equals_full_recount(spark, odd_dir):
    got = incremental.incremental_movie_stats_merge(spark, odd_dir).collect()
    want = q.movie_rating_stats(spark, odd_dir).collect()
    assert same_rows(got, want)


def test_rerun_is_a_no_op_and_restart_resumes(spark, odd_dir, tmp_path):
    ratings = spark.read.parquet(f"{odd_dir}/ratings.parquet")
    films = spark.read.parquet(f"{odd_dir}/films.parquet")
    stats_dir, top_dir = str(tmp_path / "stats"), str(tmp_path / "top")
    batches = incremental.yearly_batches(ratings)
    assert batches[-1][0] == incremental.NO_TIMESTAMP
    # A run that stopped after five batches ...
    for year, start, end in batches[:5]:
        rows = incremental.batch_rows(ratings, start, end)
        assert incremental.merge_batch(spark, rows, f"first-{year}", stats_dir, films, top_dir)
    first = sorted(os.listdir(stats_dir))
    # ... resumes at the sixth, leaving the first five versions untouched.
    assert incremental.merge_yearly(spark, ratings, stats_dir, films, top_dir) == len(batches) - 5
    assert sorted(os.listdir(stats_dir))[:5] == first
    assert incremental.merge_yearly(spark, ratings, stats_dir, films, top_dir) == 0
    assert same_rows(
        incremental.current_stats(spark, stats_dir).collect(), q.movie_rating_stats(spark, odd_dir).collect()
    )
    got = incremental.current_top_rated(spark, top_dir).orderBy("avg_rating", "title", "review_count")
    assert got.collect() == rankings.top_rated(films, ratings).collect()


def test_late_ratings_of_an_applied_year_count(spark, tmp_path):
    schema = "user_id long, movie_id long, rating double, ts long"
    early = spark.createDataFrame([(1, 5, 4.0, 946684800), (2, 5, 3.0, None), (3, 6, 2.0, 978307200)], schema)
    late = spark.createDataFrame([(4, 5, 5.0, 946684900), (5, 6, 1.0, None), (6, 7, 4.5, 978307300)], schema)
    stats_dir = str(tmp_path / "stats")
    incremental.merge_yearly(spark, early, stats_dir, delivery="monday")
    incremental.merge_yearly(spark, late, stats_dir, delivery="tuesday")
    want = incremental.movie_stats(early.union(late)).collect()
    assert same_rows(incremental.current_stats(spark, stats_dir).select("movie_id", "review_count", "rating_sum").collect(),
                     [(r["movie_id"], r["review_count"], r["rating_sum"]) for r in want])
    assert incremental.merge_yearly(spark, late, stats_dir, delivery="tuesday") == 0


def test_refresh_matches_top_rated(spark, odd_dir):
    got = incremental.incremental_top_rated_refresh(spark, odd_dir).collect()
    assert same_rows(got, q.top_rated_by_movie(spark, odd_dir).collect(), ordered=True)
