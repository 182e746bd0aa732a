"""Ranking and diagnostic queries against reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from reelstats.operators import dealing
from reelstats.plans import table_queries as q
from tests.oracle import duck_rows, same_rows

ORDERED = {
    "popularity_by_movie": q.POPULARITY_BY_MOVIE_SQL,
    "popularity_by_title": q.POPULARITY_BY_TITLE_SQL,
    "top_rated_by_movie": q.TOP_RATED_BY_MOVIE_SQL,
    "top_rated_by_title": q.TOP_RATED_BY_TITLE_SQL,
    "top_rated_custom_thresholds": q.TOP_RATED_CUSTOM_THRESHOLDS_SQL,
    "popularity_collapsed": q.POPULARITY_COLLAPSED_SQL,
    "top_rated_collapsed": q.TOP_RATED_COLLAPSED_SQL,
}

UNORDERED = {
    "movie_rating_stats": q.MOVIE_RATING_STATS_SQL,
    "title_rating_stats": q.TITLE_RATING_STATS_SQL,
    "ranking_report_by_movie": q.RANKING_REPORT_BY_MOVIE_SQL,
    "unknown_movie_reviews": q.UNKNOWN_MOVIE_REVIEWS_SQL,
    "unreviewed_movies": q.UNREVIEWED_MOVIES_SQL,
    "repeated_titles": q.REPEATED_TITLES_SQL,
    "repeated_movie_ids": q.REPEATED_MOVIE_IDS_SQL,
    "repeat_reviews_by_user": q.REPEAT_REVIEWS_BY_USER_SQL,
}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_query_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    got = getattr(q, name)(spark, tables_dir).collect()
    want = duck_rows(tables_dir, ORDERED[name])
    assert same_rows(got, want, ordered=True)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_unordered_query_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    got = getattr(q, name)(spark, tables_dir).collect()
    want = duck_rows(tables_dir, UNORDERED[name])
    assert same_rows(got, want)


def test_popularity_counts_every_rating_with_an_id(spark, odd_dir):
    from pyspark.sql import functions as F

    ratings = spark.read.parquet(f"{odd_dir}/ratings.parquet")
    total = ratings.where(F.col("movie_id").isNotNull()).count()
    summed = q.popularity_by_movie(spark, odd_dir).agg(F.sum("review_count")).first()[0]
    assert summed == total


@pytest.mark.parametrize("by", ["movie", "title"])
def test_approx_popularity_within_bound(spark, odd_dir, by):
    if by == "movie":
        exact_rows = q.movie_rating_stats(spark, odd_dir).select("movie_id", "review_count")
        estimates = q.approx_popularity_by_movie(spark, odd_dir)
    else:
        exact_rows = q.title_rating_stats(spark, odd_dir).select("title", "review_count")
        estimates = q.approx_popularity_by_title(spark, odd_dir)
    exact = {r[0]: r[1] for r in exact_rows.collect()}
    est = {r[0]: r[1] for r in estimates.collect()}
    assert set(est) == set(exact)
    for key, count in exact.items():
        assert abs(est[key] - count) <= 0.02 * count
        if count < 50:
            assert est[key] == count


def test_more_rows_are_dealt_out_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS", 100)
    rows = dealing.dealt(spark.range(5000).selectExpr("id % 50 AS key"), "key")
    assert rows.rdd.getNumPartitions() == 50
    assert rows.groupBy("key").count().where("count = 100").count() == 50
