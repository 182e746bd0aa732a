"""Lists by genre and year against SQL; expected ratings and suggestions against their promises and plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelstats.operators import dealing, taste
from reelstats.plans import list_queries as q
from tests.oracle import duck_rows, same_rows

CHECKED = {
    "top_rated_by_genre": q.TOP_RATED_BY_GENRE_SQL,
    "top_rated_changes_by_year": q.TOP_RATED_CHANGES_BY_YEAR_SQL,
}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_list_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    got = getattr(q, name)(spark, tables_dir).collect()
    assert got and same_rows(got, duck_rows(tables_dir, CHECKED[name]))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_predictions_beat_the_mean(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    found = {(r.user_id, r.movie_id): r.predicted_rating for r in q.predict_ratings(spark, tables_dir).collect()}
    later = duck_rows(tables_dir, f"SELECT user_id, movie_id, rating FROM ratings WHERE movie_id IS NOT NULL AND ts >= {q.CUTOFF}")
    assert found.keys() == {x[:2] for x in later}
    assert all(0.5 <= x <= 5 for x in found.values())
    [(mean,)] = duck_rows(
        tables_dir, f"SELECT AVG(rating) FROM ratings WHERE movie_id IS NOT NULL AND ts < {q.CUTOFF} AND rating BETWEEN 0.5 AND 5"
    )
    known = [x for x in later if x[2] is not None and 0.5 <= x[2] <= 5]
    assert sum((r - found[u, m]) ** 2 for u, m, r in known) < 0.95 * sum((r - mean) ** 2 for _, _, r in known)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_suggestions_are_the_best_unrated_movies(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    lists = defaultdict(list)
    for row in q.recommend_movies(spark, tables_dir).orderBy("user_id", "rank").collect():
        lists[row.user_id].append(row)
    means = dict(duck_rows(tables_dir, """SELECT movie_id, AVG(rating) FROM ratings
        WHERE rating BETWEEN 0.5 AND 5 AND movie_id IN (SELECT movie_id FROM films) GROUP BY 1"""))
    rated = defaultdict(set)
    for user, movie in duck_rows(tables_dir, "SELECT DISTINCT user_id, movie_id FROM ratings WHERE movie_id IS NOT NULL"):
        rated[user].add(movie)
    users = {x for x, in duck_rows(tables_dir, "SELECT DISTINCT user_id FROM ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5")}
    assert lists.keys() == {u for u in users if means.keys() - rated[u]}
    for user, rows in lists.items():
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(means.keys() - rated[user])) + 1))
        assert len({r.movie_id for r in rows}) == len(rows) and {r.movie_id for r in rows} <= means.keys() - rated[user]
        scores = [r.predicted_rating for r in rows]
        assert scores == sorted(scores, reverse=True) and 0.5 <= scores[-1] <= scores[0] <= 5
    chosen = [means[r.movie_id] for rows in lists.values() for r in rows]
    assert sum(chosen) / len(chosen) >= sum(means.values()) / len(means)


def test_suggestions_for_few_movies(spark, tmp_path):
    # Made up: movie 3 is best; user 1 rated all, user 2 gave no usable rating, user 3 has one left.
    films = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,)], "movie_id long")
    ratings = spark.createDataFrame(
        [(1, 1, 3.0), (1, 2, 1.0), (1, 3, 5.0), (2, 1, 45.0), (2, None, 4.0), (3, 1, 3.0), (3, 2, None), (4, 9, 4.0)],
        "user_id long, movie_id long, rating double",
    )
    got = taste.recommend(films, ratings, str(tmp_path / "a"), 2).orderBy("user_id", "rank").collect()
    assert [r[:3] for r in got] == [(3, 1, 3), (4, 1, 3), (4, 2, 1)]
    assert taste.recommend(films, ratings.limit(0), str(tmp_path / "b")).collect() == []
    unknown = taste.predict(spark.createDataFrame([(7, 7)], "user_id long, movie_id long"), str(tmp_path / "b" / "model")).collect()
    assert [r[:] for r in unknown] == [(7, 7, 2.75)]


def test_rows_of_a_frequent_key_are_joined_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS", 100)
    rows = spark.range(2000).select(F.col("id").alias("user_id"), F.when(F.col("id") < 1900, 7).otherwise(F.col("id")).alias("movie_id"))
    movies = spark.range(1950).select(F.col("id").alias("movie_id"), (F.col("id") * 2).alias("twice"))
    got = dealing.joined(rows, movies, "movie_id", "user_id", 20, "left").withColumn("part", F.spark_partition_id()).collect()
    want = [(7 if x < 1900 else x, x) for x in range(2000)]
    assert sorted(((r.movie_id, r.user_id, r.twice) for r in got), key=lambda x: x[1]) == [(m, u, m * 2 if m < 1950 else None) for m, u in want]
    assert max(Counter(r.part for r in got).values()) < 1000


def test_many_predictions_for_one_movie_are_made_in_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS", 100)
    taste.train(spark.createDataFrame([(1, 7, 4.0), (2, 8, 2.0)], "user_id long, movie_id long, rating double"), str(tmp_path / "model"))
    pairs = spark.range(2000).select(F.col("id").alias("user_id"), F.lit(7).cast("long").alias("movie_id"))
    got = taste.predict(pairs.union(pairs), str(tmp_path / "model")).withColumn("part", F.spark_partition_id()).collect()
    assert len(got) == len({r.user_id for r in got}) == 2000
    assert max(Counter(r.part for r in got).values()) < 500
