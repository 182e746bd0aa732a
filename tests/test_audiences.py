"""Audiences, sittings, misspelt titles and reliable raters against SQL and plain versions."""

from __future__ import annotations

import os

import pytest

from reelstats.operators import misspellings, reliability, timelines
from tests.oracle import duck_rows
RATINGS = "user_id long, movie_id long, rating double, ts long"


def test_sittings_go_on_across_weeks_and_end_after_a_pause(spark):
    week = timelines.WEEK
    times = [week - 10, week + 1790, week + 1790, week + 3591, *range(2 * week - 3000, 4 * week, 1800)]
    rows = spark.createDataFrame([(1, i % 3, None, x) for i, x in enumerate(times)] + [(2, None, 1.0, 5), (2, 4, 1.0, None)], RATINGS)
    found = sorted(tuple(x) for x in timelines.sittings(rows).collect())
    last = times[-1]
    assert found == [(1, week - 10, week + 1790, 3, 3), (1, week + 3591, week + 3591, 1, 1), (1, 2 * week - 3000, last, len(times) - 4, 3), (2, 5, 5, 1, 0)]


def test_sittings_across_weeks_join_few_rows(spark):
    """Each rating is put in order once; pauses may be longer than a week."""
    day = 86400
    rows = spark.createDataFrame([(1, i, None, x * day) for i, x in enumerate([0, 9, 18, 29, 30])], RATINGS)
    found = timelines.sittings(rows, 10 * day)
    assert sorted(tuple(x) for x in found.collect()) == [(1, 0, 18 * day, 3, 3), (1, 29 * day, 30 * day, 2, 2)]
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()


def _errors(a: str, b: str) -> int | None:
    """0 for equal forms, 1 for one typing error, None for more or other digits."""
    a, b = (x.lower().strip(" ") for x in (a, b))
    if [x for x in a if x in "0123456789"] != [x for x in b if x in "0123456789"]:
        return None
    if a == b:
        return 0
    start = len(os.path.commonprefix([a, b]))
    a, b = a[start:], b[start:]
    near = a[1:] == b or a == b[1:] or a[1:] == b[1:] or (len(a) > 1 and len(b) > 1 and a[1] + a[0] + a[2:] == b)
    return 1 if near else None


def _check_titles(titles: list, found: list) -> None:
    kept = sorted({x for x in titles if x is not None}, key=lambda x: x.encode())
    want = [(a, b, _errors(a, b)) for i, a in enumerate(kept) for b in kept[i + 1 :] if _errors(a, b) is not None]
    assert want and sorted(map(tuple, found)) == sorted(want)


def test_odd_titles(spark):
    titles = [None, "", " ", "a", "A ", "ab", "ba", "bca", "abc", "acb", "é", "e", "x1", "x2", "1x", "x12", "𝄞a", "a𝄞", "aa", "aaa", "y" * 700, "y" * 701]
    _check_titles(titles, misspellings.misspelt_titles(spark.createDataFrame([(x,) for x in titles + ["ab"]], "title string")).collect())


def _weights(rows: list[tuple], rounds: int) -> dict:
    used = [x for x in rows if x[1] is not None and x[2] is not None and 0.5 <= x[2] <= 5]
    weight = {u: 1.0 for u, *_ in used}
    for _ in range(rounds):
        top, bottom, off = {}, {}, {u: [] for u in weight}
        for u, m, r, *_ in used:
            top[m], bottom[m] = top.get(m, 0) + weight[u] * r, bottom.get(m, 0) + weight[u]
        for u, m, r, *_ in used:
            off[u].append((r - top[m] / bottom[m]) ** 2)
        weight = {u: 1 / (0.25 + sum(x) / len(x)) for u, x in off.items()}
    return {u: (len(off[u]), weight[u]) for u in weight}


def test_raters_are_weighed_as_by_plain_rounds_and_a_stopped_run_goes_on(spark, sf_small, tmp_path):
    rows = duck_rows(sf_small, "SELECT user_id, movie_id, rating, ts FROM ratings WHERE movie_id % 7 = 3 OR rating > 5")
    rows += [(10**9, 10**9, 3.7, 0)]
    ratings = spark.createDataFrame(rows, RATINGS)
    folder = str(tmp_path / "rounds")
    reliability.weigh_raters(ratings, folder, 2)
    first = os.stat(f"{folder}/round=1").st_mtime_ns
    found = {x[0]: tuple(x)[1:] for x in reliability.weigh_raters(ratings, folder, 4).collect()}
    want = _weights(rows, 4)
    assert found.keys() == want.keys() and found[10**9] == (1, 4.0)
    assert all(found[u][0] == n and abs(found[u][1] - w) < 1e-9 for u, (n, w) in want.items())
    assert os.stat(f"{folder}/round=1").st_mtime_ns == first and os.path.exists(f"{folder}/round=4/scores")


def test_rounds_send_a_number_for_each_user_and_block_and_leave_ratings_in_place(spark):
    rows = [(user, movie, 1.0 + (user + movie) % 4, 0) for user in range(40) for movie in range(50)] * 2
    blocks = reliability._Blocks(spark.createDataFrame(rows, RATINGS))
    sent = blocks._sent(blocks.users, "users", 1)
    assert sum(len(x) for _, (_, x) in sent.collect()) == 40 * blocks.side
    assert sum(len(x[0]) for _, (_, x) in blocks.ratings.collect()) == len(rows)
    assert sent.union(blocks.ratings).getNumPartitions() == blocks.side**2
    blocks.close()
