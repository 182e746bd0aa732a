"""A small hand-made catalogue and rating set with exact expected results.

All rows are made up for the test: an unreviewed movie, an unknown id, twin
titles that pass only when pooled, thresholds met exactly, a quoted title, an
accent, a trailing space and lower-case ordering.
"""

from __future__ import annotations

from reelstats.operators import rankings

MOVIES = [
    (1, "Alpha (2001)", "Drama"),
    (2, "Beta, The (2002)", "Comedy|Crime"),
    (3, "Twin (2003)", "Drama"),
    (4, "Twin (2003)", "Action"),
    (5, '"Quoted" Tale (2005)', "Musical"),
    (6, "Unseen (2006)", "(no genres listed)"),
    (7, "Exactly Four (2007)", "Drama"),
    (8, "Only Ten (2008)", "Drama"),
    (9, "Échos (2009) ", "Drama"),
    (10, "alpha (2010)", "Drama"),
    (11, "Echo (2011)", "Drama"),
    (12, "Echo (2011)", "War"),
]

REVIEWS = {1: (11, 4.5), 2: (12, 4.5), 3: (6, 5.0), 4: (6, 4.0), 5: (1, 3.0), 7: (11, 4.0),
           8: (10, 5.0), 9: (1, 0.5), 10: (1, 2.0), 11: (11, 4.5), 12: (12, 4.5), 99: (11, 5.0)}


def _tables(spark):
    films = spark.createDataFrame(MOVIES, "movie_id bigint, title string, genres string")
    rows = [(u, m, r, 900000000 + u) for m, (n, r) in REVIEWS.items() for u in range(n)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    return films, ratings


def test_popularity_by_movie(spark):
    films, ratings = _tables(spark)
    got = [tuple(r) for r in rankings.popularity(films, ratings, "movie").collect()]
    assert got == [
        (1, '"Quoted" Tale (2005)'), (1, "alpha (2010)"), (1, "Échos (2009) "),
        (6, "Twin (2003)"), (6, "Twin (2003)"), (10, "Only Ten (2008)"),
        (11, ""), (11, "Alpha (2001)"), (11, "Echo (2011)"), (11, "Exactly Four (2007)"),
        (12, "Beta, The (2002)"), (12, "Echo (2011)"),
    ]


def test_popularity_by_title(spark):
    films, ratings = _tables(spark)
    got = [tuple(r) for r in rankings.popularity(films, ratings, "title").collect()]
    assert got == [
        (1, '"Quoted" Tale (2005)'), (1, "alpha (2010)"), (1, "Échos (2009) "),
        (10, "Only Ten (2008)"), (11, "Alpha (2001)"), (11, "Exactly Four (2007)"),
        (12, "Beta, The (2002)"), (12, "Twin (2003)"), (23, "Echo (2011)"),
    ]


def test_top_rated_by_movie(spark):
    films, ratings = _tables(spark)
    got = [tuple(r) for r in rankings.top_rated(films, ratings, "movie").collect()]
    assert got == [
        ("Alpha (2001)", 4.5, 11), ("Beta, The (2002)", 4.5, 12),
        ("Echo (2011)", 4.5, 11), ("Echo (2011)", 4.5, 12), ("", 5.0, 11),
    ]


def test_top_rated_by_title(spark):
    films, ratings = _tables(spark)
    got = [tuple(r) for r in rankings.top_rated(films, ratings, "title").collect()]
    assert got == [
        ("Alpha (2001)", 4.5, 11), ("Beta, The (2002)", 4.5, 12),
        ("Echo (2011)", 4.5, 23), ("Twin (2003)", 4.5, 12),
    ]


def test_collapsed_forms(spark):
    films, ratings = _tables(spark)
    assert rankings.popularity_collapsed(films, ratings).count() == 11
    collapsed = [tuple(r) for r in rankings.top_rated_collapsed(films, ratings).collect()]
    assert ("Echo (2011)", 4.5, 11) in collapsed and len(collapsed) == 4
