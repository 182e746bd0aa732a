"""Merged deliveries and rating surges against SQL; repeated and stopped runs."""

from __future__ import annotations

import os

import pytest

from reelstats.plans import deliveries, streaming_queries
from reelstats.streaming import batch_log, running, surges
from tests.oracle import duck_rows, same_rows
from tests.test_streaming import _split_ratings, _stage

CHECKED = {
    "merge_rating_delivery": (deliveries, deliveries.MERGE_RATING_DELIVERY_SQL),
    "update_catalogue_history": (deliveries, deliveries.UPDATE_CATALOGUE_HISTORY_SQL),
    "streaming_rating_surges": (streaming_queries, streaming_queries.STREAMING_RATING_SURGES_SQL),
}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    module, sql = CHECKED[name]
    got = getattr(module, name)(spark, tables_dir).collect()
    assert got and same_rows(got, duck_rows(tables_dir, sql))


def _lines(spark, *text):
    return spark.createDataFrame([("a.csv", i, x) for i, x in enumerate(text, 1)], "file string, line_no long, line string")


def test_merging_a_delivery_again_changes_nothing(spark, tmp_path):
    """Made-up ratings and lines: a late one, a tie, an unusable one, and a malformed line."""
    rows = [(1, 5, 3.0, 100), (1, 5, 4.0, 50), (2, 5, 9.0, 100), (3, None, 4.0, 7)]
    current = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    lines = _lines(spark, "userId,movieId,rating,timestamp", "1,5,2.0,90", "1,6,2.0,90", "1,6,2.5,90", "1,5,x,200", "4,6,0.0,1")
    merged = deliveries.merge_ratings(current, lines, str(tmp_path / "one"))
    assert sorted(map(tuple, merged.collect())) == [(1, 5, 3.0, 100, False), (1, 6, 2.5, 90, True)]
    assert [tuple(x) for x in spark.read.parquet(str(tmp_path / "one" / "malformed")).collect()] == [("a.csv", 5, "1,5,x,200")]
    aside = spark.read.parquet(str(tmp_path / "one" / "set_aside")).collect()
    assert sorted((x.user_id, x.file, x.line_no) for x in aside) == [(2, None, None), (3, None, None), (4, "a.csv", 6)]
    again = deliveries.merge_ratings(merged.drop("changed"), lines, str(tmp_path / "two"))
    assert sorted(map(tuple, again.collect())) == [(1, 5, 3.0, 100, False), (1, 6, 2.5, 90, False)]


def test_titles_keep_their_dates_over_several_deliveries(spark, tmp_path):
    """Made-up titles: one changes twice, one is delivered empty, one is new."""
    films = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (3, "C")], "movie_id long, title string")
    first, second = _lines(spark, "1,A2,x", '2,"",x', "4,D,x", "5"), _lines(spark, "1,A3,x", "4,D,x", "3,C,x")
    history = deliveries.apply_catalogue(deliveries.first_history(films), first, 100, str(tmp_path / "a"))
    history = deliveries.apply_catalogue(history, second, 200, str(tmp_path / "b"))
    again = deliveries.apply_catalogue(history, second, 200, str(tmp_path / "c"))
    assert sorted(map(str, history.collect())) == sorted(map(str, again.collect()))
    ratings = spark.createDataFrame([(1, 99), (1, 100), (1, 199), (1, 200), (1, None), (3, 5), (4, 5), (4, 500), (9, 1)], "movie_id long, ts long")
    found = deliveries.count_by_period(history, ratings).orderBy("movie_id", "valid_from").collect()
    assert [tuple(x) for x in found] == [
        (1, "A", None, 100, 1), (1, "A2", 100, 200, 2), (1, "A3", 200, None, 1), (2, "B", None, None, 0), (3, "C", None, None, 1), (4, "D", 100, None, 1)
    ]


def test_surges_survive_a_stop_and_late_rows(spark, odd_dir, tmp_path):
    files, source = _split_ratings(odd_dir, str(tmp_path / "all")), str(tmp_path / "src")
    log, alerts, checkpoint = str(tmp_path / "log"), str(tmp_path / "alerts"), tmp_path / "checkpoint"
    for upto in (2, 5):
        _stage(files, source, upto)
        stream = running.read_ratings_stream(spark, source, max_files_per_trigger=1)
        surges.start_surge_alerts(stream, log, alerts, str(checkpoint)).awaitTermination()
        if upto == 2:  # the last batch was published, but not noted
            for name in ("1", ".1.crc"):
                os.unlink(checkpoint / "commits" / name)
    want = duck_rows(odd_dir, streaming_queries.STREAMING_RATING_SURGES_SQL)
    assert want and same_rows(surges.current_alerts(spark, alerts).collect(), want)
    assert batch_log.newest_version(spark, alerts, surges.SURGES, before=0).count() == 0
