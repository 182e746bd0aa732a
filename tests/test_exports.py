"""TSV exports and round trips against reference SQL, plus sink behaviour."""

from __future__ import annotations

import pytest

from reelstats.plans import exports as q
from reelstats.sources import tsv
from tests.oracle import duck_rows, same_rows

CHECKED = {
    "export_popularity_tsv": (q.EXPORT_POPULARITY_TSV_SQL, True),
    "export_top_rated_tsv": (q.EXPORT_TOP_RATED_TSV_SQL, True),
    "export_popularity_by_title_tsv": (q.EXPORT_POPULARITY_BY_TITLE_TSV_SQL, True),
    "export_top_rated_by_title_tsv": (q.EXPORT_TOP_RATED_BY_TITLE_TSV_SQL, True),
    "tsv_round_trip_popularity": (q.TSV_ROUND_TRIP_POPULARITY_SQL, False),
    "tsv_round_trip_top_rated": (q.TSV_ROUND_TRIP_TOP_RATED_SQL, False),
}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_export_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    sql, ordered = CHECKED[name]
    got = getattr(q, name)(spark, tables_dir).collect()
    want = duck_rows(tables_dir, sql)
    if ordered:
        got = sorted(got, key=lambda r: r[0])
    assert same_rows(got, want, ordered=ordered)


def test_round_trip_keeps_every_bit(spark, odd_dir):
    got = q.tsv_round_trip_top_rated(spark, odd_dir).collect()
    want = duck_rows(odd_dir, q.TSV_ROUND_TRIP_TOP_RATED_SQL)
    assert sorted(got) == sorted(want)


def test_sorted_file_refuses_existing_path_and_reports_unsafe_titles(spark, tmp_path):
    # Made-up result rows; one title holds a tab and one a line break.
    rows = spark.createDataFrame(
        [(3, "b"), (1, "z"), (3, "a"), (2, "tab\there"), (2, "new\nline"), (1, "")],
        "review_count bigint, title string",
    )
    path = str(tmp_path / "out.tsv")
    tsv.write_sorted_file(rows, tsv.POPULARITY, path)
    with open(path, encoding="utf-8") as f:
        assert f.read() == "1\t\n1\tz\n3\ta\n3\tb\n"
    assert sorted(r.title for r in tsv.unwritable(rows).collect()) == ["new\nline", "tab\there"]
    with pytest.raises(FileExistsError):
        tsv.write_sorted_file(rows, tsv.POPULARITY, path)
    back = tsv.read_sorted_result(spark, path, tsv.POPULARITY).collect()
    assert [tuple(r) for r in back] == [(1, ""), (1, "z"), (3, "a"), (3, "b")]


def test_sorted_file_spans_many_partitions_in_order(spark, tmp_path):
    rows = spark.range(0, 5000, numPartitions=16).selectExpr(
        "CAST(id % 97 AS BIGINT) AS review_count", "CAST(id AS STRING) AS title"
    )
    path = str(tmp_path / "many.tsv")
    tsv.write_sorted_file(rows, tsv.POPULARITY, path)
    with open(path, encoding="utf-8") as f:
        lines = [line.rstrip("\n").split("\t") for line in f]
    keys = [(int(c), t) for c, t in lines]
    assert len(keys) == 5000 and keys == sorted(keys)
