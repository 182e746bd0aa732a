"""Parsing of delivered CSV lines: reference SQL, laws and hand-made edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstats.plans import line_queries as q
from reelstats.plans import sql_script
from reelstats.sources import csv_lines
from tests.oracle import duck_rows, same_rows

CHECKED = {
    "parse_film_lines": q.PARSE_FILM_LINES_SQL,
    "parse_film_lines_positional": q.PARSE_FILM_LINES_POSITIONAL_SQL,
    "parse_rating_lines": q.PARSE_RATING_LINES_SQL,
    "parse_rating_lines_positional": q.PARSE_RATING_LINES_POSITIONAL_SQL,
    "quarantine_film_lines": q.QUARANTINE_FILM_LINES_SQL,
    "quarantine_rating_lines": q.QUARANTINE_RATING_LINES_SQL,
    "validate_rating_files": q.VALIDATE_RATING_FILES_SQL,
    "film_titles_raw_field": q.FILM_TITLES_RAW_FIELD_SQL,
    "film_titles_raw_tail": q.FILM_TITLES_RAW_TAIL_SQL,
}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_line_query_matches_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    got = getattr(q, name)(spark, tables_dir).collect()
    want = duck_rows(tables_dir, CHECKED[name])
    assert same_rows(got, want)


@pytest.mark.parametrize("table,classify", [
    ("film_lines", csv_lines.classify_film_lines),
    ("rating_lines", csv_lines.classify_rating_lines),
])
def test_every_line_is_judged_once(spark, odd_dir, table, classify):
    lines = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet"))
    judged = classify(lines)
    assert judged.count() == lines.count()
    assert judged.select("file", "line_no").distinct().count() == lines.count()
    kinds = {r[0] for r in judged.select("kind").distinct().collect()}
    assert kinds <= {csv_lines.VALID, csv_lines.HEADER, csv_lines.BLANK, csv_lines.MALFORMED}


def _lines(spark, texts, file="f.csv"):
    return spark.createDataFrame(
        [(file, i + 1, t) for i, t in enumerate(texts)], "file string, line_no bigint, line string"
    )


def test_film_edge_cases(spark):
    # Made-up catalogue lines covering quoting, headers and malformed shapes.
    texts = [
        "movieId,title,genres",
        '2,"""B"" C, The (2)",X',
        "3,Plain Title ,Drama\r",
        "4,,",
        '"5","Quoted Id","Comedy"',
        "movieId,title,genres",
        "",
        "\r",
        "6,Missing genres",
        '7,"Open quote,Drama',
        "x8,Bad id,Drama",
        "9,Too,many,fields",
        "99999999999999999999,Too big,Drama",
        "-10,Negative,Drama\r\r",
    ]
    rows = {r.line_no: r for r in csv_lines.classify_film_lines(_lines(spark, texts)).collect()}
    kinds = [rows[i + 1].kind for i in range(len(texts))]
    assert kinds == [
        "header", "valid", "valid", "valid", "valid", "header", "blank", "blank",
        "malformed", "malformed", "malformed", "malformed", "malformed", "valid",
    ]
    assert rows[2].title == '"B" C, The (2)' and rows[2].genres == "X"
    assert rows[3].title == "Plain Title " and rows[3].genres == "Drama"
    assert rows[4].title == "" and rows[4].genres is None
    assert rows[5].movie_id == 5 and rows[5].title == "Quoted Id"
    assert rows[14].movie_id == -10 and rows[14].genres == "Drama\r"

    positional = csv_lines.classify_film_lines(_lines(spark, texts), csv_lines.HEADER_FIRST)
    pk = {r.line_no: r.kind for r in positional.collect()}
    assert pk[1] == "first_line" and pk[6] == "malformed" and pk[2] == "valid"

    raw = {r.line_no: r for r in csv_lines.film_titles_raw_field(_lines(spark, texts)).collect()}
    assert raw[2].title_raw == '""B"" C, The (2)'
    tail = {r.line_no: r for r in csv_lines.film_titles_raw_tail(_lines(spark, texts)).collect()}
    assert tail[2].title_tail == '""B"" C, The (2)",X'


def test_rating_edge_cases(spark):
    # Made-up rating lines: every kind of bad value the files are known to hold.
    texts = [
        "userId,movieId,rating,timestamp",
        "1,73,4.5,900000000",
        "1,73,4,900000000",
        "1,73,,900000000",
        "1,73,4.0,",
        '"1","73","3.5","900000000"',
        "1,,4.0,900000000",
        "1,73,four,900000000",
        "1,73,NaN,900000000",
        '1,73,"4,5",900000000',
        "1,73,-,900000000",
        "1, 73, 4.0, 900000000",
        "1,73,4.0",
        "1,73,4.0,900000000,web",
        "1,73,5 stars,900000000",
        "1,73,null,900000000",
    ]
    rows = {r.line_no: r for r in csv_lines.classify_rating_lines(_lines(spark, texts)).collect()}
    kinds = [rows[i + 1].kind for i in range(len(texts))]
    assert kinds == ["header"] + ["valid"] * 5 + ["malformed"] * 10
    assert rows[3].rating == 4.0 and rows[4].rating is None and rows[5].ts is None
    assert rows[6].user_id == 1 and rows[6].rating == 3.5

    report = csv_lines.validate_rating_files(_lines(spark, texts)).collect()
    assert [(r.line_count, r.malformed_count, r.first_malformed_line) for r in report] == [(16, 10, 7)]


def test_read_csv_lines_numbers_lines_across_splits(spark, tmp_path):
    files = {
        "a.csv": [f"{i},Title {i},Drama" for i in range(1, 400)] + ["", "tail\r"],
        "b.csv": ["movieId,title,genres", "1,x,y"],
        "c.csv": [],
    }
    for name, lines in files.items():
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in lines))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        lines = csv_lines.read_csv_lines(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 3
        got = sorted((r.file, r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = sorted((name, i + 1, line) for name, ls in files.items() for i, line in enumerate(ls))
    assert got == want


def test_balanced_quotes_inside_a_plain_field_belong_to_it(spark):
    # Made-up lines.
    lines = ['7,Say "Yes" Now,Drama', '8,The "A, B" Show,Drama', '9,Say "Yes Now,Drama', '10,"A" and "B",Drama']
    rows = csv_lines.classify_film_lines(_lines(spark, lines), csv_lines.HEADER_MATCH).orderBy("line_no").collect()
    assert [r.kind for r in rows] == ["valid", "valid", "malformed", "valid"]
    assert [rows[i].title for i in (0, 1, 3)] == ['Say "Yes" Now', 'The "A, B" Show', '"A" and "B"']


def _deliver(folder, files):
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("".join(f"{x}\n" for x in lines), encoding="utf-8", newline="")
    return str(folder)


@pytest.mark.parametrize("header", [csv_lines.HEADER_MATCH, csv_lines.HEADER_FIRST])
def test_files_are_judged_like_numbered_lines(spark, tmp_path, header):
    # Made-up files over many splits: bad lines in the middle, one without a header, an empty one.
    many = [f"{i},73,4.5,{i}" if i % 50 else f"{i},bad" for i in range(1, 400)]
    path = _deliver(tmp_path / "in", {"a.csv": ["userId,movieId,rating,timestamp", *many], "b.csv": many[:30], "c.csv": [], "d.csv": ["", "1,2,3,4"]})
    numbered = csv_lines.classify_rating_lines(csv_lines.read_csv_lines(spark, path), header)
    keep = ["file", "line_no", "user_id", "movie_id", "rating", "ts"]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        judged = csv_lines.classify_rating_lines(csv_lines.read_split_lines(spark, path), header)
        valid, malformed = csv_lines.store_judged(judged, keep, str(tmp_path / "numbered"), header)
        plain, _ = csv_lines.store_judged(judged, keep[2:], str(tmp_path / "plain"), header)
        assert "Exchange hashpartitioning" not in plain._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = sorted(map(tuple, numbered.where("kind = 'valid'").select(*keep).collect()))
    assert want and sorted(map(tuple, valid.collect())) == want
    assert sorted(map(tuple, plain.collect())) == sorted(x[2:] for x in want)
    assert sorted(map(tuple, malformed.collect())) == sorted(map(tuple, csv_lines.malformed_lines(numbered).collect()))


def test_reading_and_judging_start_no_job(spark, tmp_path):
    path = _deliver(tmp_path / "in", {"a.csv": ["1,2,3,4"]})
    spark.sparkContext.setJobGroup("lazy", "building a DataFrame only")
    try:
        csv_lines.classify_rating_lines(csv_lines.read_csv_lines(spark, path))
        csv_lines.classify_rating_lines(csv_lines.read_split_lines(spark, path))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("lazy")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_strict_load_stops_before_anything_is_replaced(spark, tmp_path):
    # Made-up files: the first delivery is fine, the second has two bad lines.
    good = _deliver(tmp_path / "good", {"m.csv": ["movieId,title,genres", "1,A,", '2,"B, C",Drama']})
    bad = _deliver(tmp_path / "bad", {"m.csv": ["3,D,Drama"], "n.csv": ["4,E,Drama", "x,F,Drama", "y,G,Drama"]})
    sql_script.declare_tables(spark, "strict_test", str(tmp_path / "db"))
    table = spark.table("strict_test.movies")
    load = lambda path: sql_script.load_table(spark, "strict_test", "movies", path, csv_lines.HEADER_MATCH, strict=True)
    load(good)
    with pytest.raises(csv_lines.MalformedLine) as stop:
        load(bad)
    assert (stop.value.file, stop.value.line_no, stop.value.line) == ("n.csv", 2, "x,F,Drama") and "n.csv, line 2" in str(stop.value)
    assert sorted(map(tuple, table.select("movie_id", "title").collect())) == [(1, "A"), (2, "B, C")]
