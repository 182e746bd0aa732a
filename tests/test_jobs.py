"""The CSV-files-to-TSV job: outputs, quarantine, refusal to overwrite."""

from __future__ import annotations

import os

import pytest

from reelstats.plans import jobs


def _write(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(line + "\n" for line in lines), encoding="utf-8")


def test_popularity_job_outputs(spark, tmp_path):
    # Made-up delivery: a headerless file, a mid-file header, a CR line ending
    # and one malformed line in each table.
    movies, ratings = tmp_path / "movies", tmp_path / "ratings"
    _write(movies, "m1.csv", ["movieId,title,genres", '1,"Beta, The (2002)",Drama', "2,Alpha (2001),War\r"])
    _write(movies, "m2.csv", ["3,Gamma (2003),Drama", "movieId,title,genres", "x,Broken,Drama"])
    _write(ratings, "r1.csv", ["userId,movieId,rating,timestamp", "1,1,4.0,1", "2,1,5.0,2", "1,2,3.5,3"])
    _write(ratings, "r2.csv", ["3,9,4.0,4", "4,2,NaN,5", "5,3,,6"])
    out = str(tmp_path / "out")
    rows = [tuple(r) for r in jobs.popularity_job(spark, str(movies), str(ratings), out).collect()]
    assert rows == [(1, ""), (1, "Alpha (2001)"), (1, "Gamma (2003)"), (2, "Beta, The (2002)")]
    with open(os.path.join(out, jobs.SORTED_FILE), encoding="utf-8") as f:
        assert f.read() == "1\t\n1\tAlpha (2001)\n1\tGamma (2003)\n2\tBeta, The (2002)\n"
    unsorted = spark.read.text(os.path.join(out, "unsorted")).collect()
    assert sorted(r.value for r in unsorted) == sorted(["1\t", "1\tAlpha (2001)", "1\tGamma (2003)", "2\tBeta, The (2002)"])
    bad_films = [tuple(r) for r in spark.read.parquet(os.path.join(out, "films", "quarantine")).collect()]
    assert bad_films == [("m2.csv", 3, "x,Broken,Drama")]
    bad_ratings = [tuple(r) for r in spark.read.parquet(os.path.join(out, "ratings", "quarantine")).collect()]
    assert bad_ratings == [("r2.csv", 2, "4,2,NaN,5")]
    with pytest.raises(FileExistsError):
        jobs.popularity_job(spark, str(movies), str(ratings), out)


def test_rerun_after_a_stop_publishes_one_complete_output(spark, tmp_path):
    movies, ratings = tmp_path / "movies", tmp_path / "ratings"
    _write(movies, "m.csv", ["movieId,title,genres", "1,A,B"])
    _write(ratings, "r.csv", ["userId,movieId,rating,timestamp"] + [f"{u},1,4.5,{u}" for u in range(12)])
    # What a run stopped mid-way leaves behind: a hidden staging folder only.
    (tmp_path / "_staging-out-stopped").mkdir()
    out = str(tmp_path / "out")
    rows = [tuple(r) for r in jobs.top_rated_job(spark, str(movies), str(ratings), out).collect()]
    assert rows == [("A", 4.5, 12)]
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == ["films", "ratings", "rejected", "result", "sorted.tsv", "unsorted"]
