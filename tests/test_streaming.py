"""Streaming rankings and CSV ingest: restarts, replays and final results."""

from __future__ import annotations

import os
import posixpath

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelstats.operators import rankings
from reelstats.sources import csv_lines
from reelstats.streaming import batch_log, ingest, running


def _split_ratings(odd_dir, folder, parts=5):
    """Write the ratings table as `parts` files in storage order."""
    table = pq.read_table(os.path.join(odd_dir, "ratings.parquet"))
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        os.utime(name, (1_000_000 + i, 1_000_000 + i))
        names.append(name)
    return names


def _stage(files, source, upto):
    os.makedirs(source, exist_ok=True)
    for name in files[:upto]:
        target = os.path.join(source, os.path.basename(name))
        if not os.path.exists(target):
            os.link(name, target)


@pytest.fixture()
def split_ratings(odd_dir, tmp_path):
    return _split_ratings(odd_dir, str(tmp_path / "all"))


def test_running_popularity_resumes_after_stop(spark, odd_dir, tmp_path, split_ratings):
    source, log, ck = str(tmp_path / "src"), str(tmp_path / "log"), str(tmp_path / "ck")
    films = spark.read.parquet(f"{odd_dir}/films.parquet")
    _stage(split_ratings, source, 2)
    stream = running.read_ratings_stream(spark, source, max_files_per_trigger=1)
    running.start_movie_totals(stream, log, ck).awaitTermination()
    _stage(split_ratings, source, 5)
    stream = running.read_ratings_stream(spark, source, max_files_per_trigger=1)
    running.start_movie_totals(stream, log, ck).awaitTermination()
    batches = [n for n in os.listdir(log) if n.startswith("batch_id=")]
    assert len(batches) == 5
    got = running.popularity_from_totals(films, running.current_movie_totals(spark, log)).collect()
    ratings = spark.read.parquet(f"{odd_dir}/ratings.parquet")
    assert got == rankings.popularity(films, ratings).collect()


def test_running_totals_survive_a_stop_before_the_last_commit(spark, odd_dir, tmp_path, split_ratings):
    """The last batch was published, but the stream stopped before it noted that."""
    source, log, ck = str(tmp_path / "src"), str(tmp_path / "log"), tmp_path / "ck"
    films = spark.read.parquet(f"{odd_dir}/films.parquet")
    for upto in (3, 5):
        _stage(split_ratings, source, upto)
        stream = running.read_ratings_stream(spark, source, max_files_per_trigger=1)
        running.start_movie_totals(stream, log, str(ck)).awaitTermination()
        if upto == 3:
            for name in ("2", ".2.crc"):
                (ck / "commits" / name).unlink()
    got = running.popularity_from_totals(films, running.current_movie_totals(spark, log)).collect()
    assert got == rankings.popularity(films, spark.read.parquet(f"{odd_dir}/ratings.parquet")).collect()


def test_replayed_batch_is_not_written_twice(spark, tmp_path):
    log = str(tmp_path / "log")
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert batch_log.write_batch(df, log, 7)
    assert not batch_log.write_batch(df, log, 7)
    assert spark.read.parquet(log).count() == 1


def test_running_top_rated_publishes_each_batch(spark, odd_dir, tmp_path, split_ratings):
    source, ck = str(tmp_path / "src"), str(tmp_path / "ck")
    log, published = str(tmp_path / "log"), str(tmp_path / "published")
    films = spark.read.parquet(f"{odd_dir}/films.parquet")
    _stage(split_ratings, source, 3)
    stream = running.read_ratings_stream(spark, source, max_files_per_trigger=1)
    running.start_top_rated(stream, films, log, published, ck).awaitTermination()
    _stage(split_ratings, source, 5)
    stream = running.read_ratings_stream(spark, source, max_files_per_trigger=1)
    running.start_top_rated(stream, films, log, published, ck).awaitTermination()
    assert len([n for n in os.listdir(published) if n.startswith("batch_id=")]) == 5
    got = (
        running.latest_published(spark, published)
        .select("title", "avg_rating", "review_count")
        .orderBy("avg_rating", "title", "review_count")
        .collect()
    )
    ratings = spark.read.parquet(f"{odd_dir}/ratings.parquet")
    assert got == rankings.top_rated(films, ratings).collect()


def test_running_title_counts(spark, odd_dir, tmp_path, split_ratings):
    source, log, ck = str(tmp_path / "src"), str(tmp_path / "log"), str(tmp_path / "ck")
    films = spark.read.parquet(f"{odd_dir}/films.parquet")
    _stage(split_ratings, source, 5)
    stream = running.read_ratings_stream(spark, source, max_files_per_trigger=2)
    running.start_movie_totals(stream, log, ck).awaitTermination()
    got = running.title_popularity_from_totals(films, running.current_movie_totals(spark, log)).collect()
    ratings = spark.read.parquet(f"{odd_dir}/ratings.parquet")
    assert got == rankings.popularity(films, ratings, rankings.BY_TITLE).collect()


def test_snapshots_bound_what_is_read(spark, tmp_path):
    log, schema = str(tmp_path / "log"), "k long, n long"
    for batch in range(7):
        changed = spark.createDataFrame([(0, batch), (batch, 10 * batch)] if batch else [(0, 0)], schema)
        batch_log.write_update(changed, log, batch, "k", snapshot_every=3)
    rows = batch_log.latest(spark, log, changed.schema, "k")
    assert sorted(map(tuple, rows.collect())) == [(0, 6), *((k, 10 * k) for k in range(1, 7))]
    folders = {os.path.basename(os.path.dirname(x)) for x in rows.inputFiles()}
    assert folders == {"batch_id=5", "batch_id=6"}
    assert batch_log.read_log(spark, log, changed.schema).count() == 13


def test_ingest_resumes_without_loss_or_duplicates(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/rating_lines.parquet").orderBy("line_no").collect()
    # Three delivered files cut from the real lines, plus a made-up one with a
    # header in the middle, a resent line and malformed values.
    chunks = {
        "ratings-a.csv": [r.line for r in lines[:8000]],
        "ratings-b.csv": [r.line for r in lines[8000:16000]],
        "ratings-c.csv": [r.line for r in lines[16000:]],
        "ratings-d.csv": ["1,73,4.0,900000000", "userId,movieId,rating,timestamp",
                          "1,73,4.0,900000000", "1,73,NaN,900000000", "", "2,11,,\r"],
    }
    all_dir, source = tmp_path / "all", tmp_path / "src"
    all_dir.mkdir()
    source.mkdir()
    for i, (name, text) in enumerate(chunks.items()):
        path = all_dir / name
        path.write_text("".join(t + "\n" for t in text), encoding="utf-8")
        os.utime(path, (2_000_000 + i, 2_000_000 + i))
    names = sorted(chunks)
    table, quarantine, ck = str(tmp_path / "table"), str(tmp_path / "quarantine"), str(tmp_path / "ck")
    for upto in (1, 3, 4):
        for name in names[:upto]:
            if not (source / name).exists():
                os.link(all_dir / name, source / name)
        ingest.start_rating_ingest(spark, str(source), table, quarantine, ck).awaitTermination()
    got = sorted(tuple(r) for r in ingest.ingested_ratings(spark, table).collect())
    expected_lines = spark.createDataFrame(
        [(n, i + 1, t) for n in names for i, t in enumerate(chunks[n])],
        "file string, line_no bigint, line string",
    )
    want = sorted(tuple(r) for r in csv_lines.rating_rows(expected_lines).collect())
    assert got == want
    bad = sorted(tuple(r) for r in ingest.quarantined_lines(spark, quarantine).collect())
    assert bad == sorted(tuple(r) for r in csv_lines.quarantine_rating_lines(expected_lines).collect())
    assert ("ratings-d.csv", 4, "1,73,NaN,900000000") in bad


def test_waiting_files_are_taken_several_at_a_time(spark, tmp_path):
    """Made-up files, of which each batch takes one for each task that can run at once."""
    source, table = tmp_path / "src", tmp_path / "table"
    source.mkdir()
    tasks = spark.sparkContext.defaultParallelism
    for i in range(tasks + 1):
        (source / f"{i:03d}.csv").write_text(f"{i},1,4.0,9\n{i},2,,\n", encoding="utf-8")
    ingest.start_rating_ingest(spark, str(source), str(table), str(tmp_path / "bad"), str(tmp_path / "ck")).awaitTermination()
    assert len([x for x in os.listdir(table) if x.startswith("batch_id=")]) == 2
    found = sorted(tuple(x)[:4] for x in ingest.ingested_ratings(spark, str(table)).collect())
    assert found == [(f"{i:03d}.csv", n, i, n) for i in range(tasks + 1) for n in (1, 2)]
