"""Operators on pages and dialogues. All pages, addresses and turns are made up."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql import functions as F

from reelstats.llm.archive import header_value, read_archive, write_archive
from reelstats.llm.main_text import densest_stretch, extract_main_text, page_lines
from reelstats.llm.queries import url_verdicts
from reelstats.llm.urls import build_cascade, judge_urls


def test_cascade_is_exact_for_every_key(spark):
    keys = spark.range(30_000).select(F.xxhash64("id").alias("key"), (F.col("id") % 3 == 0).alias("listed"))
    cascade = build_cascade(keys)
    rows = keys.toPandas()
    assert len(cascade.levels) > 2
    assert (cascade.listed(rows["key"].to_numpy()) == rows["listed"]).all()


def test_rules_come_before_lists(spark):
    urls = [
        "https://www.BAD.example.com/x?q", "http://example.org/news/1", "http://sub.example.org/new", "http://notexample.org/news/",
        "no address", None, "ftp://bad.example.com/free/a#b", "http://good.example.com",
    ]
    pages = spark.createDataFrame([(i, x, "own") for i, x in enumerate(urls)], "page_id long, url string, verdict string")
    found = judge_urls(pages, ["bad.example.com"], allow=["com/free/"], block=["example.org/", "example.org/news/"]).orderBy("page_id")
    assert [(x.host, x.path, x.rule, x.verdict) for x in found.collect()] == [
        ("www.bad.example.com", "/x", None, "block"),
        ("example.org", "/news/1", "example.org/news/", "block"),
        ("sub.example.org", "/new", "example.org/", "block"),
        ("notexample.org", "/news/", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("bad.example.com", "/free/a", "com/free/", "allow"),
        ("good.example.com", "", None, "allow"),
    ]


def test_listed_sites_are_blocked_under_any_ending(spark, tmp_path):
    hosts = ["free-bets.example.com", "www.Free-Bets.other.net", "spam-farm.info", "my-spam-farm.info", "free-bets", "casino-win.example.com"]
    pages = spark.createDataFrame([(i, f"http://{x}/a") for i, x in enumerate(hosts)], "page_id long, url string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    found = url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [x.verdict for x in found] == ["block", "block", "block", "allow", "allow", "block"]


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Home<li>News</ul></nav>
    <div class="cookie-notice">We use cookies on this long and tiresome page, please accept all of them now.</div>
    <article><header><h1>Head &amp; line</h1></header><p>First <b>bold</b>\n text.<br>On.<aside>Aside</aside><p>Ü.</p>
    <div class="comments"><p>A reader's long comment on all of this</p></div><p>Last.</p></article>
    <form>Mail <input></form><footer>&copy; Somebody</footer><script>if (a < b) "</p>"</script>"""
    assert densest_stretch(page_lines(page)) == ["Head & line", "First bold text. On.", "Ü.", "Last."]


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain text", "plain text"), ("<nav>only a menu", ""), ("<p>a<p>b &lt; c", "a\nb < c"), ("<article>cut off <b", "cut off <b"),
    ("<nav><a>x</a><article><p>In an open menu</article>", "In an open menu"),
    ("<article><p>One.</p><aside>a</aside><aside>b</aside><div class='ad'>c</div><form>d</form><p>Two.</p></article>", "One.\nTwo."),
    ("<div><p>One.</p><div class='ad'><a><img></a></div><p>Two.</p></div>", "One.\nTwo."),
    ("<div><p>One.</p><div class='related'><ul><li><a>x</a><li><a>y</a><li><a>z</a></ul></div><p>Two.</p></div>", "One.\nTwo."),
    ("<body><p>One.</p><aside><p>a<p>b<p>c</aside><aside><p>d<p>e</aside><p>Two.</p>", "One.\nTwo."),
    ("<div><div>One.</div><aside><p>a<p>b<p>c</aside><div>Two.</div></div>", "One.\nTwo."),
    ("<div><p>A shop</p></div><aside><p>a<p>b<p>c</aside><div><p>The longer text.</p></div>", "The longer text."),
    ("<p>A shop</p><nav><a>x</a> <a>y</a> <a>z</a></nav><p>The longer text.</p>", "The longer text."),
])
def test_odd_pages(page, text):
    assert "\n".join(densest_stretch(page_lines(page))) == text


@pytest.mark.parametrize("end", ['<a href="' + 'x" y="' * 100_000, "<a " * 100_000, "<a '" * 50_000 + '<a "' * 50_000, "<!" * 100_000])
def test_cut_off_pages_take_no_longer_than_others(end):
    started = time.monotonic()
    assert densest_stretch(page_lines("<p>Text. " + end))[0].startswith("Text.")
    assert time.monotonic() - started < 2


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "own"), (2, None, "own")], "page_id long, html string, text string")
    assert [tuple(x) for x in extract_main_text(pages).collect()] == [(1, "a"), (2, "")]


def test_archive_gives_back_every_record(spark, tmp_path):
    long = "ü" * 600
    rows = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, "short"), (4, "http://d", "short"), (5, "http://e", None), (None, "http://f", long)]
    folder = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    found = read_archive(spark, folder).select(
        header_value("header", "WARC-Record-ID"), header_value("header", "WARC-Type"), header_value("header", "WARC-Refers-To"), F.decode("payload", "UTF-8"),
        header_value("header", "WARC-Target-URI"),
    )
    name = lambda x: None if x is None else f"<urn:page:{x}>"
    assert sorted(map(str, (tuple(x) for x in found.collect()))) == sorted(
        str((name(i), "revisit" if i in (1, None) else "response", name(2) if i in (1, None) else None, html or "", url and url.replace("\r\n", "%0D%0A")))
        for i, url, html in rows
    )
