"""Operators that count words and shingles over a corpus, against plain versions. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelstats.llm import components, simhash
from reelstats.llm.collocations import PIECES, count_phrases, mine_collocations
from reelstats.llm.divergence import source_divergence
from reelstats.llm.simhash import simhash_groups
from reelstats.llm.terms import count_terms
from tests.llm import reference

ODD_TEXTS = [None, "", " \n\t ", "one", "One", "é è　ü \x0b\x1c y", "a\x00b", "of the of the of the of the", "the of " * 3000, "ab; of the, ab! of"]


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, lang, source): common and rare words, phrases that return, copies, and odd rows."""
    pick = random.Random(11)
    vocabulary = [*["of", "the", "Ab", "é"] * 9, *(f"w{x}" for x in "abcdefghijklmnopqrstuv")]
    phrases = [pick.choices(vocabulary, k=n) for n in (2, 3, 4, 6) for _ in range(3)]
    texts = list(ODD_TEXTS)
    for i in range(260):
        words = [x for _ in range(pick.randrange(2, 25)) for x in (pick.choice(phrases) if pick.random() < 0.5 else pick.choices(vocabulary, k=2))]
        texts.append("".join(x + pick.choice([" ", " ", " ", " ", ", ", ".\n", "\t"]) for x in words))
        if i % 5 == 0:
            texts += [texts[-1], texts[-1] + " more"]
    return [(3 * i - 50, x, pick.choice(["en", "en", "fr", "", None, "xx"]), pick.choice(["s1", "s2", "s10", "", None, "ß"])) for i, x in enumerate(texts)] + [
        (5000, "none", "rare", "s1"), (5001, None, "rare", "s2"), (5002, None, "none at all", None)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use themselves."""
    named = {x: F.lit("own") for x in ("n", "term", "words", "code", "value", "print", "size", "terms", "total")}
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5).withColumns(named)


def test_sources_differ_as_by_a_plain_count(docs, rows):
    found = sorted(map(tuple, source_divergence(docs, least_documents=10, top_terms=4).collect()))
    assert found == reference.divergence([x[1:] for x in rows], 10, 4)
    assert {x[2] for x in found} == {"pair", "term"} and any(x[0] == "rare" for x in found)


def test_phrases_are_those_of_a_plain_count(docs, rows):
    found = sorted(map(tuple, mine_collocations(docs, top=40).collect()))
    assert found == reference.collocations([x[1:3] for x in rows], 30, 40)
    assert {len(x[2].split()) for x in found} == {2, 3, 4}


def test_phrase_counts_are_the_same_however_subtrees_are_dealt_out(spark):
    """Few numbered words and small budgets, so that beginnings are extended and words go by their hashes."""
    pick = random.Random(4)
    texts = [(" ".join(pick.choices("abcdefgh", weights=[40, 30, 9, 5, 5, 4, 4, 3], k=200)), "en") for _ in range(40)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    frequent = count_terms(docs, ["lang"], PIECES).where("term != ''")
    counts = [sorted(map(tuple, count_phrases(docs, frequent, 4, 5, *x).collect())) for x in ((1 << 20, 1 << 20), (1 << 20, 700), (3, 100))]
    assert len(counts[0]) > 400 and counts[0] == counts[1] == counts[2]


@pytest.mark.parametrize("most", [512, 2])
def test_fingerprint_groups_are_those_of_all_pairs(docs, rows, most, monkeypatch):
    monkeypatch.setattr(simhash, "MOST_MEMBERS", most)
    found = sorted(map(tuple, simhash_groups(docs).collect()))
    assert found == reference.fingerprint_groups([x[:2] for x in rows], 3)
    assert len({x[2] for x in found}) < len({x[1] for x in found}) < len(found)


def test_fingerprints_and_links_are_joined_without_holding_a_side_whole(spark):
    prints, links = spark.range(9).toDF("print"), spark.createDataFrame([(1, 2), (2, 3)], "a long, b long")
    for made in (simhash._shared_signatures(prints), components._closer(links)):
        assert "Broadcast" not in made._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_and_missing_ids_have_fingerprints(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (4, "other words here"), (None, "x y z"), (7, None), (9, "")]
    found = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(x.component_id) for x in found) == ["4", "4", "4", "4", "7", "7", "None"]


def test_empty_tables_give_no_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert [x(nothing).count() for x in (source_divergence, mine_collocations, simhash_groups)] == [0, 0, 0]
