"""Operators on documents, against plain versions. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as PublicTokenizer

from corpus_pipeline import identify_language
from reelstats.llm import packing
from reelstats.llm.components import connected_components
from reelstats.llm.decontamination import best_match, find_benchmark_items
from reelstats.llm.language import fit_language_filters, predict_language
from reelstats.llm.near_duplicates import near_duplicates
from reelstats.llm.packing import pack_documents
from reelstats.llm.quality import clean_lines, text_statistics
from reelstats.llm.repeated_passages import remove_repeats
from tests.llm import reference

ODD_TEXTS = [None, "", " \n\t ", "one", "Two Words", "two words", "a b c", "x " * 300, "é è　ü \x0b\x1c y", "same\nsame\n\nsame", "# | # |\r\n<b>"]


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages and runs of one word, and odd ones."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = pick.choices(vocabulary, k=45)
    texts = list(ODD_TEXTS)
    for i in range(70):
        words = pick.choices(vocabulary, k=pick.randrange(5, 160))
        if i % 3 == 0:
            words[2:2] = passage[: pick.randrange(15, 45)]
        texts.append(" ".join(words))
        if i % 4 == 0:
            near = list(words)
            for _ in range(pick.randrange(0, 6)):
                near[pick.randrange(len(near))] = pick.choice(vocabulary)
            texts += [" ".join(near), " ".join(words)]
    pick.shuffle(texts)
    return [(7 * i - 100, x) for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use themselves."""
    extra = F.lit("own")
    named = {x: extra for x in ("n_words", "kept", "score", "band", "bucket", "set_key", "starts", "ids", "lost")}
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumns(named)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_are_those_of_all_pairs(docs, rows, size):
    assert sorted(map(tuple, near_duplicates(docs, size).collect())) == reference.components(rows, size, 80)


def test_repeated_rows_and_missing_ids_are_documents_of_their_own(spark):
    text = "a b c d e f g"
    rows = [(None, text), (4, text), (4, text), (9, text), (None, "other words here"), (3, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, (tuple(x) for x in found.collect()))) == sorted(
        map(str, [(None, 3, 4, False), (4, 3, 4, True), (4, 3, 4, True), (9, 3, 4, False), (None, 1, None, True), (3, 0, 3, True)])
    )


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {x.node: x.component for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_repeats_are_removed_as_by_comparing_all_windows(docs, rows):
    found = remove_repeats(docs, 20)
    assert found.columns[-2:] == ["n_words", "n_removed"] and "starts" in found.columns
    found = found.select("doc_id", "n_words", "n_removed", "text").orderBy("doc_id").collect()
    assert [tuple(x) for x in found] == reference.without_repeats(rows, 20)


def test_counts_match_a_plain_version(docs, rows):
    found = text_statistics(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {x[0]: tuple(x)[1:] for x in found.collect()} == {doc: reference.text_counts(text) for doc, text in rows}


def test_lines_stand_or_fall_by_themselves(spark):
    good = "This is a sentence, it is long enough, and it stays."
    texts = [f"{good}\nHome\nAll rights reserved.\nA | B | C", "Home\nMenu | Search | Log in", good, "", None]
    found = clean_lines(spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id int, text string")).orderBy("doc_id").collect()
    assert [(x.text, x.accepted) for x in found] == [(good, True), ("", False), (good, True), ("", True), (None, True)]


@pytest.mark.parametrize("line, stays", [
    ("Startseite", False), ("Mentions légales", False), ("» MENÚ «", False), ("Alle Rechte vorbehalten.", False), ("© 2020 Tous droits réservés", False),
    ("Die Startseite der Zeitung wurde neu gestaltet.", True), ("Les conditions générales de la vie ont changé.", True), ("El menú era excelente.", True),
])
def test_menus_and_notices_go_in_any_language(spark, line, stays):
    found = clean_lines(spark.createDataFrame([(line,)], "text string")).first()
    assert found.text == (line if stays else "")


def test_runs_whose_hashes_agree_in_part_are_not_repeats(spark):
    """Two runs of three with hashes equal in their first 48 bits, found by search, in a text long enough for its places to take the other 16."""
    text = "13511593 x y " + " ".join(f"w{i}" for i in range(60_000)) + " 43909722 x y end w5 w6 w7 end"
    first, second = spark.range(1).select(*[F.xxhash64(F.lit(x), F.lit("x"), F.lit("y")) for x in ("13511593", "43909722")]).first()
    assert first != second and first >> 16 == second >> 16
    found = text_statistics(spark.createDataFrame([(text,)], "text string")).first()
    assert (found.n_words, found.n_repeat_words) == (60_011, 6)


def test_packing_holds_every_token_once_and_pads_nothing(docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    public = PublicTokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = pack_documents(docs, folder, length=256).collect()
    whole: dict = {}
    for x in sorted(pieces, key=lambda x: x.start):
        ids = np.frombuffer(x.ids, "<u4").tolist()
        assert len(ids) == x.length and x.start == len(whole.setdefault(x.doc_id, []))
        whole[x.doc_id] += ids
    assert whole == {doc: [*public.encode(text or "", add_special_tokens=False).ids, 1] for doc, text in rows}
    ends: dict = {}
    for x in sorted(pieces, key=lambda x: x.offset):
        assert x.offset == ends.get(x.sequence_id, 0)
        ends[x.sequence_id] = x.offset + x.length
    assert all(n == 256 or n & (n - 1) == 0 for n in ends.values())


def test_windows_hold_related_documents_from_anywhere(spark):
    """Made-up subjects with words of their own, and of each just one document in every partition."""
    pick = random.Random(8)
    subjects = [["".join(pick.choices("bcdfgklmnprstvz", k=6)) for _ in range(12)] for _ in range(60)]
    rows = [(100 * part + i, " ".join(pick.choices(words, k=20))) for part in range(20) for i, words in enumerate(subjects)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 20), "doc_id long, text string")
    windows: dict = {}
    for x in pack_documents(docs, os.environ["TOKENIZER_DIR"], length=256).collect():
        windows.setdefault(x.sequence_id, []).append(x.doc_id % 100)
    pairs = [a == b for x in windows.values() for i, a in enumerate(x) for b in x[:i]]
    assert sum(pairs) > 0.6 * len(pairs)


def test_languages_of_unseen_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    unseen = F.col("doc_id") % 5 == 0
    found = predict_language(docs.where(unseen), fit_language_filters(docs.where(~unseen)))
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] >= 0.98 and right[1] >= 0 and right[2] <= 1


def test_more_languages_than_a_mask_has_bits(spark):
    """Seventy made-up languages, each with words of its own."""
    pick = random.Random(2)
    words = {f"l{i:02}": ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(30)] for i in range(70)}
    texts = lambda: spark.createDataFrame([(" ".join(pick.choices(x, k=40)), lang) for lang, x in words.items()], "text string, lang string")
    found = predict_language(texts(), fit_language_filters(texts())).collect()
    assert [x.lang_pred for x in found] == [*words]


def test_texts_without_letters_have_no_language(spark, nothing):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    filters = fit_language_filters(known)
    texts = spark.createDataFrame([(x,) for x in (None, "", "12 ½ !", "und die", "É")], "text string")
    assert [x.lang_pred for x in predict_language(texts, filters).collect()] == ["und", "und", "und", "de", "de"]
    assert {x.lang_pred for x in predict_language(texts, fit_language_filters(nothing)).collect()} == {"und"}


def test_best_match_is_the_smallest_edit_distance():
    pick = random.Random(3)
    for _ in range(400):
        item, text = ([pick.randrange(4) for _ in range(pick.randrange(low, 90))] for low in (1, 0))
        assert best_match(np.array(item, np.uint64), np.array(text, np.uint64)) == reference.edit_distance(item, text)


def test_changed_benchmark_items_are_found(spark):
    item = "what is the largest river that flows through the old town of the northern province today"
    changed = item.replace("largest", "longest").replace("old ", "")
    texts = [f"before, {item.upper()}! after", f"x y z {changed} and more", item[:40], "", None, "unrelated words " * 40]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(8, item), (9, None), (10, "?!")], "item_id long, text string")
    found = find_benchmark_items(docs, items).orderBy("doc_id").collect()
    assert [(x.doc_id, x.item_id, x.edits, x.end_word) for x in found] == [(0, 8, 0, 17), (1, 8, 2, 18)]


def test_empty_tables_give_no_rows(nothing):
    for found in (
        near_duplicates(nothing), remove_repeats(nothing), text_statistics(nothing), clean_lines(nothing),
        pack_documents(nothing, os.environ["TOKENIZER_DIR"]), find_benchmark_items(nothing, nothing.withColumnRenamed("doc_id", "item_id")),
    ):
        assert found.count() == 0


def test_documents_without_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert sorted(x.doc_id for x in identify_language(spark, docs, "").collect()) == [1, 2]


def test_neighbours_are_those_of_a_full_ranking(spark, sf_small):
    """The best ten by BM25 over all terms and documents, against those that the index finds by a query's rare terms."""
    texts = spark.read.parquet(f"{sf_small}/documents.parquet").select("text").toArrow()["text"].combine_chunks()
    documents = [x for x in packing.Tokenizer(os.environ["TOKENIZER_DIR"]).texts(texts) if len(x)]
    having = np.bincount(np.concatenate([np.unique(x) for x in documents]), minlength=1 << 16)
    corpus = packing.Corpus(len(documents), np.mean([len(x) for x in documents]), having)
    weighed = [corpus.weigh(x) for x in documents]
    index = packing.ShardIndex([x for x, _ in weighed], [x for _, x in weighed])
    shares = []
    for seed in range(0, len(documents), 10):
        unused = np.arange(len(documents)) != seed
        best = {*index.neighbours(seed, unused, 10, terms=1 << 16)}
        shares.append(len(best & {*index.neighbours(seed, unused, 10)}) / max(1, len(best)))
    assert np.mean(shares) >= 0.9


def test_pieces_fill_sequences_and_leave_powers_of_two():
    for total in (1, 7, 16, 39, 64, 93):
        filled: dict = {}
        for place in range(0, total, 5):
            size = min(5, total - place)
            cuts = list(packing.pieces(place, size, total, 16))
            assert sum(x[1] for x in cuts) == size
            for _, n, sequence, offset in cuts:
                assert filled.get(sequence, 0) == offset
                filled[sequence] = offset + n
        assert sum(filled.values()) == total and all(n == 16 or n & (n - 1) == 0 for n in filled.values())
