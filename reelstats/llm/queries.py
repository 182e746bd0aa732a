"""The operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.archive import header_value, read_archive, write_archive
from reelstats.llm.collocations import mine_collocations
from reelstats.llm.decontamination import find_benchmark_items
from reelstats.llm.divergence import source_divergence
from reelstats.llm.language import fit_language_filters, predict_language
from reelstats.llm.main_text import extract_main_text
from reelstats.llm.near_duplicates import near_duplicates
from reelstats.llm.packing import pack_documents
from reelstats.llm.quality import clean_lines, text_statistics
from reelstats.llm.repeated_passages import remove_repeats
from reelstats.llm.simhash import simhash_groups
from reelstats.llm.urls import host_and_path, judge_urls
from reelstats.sources import storage
from reelstats.sources.parquet import read_table

ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")
#: Sites of trackers, gambling, spam and adult content, which go by these names under any ending.
LISTED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def held_out(doc_id: Column | str) -> Column:
    """A fifth of the documents, by their ids: never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def listed_domains(pages: DataFrame) -> DataFrame:
    """The domains of listed sites among the hosts of ``pages(url)``."""
    hosts = pages.select(host_and_path("url")[0].alias("host")).distinct()
    domain = F.regexp_extract("host", rf"(?:^|\.)((?:{'|'.join(LISTED_SITES)})\..+)", 1)
    return hosts.select(domain.alias("domain")).where("domain != ''").distinct()


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address, allowed or blocked."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, listed_domains(pages), ALLOWED, BLOCKED).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of two words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs earlier, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's text, and whether it is kept after cleaning its lines."""
    docs = text_statistics(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return clean_lines(docs).select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, as read back from an archive written of all pages."""
    folder = storage.fresh_work_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    page = lambda name: F.regexp_extract(header_value("header", name), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return read_archive(spark, folder).select(
        page("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), header_value("header", "WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    filters = fit_language_filters(docs.where(~held_out("doc_id")))
    found = predict_language(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def divergence_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language that belong together most."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash, on shingles of three words."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
