"""From raw documents to packed training sequences, in stages that each read what the one before wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.decontamination import find_benchmark_items
from reelstats.llm.language import fit_language_filters, predict_language
from reelstats.llm.near_duplicates import near_duplicates
from reelstats.llm.packing import pack_documents
from reelstats.llm.queries import held_out
from reelstats.llm.repeated_passages import remove_repeats
from reelstats.llm.tables import WorkTables
from reelstats.sources.parquet import read_table

#: Words that a benchmark item must have to be looked for.
ITEM_WORDS = 8


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that have a language, with the one found as ``lang``; those without any letter go.

    Without labels to learn from, no document can be judged, and all stay as they are.
    """
    filters = fit_language_filters(docs.where(~held_out("doc_id")))
    if not filters.languages:
        return docs
    found = predict_language(docs, filters).where("lang_pred != 'und'")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, on shingles of five words; repeated rows count as one document."""
    found = WorkTables(docs).store(near_duplicates(docs).where("kept").groupBy("doc_id").count(), "kept-documents")
    kept = docs.join(found.select(F.col("doc_id").alias("_kept")), F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]) if found.where("count > 1").take(1) else kept


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 20 words or more that occur earlier; documents of which nothing is left go."""
    cut = remove_repeats(docs).where("n_removed < n_words or n_words = 0")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item of ``ITEM_WORDS`` words or more; shorter ones may stand anywhere by chance."""
    items = read_table(spark, sf_dir, "benchmark").where(F.regexp_count("text", F.lit(r"\S+")) >= ITEM_WORDS)
    leaks = find_benchmark_items(docs, items).select(F.col("doc_id").alias("_leak")).distinct()
    leaks = WorkTables(docs).store(leaks, "leaks")  # of known size, so that the documents need not be exchanged for a few ids
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("_leak")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All that is left, as pieces of training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", drop_repeated_passages),
    ("benchmark-leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    work, before = WorkTables(docs), None
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir), name)
        if before is not None:
            work.drop(before)
        before = docs
    return docs
