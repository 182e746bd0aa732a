"""Language identification with Bloom filters over letter sequences, one bit for each language.

Every slot of the filter holds a bitmask of languages, in one number for each 64 of them. A sequence of bytes sets
its languages' bits in a few slots; looked up, the AND of those slots gives all
languages that have it at once. A text's language is the one with the most of
its sequences, after taking off what would hit by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reelstats.llm.words import PLAIN, mix, text_blocks

GRAM_BYTES = 4
SLOTS_LOG2 = 19
PROBES = 3
MASK_BITS = 64

_LETTERS = PLAIN.copy()
_LETTERS[48:58] = 32


def _gram_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every run of GRAM_BYTES bytes of the lower-cased texts, as a number, and each text's bounds in them.

    ASCII other than letters counts as spaces; a text has spaces around it.
    """
    padded = pc.binary_join_element_wise(" ", pc.fill_null(pc.utf8_lower(texts), ""), " " * (GRAM_BYTES - 1), "")
    for first, data, offsets in text_blocks(padded):
        data = _LETTERS[data].astype(np.uint32)
        grams = np.zeros(len(data) - GRAM_BYTES + 1, np.uint32)
        for i in range(GRAM_BYTES):
            grams |= data[i : i + len(grams)] << np.uint32(8 * i)
        inside = np.ones(len(data), bool)
        for i in range(1, GRAM_BYTES):
            inside[offsets[1:] - i] = False
        yield first, grams[inside[: len(grams)]], offsets - np.arange(len(offsets)) * (GRAM_BYTES - 1)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    spread = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((spread >> np.uint64(20 * i)) & np.uint64((1 << SLOTS_LOG2) - 1)).astype(np.int64) for i in range(PROBES)]


def _bit(masks: np.ndarray, language: int) -> np.ndarray:
    return (masks >> np.uint64(language % MASK_BITS)).astype(np.int64) & 1


@dataclass
class LanguageFilters:
    """Languages by name, and their bits: a row of slots for each ``MASK_BITS`` languages."""

    languages: list[str]
    masks: np.ndarray

    @cached_property
    def chance(self) -> np.ndarray:
        """For each language, how often a sequence that it lacks still hits."""
        return np.array([np.mean(_bit(self.masks[i // MASK_BITS], i)) ** PROBES for i in range(len(self.languages))])

    def shares(self, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text and language, the share of sequences that the language has, without chance hits."""
        counts = np.empty((len(bounds) - 1, len(self.languages)))
        slots = _slots(grams)
        for i in range(len(self.languages)):
            if i % MASK_BITS == 0:
                found = np.bitwise_and.reduce([self.masks[i // MASK_BITS][x] for x in slots])
            counts[:, i] = np.add.reduceat(_bit(found, i), bounds[:-1])
        return np.clip((counts / np.diff(bounds)[:, None] - self.chance) / np.maximum(1 - self.chance, 1e-9), 0, 1)


def fit_language_filters(labelled: DataFrame, per_language: int = 2000, least_rate: float = 5e-5, least_share: float = 0.2) -> LanguageFilters:
    """Filters for the languages in ``labelled(text, lang)``, from about ``per_language`` documents of each, picked by a hash.

    A language has a sequence that makes up ``least_rate`` of its own and whose
    rate there is ``least_share`` of that in any other language: rarer ones come
    from mislabelled or mixed texts. Rows without text or language don't count;
    without any others, no language is learnt.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # a row for each language
    if not sizes:
        return LanguageFilters([], np.zeros((0, 1 << SLOTS_LOG2), np.uint64))
    of_language = lambda numbers: F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col("lang")]
    picked = F.pmod(F.xxhash64("text"), of_language(sizes)) < per_language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            codes = langs.indices.to_numpy()
            for first, grams, bounds in _gram_blocks(batch["text"]):
                owner = np.repeat(codes[first : first + len(bounds) - 1], np.diff(bounds))
                keys, n = np.unique((owner.astype(np.uint64) << np.uint64(32)) | grams, return_counts=True)
                yield pa.record_batch(
                    {"lang": langs.dictionary.take(pa.array(keys >> np.uint64(32))), "gram": pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), "n": pa.array(n)}
                )

    counts = labelled.where(picked).mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    common: pd.DataFrame = counts.select("lang", "gram", (F.col("n") / of_language(totals)).alias("rate")).where(F.col("rate") >= least_rate).toPandas()  # under 1 / least_rate rows a language
    common = common[common["rate"] >= least_share * common.groupby("gram")["rate"].transform("max")]
    languages = sorted(sizes)
    masks = np.zeros((-(-len(languages) // MASK_BITS), 1 << SLOTS_LOG2), np.uint64)
    for i, lang in enumerate(languages):
        for slots in _slots(common.loc[common["lang"] == lang, "gram"].to_numpy(np.uint64)):
            masks[i // MASK_BITS, slots] |= np.uint64(1 << i % MASK_BITS)
    return LanguageFilters(languages, masks)


def predict_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs(text, ...)`` with ``lang_pred`` and ``score``, which replace columns of those names.

    ``score``, from 0 to 1, is the share of the text's letter sequences that the
    language has. A null text, and one without any letter, gives ``und`` and 0,
    as does every text if no language was learnt.
    Ties go to the first language by name. Other columns stay.
    """
    docs = docs.drop("lang_pred", "score")
    if not filters.languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # 8 bytes for each of 2**SLOTS_LOG2 slots and 64 languages
    names = np.array(filters.languages, object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worded = pc.fill_null(pc.match_substring_regex(batch["text"], r"\p{L}"), False)
            best, score = [], []
            for _, grams, bounds in _gram_blocks(batch["text"]):
                shares = shared.value.shares(grams, bounds)
                best.append(shares.argmax(axis=1)), score.append(shares.max(axis=1))
            best, score = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (best, score))
            yield batch.append_column("lang_pred", pc.if_else(worded, pa.array(names[best], pa.string()), "und")).append_column(
                "score", pc.if_else(worded, pa.array(score, pa.float64()), 0.0)
            )

    return docs.mapInArrow(predict, StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
