"""Language identification by one interpolated Kneser-Ney character model per language.

The models share sorted arrays of n-gram hashes, with a column of log probabilities for each language, so one
binary search looks an n-gram up in all of them. A text gets the language with the lowest cross-entropy
per character, and is marked as rejected if that is higher than nearly all known texts of the language have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import table
from tidemark.llm.words import pieces, text_bytes

#: Characters that an n-gram holds; with 16 bits each its 64-bit hash has no collisions.
ORDER = 4
BITS = np.uint64(16)
DISCOUNT = 0.75
BLANK = 32


@cache
def letters() -> np.ndarray:
    """For each code point its lower-case letter in 16 bits, or a blank if it isn't a letter."""
    return np.array([min(ord(chr(i).lower()[0]), 0xFFFF) if chr(i).isalpha() else BLANK for i in range(0x110000)], np.uint16)


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the n-gram that ends at each letter or gap of each text, and where each text's begin (one more for the end).

    Runs of anything but letters are one blank; blanks stand in front of each text. A text without letters has none.
    """
    data, offsets = text_bytes(column)
    codes = letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    first = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
    before = np.full(len(codes), BLANK, np.uint16)
    before[1:] = codes[:-1]
    before[first[:-1][first[:-1] < len(codes)]] = BLANK
    kept = np.flatnonzero((codes != BLANK) | (before != BLANK))
    first = np.searchsorted(kept, first)
    lead = ORDER - 1
    padded = np.insert(codes[kept], np.repeat(first[:-1], lead), BLANK).astype(np.uint64)
    gram = np.zeros(len(padded) - lead if len(padded) else 0, np.uint64)
    for i in range(ORDER):
        gram = gram << BITS | padded[i : i + len(gram)]
    real = np.ones(len(padded), bool)
    real[(first[:-1, None] + lead * np.arange(len(first) - 1)[:, None] + np.arange(lead)).ravel()] = False
    return gram[real[lead:]], first


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in the sorted ``keys`` each wanted hash is, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class LanguageModels:
    """Kneser-Ney models of several languages: for each order sorted hashes, log probabilities and log back-off weights."""

    def __init__(self, counts: pd.DataFrame):
        """``counts``: lang, gram, n."""
        self.langs = sorted(counts["lang"].unique())
        self.limit = np.full(len(self.langs), np.inf)
        of = counts["lang"].map({x: i for i, x in enumerate(self.langs)}).to_numpy()
        gram, n = counts["gram"].to_numpy().astype(np.uint64), counts["n"].to_numpy(float)
        levels = []
        for order in range(ORDER, 0, -1):
            levels.append((order, of, gram, n))
            # A shorter n-gram counts once for each different character in front of it.
            shorter = pd.DataFrame({"of": of, "gram": gram & np.uint64((1 << 16 * (order - 1)) - 1)}).value_counts().reset_index()
            of, gram, n = shorter["of"].to_numpy(), shorter["gram"].to_numpy(), shorter["count"].to_numpy(float)
        below = np.full((1, len(self.langs)), 1 / 0x10000)
        below_keys, self.levels = np.zeros(1, np.uint64), []
        for order, of, gram, n in reversed(levels):
            keys, contexts = np.unique(gram), np.unique(gram >> BITS)
            count, total, kinds = np.zeros((len(keys), len(self.langs))), np.zeros((len(contexts), len(self.langs))), np.zeros((len(contexts), len(self.langs)))
            count[np.searchsorted(keys, gram), of] = n
            np.add.at(total, (np.searchsorted(contexts, gram >> BITS), of), n)
            np.add.at(kinds, (np.searchsorted(contexts, gram >> BITS), of), 1)
            back = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            at = np.searchsorted(contexts, keys >> BITS)
            suffix = np.searchsorted(below_keys, keys & np.uint64((1 << 16 * (order - 1)) - 1))
            below = np.maximum(count - DISCOUNT, 0) / np.maximum(total[at], 1) + back[at] * below[suffix]
            below_keys = keys
            self.levels.append((keys, np.log(below), contexts, np.log(back)))

    def log_probability(self, gram: np.ndarray, order: int = ORDER) -> np.ndarray:
        """For each n-gram and language the log probability of its last character after the others."""
        if order == 0:
            return np.full((len(gram), len(self.langs)), -np.log(0x10000))
        keys, known, contexts, back = self.levels[order - 1]
        at, there = find(keys, gram)
        out = known[at]
        if not there.all():
            rest = gram[~there]
            at, there_too = find(contexts, rest >> BITS)
            out[~there] = np.where(there_too[:, None], back[at], 0) + self.log_probability(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        return out

    def entropies(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and the number of characters."""
        gram, first = ngrams(column)
        size, total = np.diff(first), np.zeros((len(first) - 1, len(self.langs)))
        some = size > 0
        if some.any():
            total[some] = np.add.reduceat(self.log_probability(gram), first[:-1][some])
        return -total / np.maximum(size, 1)[:, None], size


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that is never learned from; a null doc_id isn't in it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each n-gram by language, for some texts at a time."""
    for batch in pieces(batches):
        gram, first = ngrams(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        of = np.repeat(langs.indices.to_numpy(), np.diff(first))
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            keys, n = np.unique(gram[of == i], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])


def learned(docs: DataFrame, sample: int = 3000) -> LanguageModels | None:
    """Models from about ``sample`` documents of each language at most, a fifth of them kept to set the limits of rejection.

    ``docs``: doc_id, text, lang. Rows with a null and held-out documents are left out. None if there is nothing to learn from.
    """
    usable = docs.select("doc_id", "text", "lang").where("doc_id IS NOT NULL AND lang IS NOT NULL").where(~held_out(F.col("doc_id")))
    sizes = usable.groupBy("lang").agg(F.count("*").alias("rows"))
    draw = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    chosen = usable.where("text IS NOT NULL").join(F.broadcast(sizes), "lang").withColumn("draw", draw * F.col("rows") / sample).where("draw < 1").select("doc_id", "text", "lang")
    tuning = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(5)) == 0
    counts = chosen.where(~tuning).select("text", "lang").mapInArrow(count_ngrams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return None
    models = LanguageModels(counts)
    known = identified(chosen.where(tuning), models).where("lang = lang_pred").groupBy("lang").agg(F.percentile("entropy", F.lit(0.995)).alias("limit")).toPandas()
    for lang, limit in zip(known["lang"], known["limit"], strict=True):
        models.limit[models.langs.index(lang)] = limit * 1.05
    return models


def identified(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The language of each row of ``docs`` (doc_id, text, lang): doc_id, lang, lang_pred, score, entropy, rejected.

    lang is passed through, not used. ``score`` is the language's share of the likelihood over at most 50
    characters. Null texts and texts without a letter are ``und`` with score 0, as is all without models.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            if models:
                entropy, size = models.entropies(batch.column("text"))
                best = entropy.argmin(1)
                least = entropy[np.arange(len(best)), best]
                score = np.where(size > 0, 1 / np.exp((least[:, None] - entropy) * np.minimum(size, 50)[:, None]).sum(1), 0)
                lang = np.where(size > 0, np.array(models.langs, object)[best], "und")
                rejected = (size == 0) | (least > models.limit[best])
            else:
                lang, score, least, rejected = ["und"] * len(batch), np.zeros(len(batch)), np.zeros(len(batch)), np.ones(len(batch), bool)
            found = [pa.array(lang, pa.string()), pa.array(score), pa.array(least), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), *found], ["doc_id", "lang", "lang_pred", "score", "entropy", "rejected"])

    return docs.select("doc_id", "lang", "text").mapInArrow(work, "doc_id long, lang string, lang_pred string, score double, entropy double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as its text shows it."""
    docs = table(spark, folder, "documents")
    return identified(docs, learned(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
