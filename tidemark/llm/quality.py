"""A quality classifier that learns from whole-document labels which passages matter.

A document is a bag of passages. Each passage is encoded from its characters and words; a gated attention
layer learns, from document labels alone, how much each counts; the weighted mean of the encoded passages is
scored. Training takes a bounded sample of labelled documents; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.common import table
from tidemark.llm.words import Words, pieces

PASSAGE_WORDS = 64
#: Kinds of bytes: lower case, upper case, digit, blank, line end, sentence mark, other ASCII, beyond ASCII.
KIND = np.full(256, 6, np.uint16)
for kind, members in enumerate([range(97, 123), range(65, 91), range(48, 58), (9, 32), (10, 11, 12, 13), b".,;:?!'-", (), range(128, 256)]):
    KIND[list(members)] = kind
FEATURES = 8 * 8 + 4


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage of 64 words, and the first passage of each text (one more for the end).

    Shares of each pair of neighbouring kinds of bytes, shares of distinct and of just repeated words, mean word
    length, and size. A text without words has one passage of zeros.
    """
    words = Words(column)
    count = np.diff(words.first)
    each = np.maximum(1, -(-count // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(each)])
    of = np.repeat(first[:-1], count) + (np.arange(len(words.start)) - np.repeat(words.first[:-1], count)) // PASSAGE_WORDS
    total = first[-1]
    size = np.maximum(1, np.bincount(of, minlength=total))

    span = np.diff(words.start, append=len(words.data))
    last = words.first[1:][count > 0] - 1
    span[last] = words.end[last] - words.start[last]  # not into the next text
    at = np.flatnonzero(np.diff(of, prepend=-1))
    length = np.add.reduceat(span, at) if len(at) else span
    kinds = KIND[words.data]
    pair = np.concatenate([kinds[:-1] * 8 + kinds[1:], kinds[-1:] * 9])
    inside = np.repeat(words.start[at] - np.concatenate([[0], np.cumsum(length)[:-1]])[: len(at)], length) + np.arange(length.sum())
    pairs = np.bincount(np.repeat(of[at], length) * 64 + pair[inside], minlength=total * 64).reshape(total, 64)

    hashes = words.hashes()
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    order = np.lexsort((hashes, of))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
    own = lambda values: np.bincount(of, values, minlength=total) / size
    distinct = np.bincount(of[order], new, minlength=total) / size
    rest = np.stack([distinct, own(again), own(words.end - words.start) / 10, np.log1p(np.bincount(of, minlength=total)) / 4], axis=1)
    return np.hstack([pairs / np.maximum(1, pairs.sum(1, keepdims=True)), rest]).astype(np.float32), first


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionPooling:
    """Gated attention over the passages of each document, with its gradients."""

    def __init__(self, inputs: int, width: int = 24, gate: int = 12, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.mean, self.spread = np.zeros(inputs), np.ones(inputs)
        shapes = {"encode": (inputs, width), "shift": (width,), "look": (width, gate), "gate": (width, gate), "attend": (gate,), "score": (width,), "base": (1,)}
        self.w = {k: draw.normal(0, s[0] ** -0.5, s) if k not in ("shift", "base") else np.zeros(s) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, count = self.w, np.diff(first)
        h = np.tanh((x - self.mean) / self.spread @ w["encode"] + w["shift"])
        look, gate = np.tanh(h @ w["look"]), sigmoid(h @ w["gate"])
        logit = (look * gate) @ w["attend"]
        weight = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first[:-1]), count))
        weight /= np.repeat(np.add.reduceat(weight, first[:-1]), count)
        pooled = np.add.reduceat(weight[:, None] * h, first[:-1])
        return {"h": h, "look": look, "gate": gate, "weight": weight, "pooled": pooled, "score": sigmoid(pooled @ w["score"] + w["base"])}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        w, count, f = self.w, np.diff(first), self.forward(x, first)
        error = (f["score"] - label) / len(label)
        toward = np.repeat(error, count)[:, None] * w["score"]
        gain = (toward * f["h"]).sum(1)
        logit = f["weight"] * (gain - np.repeat(np.add.reduceat(f["weight"] * gain, first[:-1]), count))
        look = logit[:, None] * w["attend"] * f["gate"] * (1 - f["look"] ** 2)
        gate = logit[:, None] * w["attend"] * f["look"] * f["gate"] * (1 - f["gate"])
        inner = (toward * f["weight"][:, None] + look @ w["look"].T + gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": ((x - self.mean) / self.spread).T @ inner, "shift": inner.sum(0), "look": f["h"].T @ look, "gate": f["h"].T @ gate,
            "attend": (f["look"] * f["gate"]).T @ logit, "score": f["pooled"].T @ error, "base": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 800, batch: int = 256, rate: float = 0.01, decay: float = 1e-3) -> AttentionPooling:
        """Adam on the log loss over random batches of documents."""
        every = np.concatenate(bags)
        self.mean, self.spread = every.mean(0), every.std(0) + 0.01
        draw, m, v = np.random.default_rng(2), {k: 0.0 for k in self.w}, {k: 0.0 for k in self.w}
        for t in range(1, steps + 1):
            chosen = draw.integers(0, len(bags), min(batch, len(bags)))
            first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in chosen])])
            for k, g in self.gradients(np.concatenate([bags[i] for i in chosen]), first, labels[chosen]).items():
                g = g + decay * self.w[k] * (self.w[k].ndim > 1)
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                self.w[k] = self.w[k] - rate * (1 - t / steps) * (m[k] / (1 - 0.9**t)) / (np.sqrt(v[k] / (1 - 0.999**t)) + 1e-8)
        return self


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that is never trained on; a null doc_id isn't in it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def bags_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All passages of each labelled document, as bytes: training data."""
    for batch in pieces(batches):
        x, first = passages(batch.column("text"))
        bags = [x[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(bags, pa.binary())], ["doc_id", "label", "bag"])


def trained(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> AttentionPooling | None:
    """A classifier fitted on the whole texts of about ``sample`` labelled documents at most, none of them held out; None without any.

    ``labels``: doc_id, quality. The sample depends on the doc_ids alone. Rows with a null are left out; of labels for
    one doc_id the highest counts.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    share = min(1.0, sample / max(1, usable.count()))
    usable = usable.where(F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 < share)
    rows = docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id").mapInArrow(bags_of, "doc_id long, label double, bag binary").toPandas().sort_values(["doc_id", "bag"])
    if rows.empty:
        return None
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows["bag"]]
    return AttentionPooling(FEATURES).fit(bags, rows["label"].to_numpy())


def scored(docs: DataFrame, model: AttentionPooling | None) -> DataFrame:
    """``docs`` in a struct column ``row``, with ``score`` between 0 and 1. Null texts are scored as empty; without a model all are 0.5."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            score = model.forward(*passages(batch.column("text")))["score"] if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(score, pa.float64())], ["row", "score"])

    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), docs["text"])
    return rows.mapInArrow(work, StructType([rows.schema["row"], StructField("score", DoubleType())]))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that score below ``threshold``, all columns unchanged."""
    return scored(docs, trained(docs, labels)).where(F.col("score") >= threshold).select("row.*")


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's quality score and the class that it gives."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scores = scored(docs.select("doc_id", "text"), trained(docs, table(spark, folder, "labels"))).select("row.doc_id", "score")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
