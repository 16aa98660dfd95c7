"""Removal of long passages that stand elsewhere too, by suffix trees over parts of the corpus.

Every position begins a suffix, and equal windows of ``size`` words are suffixes that share a node of that depth in the
corpus's suffix tree. The tree is built in parts that fit into memory:

1. Anchors. In each window the 8-word sequence with the smallest hash is its anchor. Equal windows have equal anchors
   at equal places, so windows are divided among anchors, about 14 to each, and only anchors that occur more than
   once can own a repeat. A bitmap of fixed size marks these.
2. Subtrees. The word codes around each marked anchor go to the part of the tree that holds the anchor. There the suffixes are
   sorted, which lists the subtree's leaves in order; neighbours that agree in ``size`` words hang below one deep node. Codes
   are short, so a 64-bit hash of the whole words of each window goes along, and has to agree too.
   An anchor with more suffixes than a part may hold, as at the edges of a passage that many documents quote amid words of their
   own, is divided further: its suffixes are dealt by their whole first ``size`` words and only counted.
3. The repeated windows return to their documents, whose words they cover.

Copies of a passage are merged before they are sent, so a passage that a third of all documents share
arrives once from each group of documents that a task reads together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import content_key, marked_bits, stored, table
from tidemark.llm.words import Words, mix, pieces, powers, runs, text_bytes

ANCHOR = 8
#: Suffixes that a part of the tree holds at a time, about. Anchors with more are divided.
PART = 300_000
SPAN = "key_a long, key_b long, start long, anchor long, span long, n long, codes binary, windows binary"


def owned_windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: text, anchor hash, first window and number of windows."""
    none = np.empty(0, np.int64)
    grams = runs(hashes, ANCHOR)
    if len(hashes) < size:
        return none, none.view(np.uint64), none, none
    # The low bits hold the position: the leftmost of equal hashes wins, in every window alike.
    low = np.uint64((1 << 26) - 1)
    least, width, wanted = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, size - ANCHOR + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    anchor = (least & low).astype(np.int64)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    start = np.flatnonzero(text[: len(anchor)] == text[size - 1 :])  # windows within one text
    anchor, text = anchor[start], text[start]
    head = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    return text[head], grams[anchor[head]], start[head], np.diff(head, append=len(start))


def all_anchors(size: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = Words(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(owned_windows(words, words.hashes(), size)[1].view(np.int64))], ["anchor"])

    return work


def spans(size: int, marked: np.ndarray):
    """The words of all windows of each marked anchor, as 16-bit codes, and the windows' hashes; ``n`` counts alike ones, at the first of them."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=4 << 20):  # large, to meet many copies
            words = Words(batch.column("text"))
            hashes = words.hashes()
            text, anchor, start, count = owned_windows(words, hashes, size)
            bit = anchor % np.uint64(len(marked) * 64)
            chosen = np.flatnonzero(marked[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
            text, anchor, start, length = text[chosen], anchor[chosen], start[chosen], count[chosen] + size - 1
            if not len(chosen):
                continue
            begin = np.cumsum(length) - length
            place = np.arange(length.sum()) - np.repeat(begin, length)
            span = mix(np.add.reduceat(hashes[place + np.repeat(start, length)] * powers(1 << 20)[0][place], begin)) + length.astype(np.uint64)
            _, first, n = np.unique(span, return_index=True, return_counts=True)
            copies = np.zeros(len(span), np.int64)
            copies[first] = n
            sent = np.repeat(copies > 0, length)
            codes = (hashes >> np.uint64(48)).astype(np.uint16)[(place + np.repeat(start, length))[sent]]
            inside = sent & (place < np.repeat(length - size + 1, length))
            windows = runs(hashes, size)[(place + np.repeat(start, length))[inside]]
            binary = []
            for values, numbers in ((codes, length), (windows, length - size + 1)):
                ends = np.concatenate([[0], np.cumsum(np.where(copies > 0, values.itemsize * numbers, 0))]).astype(np.int32)
                binary.append(pa.Array.from_buffers(pa.binary(), len(span), [None, pa.py_buffer(ends), pa.py_buffer(values)]))
            keys = [batch.column(k).take(pa.array(text)) for k in ("key_a", "key_b")]
            numbers = [pa.array(x.view(np.int64)) for x in (start - words.first[text], anchor, span, copies)]
            yield pa.RecordBatch.from_arrays([*keys, *numbers, *binary], [c.split()[0] for c in SPAN.split(", ")])

    return work


def deep_nodes(codes: np.ndarray, begin: np.ndarray, count: np.ndarray, windows: np.ndarray, size: int) -> np.ndarray:
    """Which suffixes share their first ``size`` words with another.

    Suffixes: ``count`` positions from each ``begin`` in ``codes``. ``windows`` has the hash of each one's first ``size`` words.
    """
    at = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
    suffixes = np.concatenate([np.lib.stride_tricks.sliding_window_view(codes, size)[at], windows.view(np.uint16).reshape(-1, 4)], axis=1)
    leaves = np.argsort(suffixes.view(f"V{2 * suffixes.shape[1]}").ravel())
    joined = (suffixes[leaves[1:]] == suffixes[leaves[:-1]]).all(axis=1)
    shared = np.zeros(len(at), bool)
    shared[leaves[1:][joined]] = shared[leaves[:-1][joined]] = True
    return shared


def subtrees(size: int):
    """Repeated stretches of each different span, from spans sorted by anchor: anchor, span, low, high (words)."""

    def repeated(part: pa.Table) -> pa.RecordBatch:
        part = part.combine_chunks()
        span, first, same = np.unique(part["span"].to_numpy(), return_index=True, return_inverse=True)
        copies = np.bincount(same, part["n"].to_numpy())
        data, offsets = text_bytes(part["codes"].chunk(0))
        begin, count = offsets[:-1][first] // 2, np.diff(offsets)[first] // 2 - size + 1
        of, place = np.repeat(np.arange(len(span)), count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        hashes, offsets = text_bytes(part["windows"].chunk(0))
        windows = hashes.view(np.uint64)[(offsets[:-1][first] // 8)[of] + place]
        shared = deep_nodes(data.view(np.uint16), begin, count, windows, size) | np.repeat(copies > 1, count)
        of, place = of[shared], place[shared]
        head = np.flatnonzero((np.diff(place, prepend=-2) != 1) | (np.diff(of, prepend=-1) != 0))
        last = np.append(head[1:], len(place))[: len(head)] - 1
        columns = [part["anchor"].to_numpy()[first][of[head]], span[of[head]], place[head], place[last] + size]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "span", "low", "high"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, suffixes = [], 0
        for batch in batches:
            held.append(batch)
            suffixes += text_bytes(batch.column("codes"))[1][-1] // 2 - (size - 1) * len(batch)
            if suffixes >= PART:
                part = pa.Table.from_batches(held)
                anchor = part["anchor"].to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if cut:
                    yield repeated(part.slice(0, cut))
                    held, suffixes = part.slice(cut).to_batches(), 0
        if held:
            yield repeated(pa.Table.from_batches(held))

    return work


def whole_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of each span with the hash of all its words: anchor, span, low (its first word), window, n."""
    for batch in pieces(batches, "windows"):
        data, offsets = text_bytes(batch.column("windows"))
        count = np.diff(offsets) // 8
        of, low = np.repeat(np.arange(len(batch)), count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        anchor, span, n = (batch.column(c).take(pa.array(of)) for c in ("anchor", "span", "n"))
        yield pa.RecordBatch.from_arrays([anchor, span, pa.array(low), pa.array(data.view(np.int64)), n], ["anchor", "span", "low", "window", "n"])


def counted_stretches(spans: DataFrame, size: int) -> DataFrame:
    """What ``subtrees`` finds, for anchors with any number of spans: no task needs to hold the windows of one anchor.

    All windows of a span hold its anchor, so the repeated ones overlap and cover one stretch, from the first to the last.
    """
    windows = spans.mapInArrow(whole_windows, "anchor long, span long, low long, window long, n long")
    repeated = stored(windows.groupBy("anchor", "window").agg(F.sum("n").alias("n")).where("n > 1").select("anchor", "window"), "windows")
    return windows.join(repeated, ["anchor", "window"]).groupBy("anchor", "span").agg(F.min("low").alias("low"), (F.max("low") + size).alias("high"))


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text that no stretch covers, joined by single blanks."""
    for batch in pieces(batches):
        words = Words(batch.column("text"))
        data, start, end = words.data.tobytes(), words.start.tolist(), words.end.tolist()
        kept, removed = [], []
        for a, b, stretches in zip(words.first[:-1].tolist(), words.first[1:].tolist(), batch.column("stretches").to_pylist(), strict=True):
            covered = np.zeros(b - a, bool)
            for s in stretches or ():
                covered[s["low"] : s["high"]] = True
            stay = np.flatnonzero(~covered) + a if stretches else range(a, b)
            kept.append(b" ".join([data[start[i] : end[i]] for i in stay]).decode())
            removed.append(int(covered.sum()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame, size: int = 35, mark_bits: int = 26) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without the words that any repeated window of ``size`` words covers.

    Returns doc_id, n_words, n_removed and kept (the remaining words, joined by single blanks). A window is repeated if its words
    start anywhere else, in the same text too; all windows are judged on the input. Words are compared
    unchanged. Null and short texts keep all their words; copies of a text lose all, repeated rows too, if long enough.

    The bitmap of anchors has 2 ** ``mark_bits`` bits. A fuller bitmap lets more spans through, which costs
    time and never changes the result.
    """
    rows = docs.select("doc_id", "text", *content_key(docs["doc_id"], docs["text"]))
    often = rows.select("text").mapInArrow(all_anchors(size), "anchor long").groupBy("anchor").count().where("count > 1")
    marked = marked_bits(often, "anchor", 1 << mark_bits)

    found = stored(rows.select("text", "key_a", "key_b").mapInArrow(spans(size, marked), SPAN), "spans")
    different = found.where("n > 0").select("anchor", "span", "n", "codes", "windows")
    # A span has at most size - ANCHOR + 1 suffixes. At most one anchor in PART suffixes is crowded: a short list.
    crowded = stored(different.groupBy("anchor").count().where(F.col("count") * (size - ANCHOR + 1) > PART).select("anchor"), "crowded-anchors")
    divided = not crowded.isEmpty()
    whole = different.join(F.broadcast(crowded), "anchor", "left_anti") if divided else different
    stretches = whole.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(subtrees(size), "anchor long, span long, low long, high long")
    if divided:
        stretches = stretches.unionByName(counted_stretches(different.join(F.broadcast(crowded), "anchor", "left_semi"), size))
    stretch = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    per_text = found.select("key_a", "key_b", "start", "anchor", "span").join(stretches, ["anchor", "span"]).groupBy("key_a", "key_b").agg(F.collect_set(stretch).alias("stretches"))
    covered = rows.join(per_text, ["key_a", "key_b"], "left").select("doc_id", "text", "stretches")
    return covered.mapInArrow(cut_out, "doc_id long, n_words long, n_removed long, kept string")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts and the digest of what is left of it."""
    return without_repeats(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
