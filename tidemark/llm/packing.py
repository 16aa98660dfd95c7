"""Packing tokenised documents into sequences of fixed length, shortest pack first.

A document longer than a sequence is cut into full sequences and a rest. The rests are packed by
their histogram of lengths, which has at most one entry per length however many documents there
are: lengths are placed longest first, each into the pack with the most room, and packs
that hold the same lengths are one pattern with a count. Each piece then finds its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import compress, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table
from tidemark.llm.words import byte_alphabet, pieces

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, slice int, nth long"
#: Words whose ids a task remembers at a time.
KNOWN_WORDS = 1_000_000
#: Words that need no normalisation but lower case, and the parts into which tokenizers with word ends divide them.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\n]+")
#: Made-up words that show whether a tokenizer treats plain words so.
SAMPLE = "It's 1st-rate; WE'LL (re)use 'd'Été' ÀÖß-Übung, can't... x_y=42%"


class Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class WordEncoder:
    """Token ids of texts by a tokenizer that never joins characters across white space, each word encoded once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()
        # The same vocabulary for a library that encodes several times faster: a zero byte stands for the end of a part.
        end, alphabet = self.tokenizer.model.end_of_word_suffix or "\n", byte_alphabet()
        names = {(t.removesuffix(end), t.endswith(end)): i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        ranks = {bytes(alphabet[c] for c in t) + b"\0" * ends: i for (t, ends), i in names.items() if alphabet.keys() >= {*t}}
        self.quick = tiktoken.Encoding("words", pat_str=r"\n|[^\n\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.newline, sample = ranks[b"\n"], SAMPLE.split()
        self.fits = all(np.array_equal(x, y) for x, y in zip(self.plain_ids(sample), self.other_ids(sample), strict=True))

    def forget(self) -> None:
        self.number = Numbers()
        self.ids, self.first, self.count = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words, one after the other, and how many each has."""
        marked = PARTS.sub("\\g<0>\0", "\n".join([*words, ""]).lower())
        ids = np.array(self.quick.encode_ordinary(marked), np.uint32)
        ends = np.flatnonzero(ids == self.newline)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def other_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``plain_ids`` for any words, a thousand to a call; the tokens' offsets tell whose they are."""
        ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for i in range(0, len(words), 1000):
            some = words[i : i + 1000]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.cumsum([0, *(len(x) + 1 for x in some)])
            counts.append(np.diff(np.searchsorted([a for a, _ in found.offsets], begins)))
            ids.append(np.array(found.ids, np.uint32))
        return np.concatenate(ids), np.concatenate(counts)

    def learn(self, words: list[bytes]) -> None:
        """Encode and number new words."""
        texts = [w.decode() for w in words]
        plain = np.array([self.fits and PLAIN.fullmatch(t) is not None and "<|" not in t for t in texts], bool)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        of_plain, of_others = self.plain_ids([*compress(texts, plain)]), self.other_ids([*compress(texts, ~plain)])
        count, begin = np.concatenate([of_plain[1], of_others[1]]), np.empty((2, len(texts)), np.int64)
        begin[:, order] = np.cumsum(count) - count + len(self.ids), count
        self.first, self.count = np.concatenate([self.first, begin[0]]), np.concatenate([self.count, begin[1]])
        self.ids = np.concatenate([self.ids, of_plain[0], of_others[0]])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column's texts, one after the other, and where each text's begin (one more for the end)."""
        if len(self.number) > KNOWN_WORDS:
            self.forget()
        words = pc.ascii_split_whitespace(column.fill_null(""))
        found = words.flatten().dictionary_encode()
        known = len(self.number)
        number = np.fromiter(map(self.number.__getitem__, found.dictionary.cast(pa.binary()).to_numpy(False)), np.int64, len(found.dictionary))
        self.learn([*islice(self.number, known, None)])
        number, first = number[found.indices.to_numpy()], words.offsets.to_numpy() - words.offsets[0].as_py()
        begin, count = self.first[number], self.count[number]
        ends = np.concatenate([[0], np.cumsum(count)])
        return self.ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], count)], ends[first]


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker: what it learned in one task serves the next."""
    return WordEncoder(path)


def cut_pieces(tokenizer: str, size: int, end_id: int):
    """A task that turns documents into pieces of at most ``size`` ids, numbered per length within the task."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = word_encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in pieces(batches):
            ids, first = encoder.encode(batch.column("text"))
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1], first[1:], strict=True):
                whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(whole), size):
                    part = whole[start : start + size]
                    rows.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), len(whole), task, seen[len(part)]))
                    seen[len(part)] += 1
            columns = zip(*rows, strict=True)
            kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [c.split()[0] for c in PIECE.split(", ")])

    return work


def shortest_pack_first(histogram: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Patterns (count, lengths) that pack every length of the histogram into packs of ``size``."""
    room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            widest = max((r for r, packs in room.items() if packs), default=0)
            if widest < length:
                # As many of this length together as fit, then the rest in one more pack.
                each = size // length
                if left >= each:
                    room[size - each * length].append((left // each, [length] * each))
                if left % each:
                    room[size - left % each * length].append((1, [length] * (left % each)))
                break
            count, lengths = room[widest].pop()
            # A pack takes several of this length at once where they fit.
            each = min(widest // length, -(-left // count))
            used = min(count, left // each)
            room[widest - each * length].append((used, lengths + [length] * each))
            if used < count:
                room[widest].append((count - used, lengths))
            left -= used * each
    return [pack for packs in room.values() for pack in packs]


def places(patterns: list[tuple[int, list[int]]], first_sequence: int) -> pd.DataFrame:
    """For each length the ranges of ranks and where they go: length, rank, sequence, offset; sorted."""
    rows, taken = [], Counter()
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], first_sequence, offset))
            taken[length] += count
            offset += length
        first_sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64").sort_values(["length", "rank"], ignore_index=True)


def packed(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Where each piece of each row of ``docs`` (doc_id, text) goes.

    Returns doc_id, start (ids of the document before the piece), length, ids_crc32 (of the piece's ids as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset. A document is its
    text's ids by the ``tokenizer`` file, then ``end_id``; null and empty texts are ``end_id`` alone. The tokenizer
    must not join characters across white space. Repeated rows are packed each; no rows give no rows.
    """
    parts = stored(docs.select("doc_id", "text").mapInArrow(cut_pieces(tokenizer, size, end_id), PIECE), "pieces")
    counts = parts.groupBy("length", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ranked = parts.join(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), ["length", "slice"]).withColumn("rank", F.col("before") + F.col("nth"))

    histogram = {r.length: r.n for r in parts.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most ``size`` rows
    full = histogram.pop(size, 0)
    plan = places([(full, [size])] * bool(full) + shortest_pack_first(histogram, size), 0)
    begins = plan["length"].to_numpy() << 40 | plan["rank"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = plan.iloc[np.searchsorted(begins, length.to_numpy() << 40 | rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": found["sequence"].to_numpy() + rank.to_numpy() - found["rank"].to_numpy(), "offset": found["offset"].to_numpy()})

    return ranked.withColumn("place", place("length", "rank")).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document packed into sequences of 4096 tokens; the tokenizer file lies in TOKENIZER_DIR unless given."""
    return packed(table(spark, folder, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
