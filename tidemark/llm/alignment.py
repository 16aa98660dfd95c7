"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Each text is tokenised whole by both, and its tokens' bytes are compared with the text. Where tokens of both end together and both
next ones begin with a space, the text is cut: what lies between two such anchors is a window, mostly one word. How a window's tokens align
depends on its ids alone, so each different pair of id tuples is aligned once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table
from tidemark.llm.packing import Numbers
from tidemark.llm.words import byte_alphabet, pieces

#: Texts are tokenised in parts of about this many characters, cut only where no token can reach across.
PART = 1 << 15
SAFE = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")
#: Ids of all windows that a task remembers, and pairs of ids whose counts a task looks up at a time.
KNOWN_IDS = 4_000_000
PAIRS = 2_000_000
#: How byte-level tokenizers of this kind part a text before they merge bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROW = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def parts(text: str) -> list[str]:
    """The text, which begins with a space, in parts that begin with a space."""
    found, start = [], 0
    while len(text) - start > PART and (cut := SAFE.search(text, start + PART)):
        found.append(text[start : cut.start()])
        start = cut.start()
    return [*found, text[start:]]


class Vocabulary:
    """The bytes of a tokenizer's tokens, by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.length = np.array([len(t) for t in tokens])
        self.spaced = np.array([t.startswith(b" ") for t in tokens])


class Aligner:
    """Two tokenizers, and the windows that they have aligned so far."""

    def __init__(self, first: str, second: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        alphabet = byte_alphabet()
        vocabulary = Tokenizer.from_file(first).get_vocab(with_added_tokens=False).items()
        own = {bytes(alphabet[c] for c in t): i for t, i in vocabulary if alphabet.keys() >= {*t}}
        # The same vocabulary and merges, in a library that encodes several times faster.
        self.first = tiktoken.Encoding("first", pat_str=PARTS, mergeable_ranks=own, special_tokens={})
        self.second = SentencePieceProcessor(model_file=second)
        piece = lambda i: bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i) else self.second.id_to_piece(i).replace("▁", " ").encode()
        names = {i: t for t, i in own.items()}
        self.a = Vocabulary([names.get(i, b"") for i in range(max(names) + 1)])
        self.b = Vocabulary([piece(i) for i in range(self.second.get_piece_size())])
        self.names = [f"{i}{sign}" for tokens, signs in ((self.a.tokens, ",|"), (self.b.tokens, ",;")) for i in range(len(tokens)) for sign in signs]
        self.forget()

    def forget(self) -> None:
        self.number, self.texts, self.known = Numbers(), [], 0
        self.pairs, self.first_pair, self.groups = np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0, np.int64)

    def tokenised(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both tokenizers' ids of each text with a space before it; none if their bytes aren't the text's."""
        cut = [parts(f" {t}") if t else [] for t in texts]
        second = iter(self.second.encode([p[1:] for own in cut for p in own], num_threads=1))
        found, none = [], np.empty(0, np.int32)
        for text, own in zip(texts, cut, strict=True):
            a = [i for p in own for i in self.first.encode_ordinary(p)]
            b = [i for ids in islice(second, len(own)) for i in ids]
            whole = f" {text}".encode()
            same = a and b and b"".join(map(self.a.tokens.__getitem__, a)) == whole == b"".join(map(self.b.tokens.__getitem__, b))
            found.append((np.array(a, np.int32), np.array(b, np.int32)) if same else (none, none))
        return found

    def align(self, windows: list[tuple[bytes, bytes]]) -> None:
        """Align new windows: their groups as text, their number of groups, and their pairs of overlapping tokens."""
        a, b = (np.frombuffer(b"".join(w[k] for w in windows), np.int32) for k in range(2))
        end_a, end_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        last = end_a[np.cumsum([len(w[0]) // 4 for w in windows]) - 1]
        # Between two neighbouring ends, of either tokenizer, lies the overlap of exactly one pair.
        ends = np.sort(np.concatenate([end_a, end_b]), kind="stable")
        twice = np.append(ends[1:] == ends[:-1], False)
        shared, ends = ends[twice], ends[~twice]
        pairs = a[np.searchsorted(end_a, ends)].astype(np.int64) * len(self.b.tokens) + b[np.searchsorted(end_b, ends)]
        # The ids of a group's tokens of the first tokenizer come before those of the second, each with the sign after it.
        of_a, of_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.searchsorted(of_b, of_a)] = 2 * a + (np.diff(of_a, append=-1) != 0)
        written[np.arange(len(b)) + np.searchsorted(of_a, of_b, "right")] = 2 * (b + len(self.a.tokens)) + (np.diff(of_b, append=-1) != 0)
        written = [*map(self.names.__getitem__, written.tolist())]
        self.texts += ["".join(x) for x in cut_at(written, np.cumsum([len(w[0]) + len(w[1]) for w in windows]) // 4)]
        up_to = np.searchsorted(shared, last, "right")
        self.groups = np.append(self.groups, np.diff(up_to, prepend=0))
        self.pairs = np.append(self.pairs, pairs)
        self.first_pair = np.append(self.first_pair, self.first_pair[-1] + np.searchsorted(ends, last, "right"))
        self.known += len(a) + len(b)

    def aligned(self, texts: list[str]) -> dict[str, np.ndarray | list[str]]:
        """For each text its numbers of tokens, groups and links, its groups' digest, and its different pairs with their times."""
        if self.known > KNOWN_IDS:
            self.forget()
        ids = self.tokenised(texts)
        n = [np.array([len(x[k]) for x in ids]) for k in range(2)]
        a, b = (np.concatenate([x[k] for x in ids]) for k in range(2))
        end_a, end_b = np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])
        # Anchors, as the numbers of tokens up to them: the ends of texts, and shared ends before two tokens that begin with a space.
        at_b = np.searchsorted(end_b, end_a) + 1
        at_a = np.flatnonzero(np.append(end_b, -1)[at_b - 1] == end_a) + 1
        at_b = at_b[at_a - 1]
        anchor = self.a.spaced[np.append(a, 0)[at_a]] & self.b.spaced[np.append(b, 0)[at_b]] | np.isin(at_a, np.cumsum(n[0]))
        at_a, at_b = at_a[anchor], at_b[anchor]

        known = len(self.number)
        cuts = [zip([0, *(4 * at[:-1]).tolist()], (4 * at).tolist(), strict=False) for at in (at_a, at_b)]
        bytes_a, bytes_b = a.tobytes(), b.tobytes()
        window = np.fromiter((self.number[bytes_a[i:j], bytes_b[k:m]] for (i, j), (k, m) in zip(*cuts, strict=True)), np.int64, len(at_a))
        if len(self.number) > known:
            self.align([*islice(self.number, known, None)])

        first = np.concatenate([[0], np.searchsorted(at_a, np.cumsum(n[0]), "right")])
        text_of = self.texts.__getitem__
        digests = [hashlib.sha256("".join(map(text_of, own))[:-1].encode()).hexdigest() if own else "" for own in cut_at(window.tolist(), first[1:])]
        begin, links = self.first_pair[window], self.first_pair[window + 1] - self.first_pair[window]
        of = np.repeat(np.arange(len(texts)), np.diff(first))
        pairs = self.pairs[np.repeat(begin - (np.cumsum(links) - links), links) + np.arange(links.sum())]
        of_pair = np.repeat(of, links)
        order = np.lexsort((pairs, of_pair))
        pairs, of_pair = pairs[order], of_pair[order]
        new = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(of_pair, prepend=-1) != 0))
        count = lambda values: np.bincount(of, values, len(texts)).astype(np.int64)
        return {
            "n_a": n[0], "n_b": n[1], "n_groups": count(self.groups[window]), "n_links": count(links), "groups_sha256": digests,
            "pairs": pairs[new], "times": np.diff(new, append=len(pairs)).astype(np.int32), "ends": np.searchsorted(of_pair[new], np.arange(len(texts) + 1)),
        }


def cut_at(items: list, ends: np.ndarray) -> list[list]:
    """``items`` in runs that end before each of ``ends``."""
    return [items[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=False)]


@cache
def aligner(first: str, second: str) -> Aligner:
    """One aligner per Python worker: the windows of one task serve the next."""
    return Aligner(first, second)


def aligned_texts(first: str, second: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(first, second)
        for batch in pieces(batches):
            found = both.aligned([text or "" for text in batch.column("text").to_pylist()])
            ends = pa.array(found.pop("ends").astype(np.int32))
            lists = {c: pa.ListArray.from_arrays(ends, pa.array(found.pop(c))) for c in ("pairs", "times")}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{c: pa.array(x) for c, x in found.items()}, **lists})

    return work


def looked_up(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Adds to each document what its links find in a sorted part of all pairs."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, ends = batch.column("pairs"), batch.column("pairs").offsets.to_numpy()
            values, times = own.values.to_numpy()[ends[0] : ends[-1]], batch.column("times").flatten().to_numpy().astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, values), len(pairs) - 1)
            times = times * (pairs[at] == values)
            total = lambda x: pa.array(np.diff(np.concatenate([[0], np.cumsum(x)])[ends - ends[0]]))
            for name, more in (("n_best", total(times * best[at])), ("count_sum", total(times * counts[at]))):
                place = batch.schema.get_field_index(name)
                batch = batch.set_column(place, name, pa.array(batch.column(name).to_numpy() + more.to_numpy()))
            yield batch

    return work


def aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How the tokens of each row of ``docs`` (doc_id, text) align between two tokenizers.

    ``first`` is the file of a byte-level tokenizer, ``second`` that of a piece tokenizer that puts a space before each text; the first gets
    that space too. Returns doc_id, n_a and n_b (tokens), n_groups (stretches between neighbouring ends that both share), n_links
    (pairs of tokens that overlap), groups_sha256 (of all groups' ids, as ``a1,a2|b1;a3|b2``), n_best (links with a pair that is
    the most frequent one of its second id in all documents, ties included) and count_sum (the sum of the links' counts in all documents).

    Null and empty texts, and texts that a tokenizer changes, have zeros and an empty digest. Repeated rows count each; no rows give no rows.
    Different pairs are bounded by the vocabularies, not by the corpus; they are looked up PAIRS at a time.
    """
    rows = stored(docs.select("doc_id", "text").mapInArrow(aligned_texts(first, second), ROW), "aligned")
    links = rows.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count"))
    size = aligner(first, second).second.get_piece_size()
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % size))
    links = stored(links.withColumn("best", F.col("count") == highest), "pairs")
    turns = max(1, -(-links.count() // PAIRS))
    rows = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for turn in range(turns):
        part = links.where(F.pmod(F.xxhash64("pair"), F.lit(turns)) == turn).toPandas().sort_values("pair")
        if len(part):
            rows = rows.mapInArrow(looked_up(*(part[c].to_numpy() for c in ("pair", "count", "best"))), rows.schema)
        if turn + 1 < turns:
            rows = stored(rows, "aligned")
    return rows.drop("pairs", "times")


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's alignment between the byte-level and the piece tokenizer in the folder ``tokenizers``, TOKENIZER_DIR unless given."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return aligned(table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
