"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Two sets with Jaccard similarity t or more share an n-gram among the first |x| - ceil(t |x|) + 1 of each, if all sets
are put in one order. The order here is rare first, so most of these prefixes meet nobody. Pairs that meet are
dropped by length, by the positions at which they meet, and by a bound on the overlap of what follows, before their sets are
compared, once per pair.

Links are wanted for the groups that they form, so not every pair of a group is compared. First each set meets
only the most central one of those that share an n-gram: the one with the fewest rare n-grams in front of it. Then all pairs are
compared that could still join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import keep_copies, marked_bits, row_key, stored, table
from tidemark.llm.words import Words, mix, pieces, runs

#: Counters of the table of n-gram frequencies. N-grams may share one, which only changes their order.
COUNTERS = 1 << 18
SLICE = 1 << 12
#: Parts by which the overlap of two sets is bounded, as a power of two, and the largest size of a part that is told apart.
PART_BITS = 5
PARTS = 1 << PART_BITS
FULL = 32767
#: Bits that mark the keys of wanted texts.
MARKS = 1 << 25
SET = "key_a long, key_b long, size int, set_a long, set_b long, prefix array<long>, parts array<short>, profile binary"
#: The last bits of an n-gram's hash that don't matter when it is looked for elsewhere, and the most bits that mark those found.
LOOSE = 24
MOST_MARKS = 1 << 30
#: Sets that are compared with one other set in one place. A set with more pairs is sent to several places.
NEIGHBOURS = 256


def ngram_hashes(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each n-gram with the number of its text. A text with fewer words has one, its whole sequence; A-Z are folded."""
    words = Words(column)
    hashes, count = words.hashes(fold=True), np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count)
    found, of = [runs(hashes, n)], [text[: max(0, len(text) - n + 1)]]
    inside = of[0] == text[n - 1 :]
    found[0], of[0] = found[0][inside], of[0][inside]
    for k in range(1, n):
        short = np.flatnonzero(count == k)
        found.append(mix(runs(hashes, k)[words.first[short]] + np.uint64(k)))
        of.append(short)
    return np.concatenate(found), np.concatenate(of)


def frequencies(n: int):
    """Counts of n-grams in this task's texts, in slices of the table of counters."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in pieces(batches):
            counts += np.bincount((ngram_hashes(batch.column("text"), n)[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTERS // SLICE)), pa.array([x.tobytes() for x in counts.reshape(-1, SLICE)], pa.binary())], ["slice", "counts"])

    return work


def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each slice's counts."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            total[i] = total.get(i, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["slice", "counts"])


def ordered_sets(n: int, percent: int, counts: np.ndarray):
    """Size, digest, prefix and parts of each text's set of n-grams."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            hashes, of = ngram_hashes(batch.column("text"), n)
            order = np.lexsort((hashes, counts[(hashes % np.uint64(COUNTERS)).astype(np.int64)], of))
            hashes, of = hashes[order], of[order]
            new = np.ones(len(of), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
            hashes, of = hashes[new], of[new]
            size = np.bincount(of, minlength=len(batch))
            first = np.cumsum(size) - size
            ahead = np.where(size > 0, size + (-percent * size // 100) + 1, 0)
            digest = [np.zeros(len(batch), np.uint64) for _ in range(2)]
            some = size > 0
            if some.any():
                for i, d in enumerate(digest):
                    d[some] = np.add.reduceat(mix(hashes + np.uint64(i + 1)), first[some])
            prefix = hashes[np.arange(len(hashes)) - np.repeat(first, size) < np.repeat(ahead, size)]
            parts = np.bincount(of * PARTS + (hashes >> np.uint64(64 - PART_BITS)).astype(np.int64), minlength=len(batch) * PARTS)
            # Finer parts for larger sets, about four n-grams to each, in a byte.
            bits = np.ceil(np.log2(np.maximum(size / 4, 1))).astype(np.uint64)
            ends = np.concatenate([[0], np.cumsum(1 << bits.astype(np.int64))])
            part = np.where(bits[of] > 0, hashes >> (np.uint64(64) - np.maximum(bits[of], np.uint64(1))), np.uint64(0)).astype(np.int64)
            profile = np.minimum(np.bincount(ends[of] + part, minlength=ends[-1]), 255).astype(np.uint8)
            offsets = np.concatenate([[0], np.cumsum(ahead)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key_a"), batch.column("key_b"), pa.array(size.astype(np.int32)), *(pa.array(d.view(np.int64)) for d in digest),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(prefix.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * PARTS), pa.array(np.minimum(parts, FULL).astype(np.int16))),
                    pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(profile)]),
                ],
                ["key_a", "key_b", "size", "set_a", "set_b", "prefix", "parts", "profile"],
            )

    return work


def marks_of_shared(sets: DataFrame) -> np.ndarray:
    """Bits that mark the n-grams in the prefixes of more than one row, at least sixteen for each as far as MOST_MARKS goes."""
    slots = sets.select(F.explode("prefix").alias("gram")).select(F.shiftrightunsigned("gram", LOOSE).alias("slot"))
    often = stored(slots.groupBy("slot").count().where("count > 1").select("slot"), "shared-grams")
    size = min(MOST_MARKS, max(1 << 20, 1 << (16 * often.count()).bit_length()))
    return marked_bits(often, "slot", size)


def shared_prefixes(marked: np.ndarray):
    """Leaves only marked n-grams in each prefix, with their positions: the others meet nobody."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            ends = prefix.offsets.to_numpy() - prefix.offsets[0].as_py()
            grams = prefix.flatten().to_numpy()
            slot = (grams.view(np.uint64) >> np.uint64(LOOSE)) % np.uint64(len(marked) * 64)
            stay = np.flatnonzero(marked[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
            places = (stay - np.repeat(ends[:-1], np.diff(ends))[stay]).astype(np.int32)
            offsets = pa.array(np.searchsorted(stay, ends).astype(np.int32))
            at = batch.schema.get_field_index("prefix")
            batch = batch.set_column(at, "prefix", pa.ListArray.from_arrays(offsets, pa.array(grams[stay])))
            yield batch.append_column("places", pa.ListArray.from_arrays(offsets, pa.array(places)))

    return work


def full_sets(n: int):
    """Each text's sorted set of n-gram hashes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            hashes, of = ngram_hashes(batch.column("text"), n)
            order = np.argsort(of, kind="stable")
            ends = np.searchsorted(of[order], np.arange(len(batch) + 1))
            sets = [np.unique(hashes[order[a:b]]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("homes"), pa.array(sets, pa.binary())], ["node", "homes", "hashes"])

    return work


def verified(percent: int):
    """Pairs whose sets are similar enough. The set that a home is named after comes first, then those to compare with it."""

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        both = np.sort(np.concatenate([x, y]), kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        return 100 * common >= percent * (len(both) - common)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.empty(0, np.uint64)
        for batch in batches:
            pairs = []
            for home, node, hashes in zip(batch["home"].to_pylist(), batch["node"].to_pylist(), batch["hashes"], strict=True):
                hashes = np.frombuffer(hashes.as_buffer(), np.uint64)
                if home == node:
                    own = hashes.copy()
                elif similar(own, hashes):
                    pairs.append((min(home, node), max(home, node)))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in range(2)], ["x", "y"])

    return work


def perhaps_similar(percent: int):
    """Pairs whose profiles allow the overlap that they need: the suffix filter with parts as fine as the sets are large."""

    def possible(x: dict, y: dict) -> bool:
        small, large = sorted((np.frombuffer(z["profile"], np.uint8) for z in (x, y)), key=len)
        if max(small.max(), large.max()) == 255:  # full parts may share more than they tell
            return True
        shared = np.minimum(small, large.reshape(len(small), -1).sum(axis=1)).sum()
        return (100 + percent) * int(shared) >= percent * (x["size"] + y["size"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [possible(x, y) for x, y in zip(batch["of_x"].to_pylist(), batch["of_y"].to_pylist(), strict=True)]
            yield batch.filter(pa.array(chosen, pa.bool_())).select(["x", "y"])

    return work


def homes(pairs: DataFrame) -> DataFrame:
    """Where each set of some pairs (x, y) goes to be compared: node, homes. Of two sets, the one with more pairs is the other's home."""
    degree = pairs.selectExpr("x AS node").unionAll(pairs.selectExpr("y")).groupBy("node").agg(F.count("*").alias("n"))
    ranked = pairs.join(degree.selectExpr("node AS x", "struct(n, x AS node) AS of_x"), "x").join(degree.selectExpr("node AS y", "struct(n, y AS node) AS of_y"), "y")
    ends = ranked.select(F.greatest("of_x", "of_y").alias("home"), F.least("of_x", "of_y").getField("node").alias("node"))
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("home.n") / NEIGHBOURS)).cast("int").alias("part")
    sent = ends.select("node", F.col("home.node").alias("home"), part)
    return sent.unionAll(sent.select("home", "home", "part").distinct()).groupBy("node").agg(F.collect_list(F.struct("home", "part")).alias("homes"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, label. ``links``: x, y."""
    both = stored(links.selectExpr("x AS node", "y AS other").unionAll(links.selectExpr("y", "x")).distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        near = both.join(labels.selectExpr("node AS other", "label"), "other").groupBy("node").agg(F.min("label").alias("near"))
        nearer = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        # A label is a node itself: taking that node's label in turn halves the way.
        jump = nearer.join(labels.selectExpr("node AS next", "label AS beyond"), "next", "left").select("node", F.least("next", "beyond").alias("label"), (F.least("next", "beyond") != F.col("label")).alias("moved"))
        labels = stored(jump, "labels")
        if labels.where("moved").isEmpty():
            return labels.select("node", "label")


def perhaps_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose key_a is not in ``wanted``, so that few texts are shuffled in vain.

    The marks that tell them apart take MARKS / 8 bytes whatever the input, which bounds the broadcast. If nearly all are set, more rows pass.
    """
    slot = F.pmod("key_a", F.lit(MARKS)) + 1
    bucket, place = F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot)
    marks = wanted.groupBy(bucket).agg(F.bitmap_construct_agg(place).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.select("*", bucket).join(F.broadcast(marks), "bucket").where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)


def can_be_similar(x: str, y: str, percent: int) -> Column:
    """Whether two sets that first meet at their ``pos`` can have the overlap that they need: length and position filter."""
    size, pos = (lambda of: F.col(f"{of}.size")), (lambda of: F.col(f"{of}.pos"))
    needed = F.lit(percent) * (size(x) + size(y))
    return (F.lit(100 + percent) * (1 + F.least(size(x) - pos(x), size(y) - pos(y)) - 1) >= needed) & (100 * F.least(size(x), size(y)) >= percent * F.greatest(size(x), size(y)))


def can_overlap(x: str, y: str, percent: int) -> Column:
    """Suffix filter: whether the overlap is large enough if all parts of two sets overlap as far as their sizes allow."""
    shared = F.zip_with(f"{x}.parts", f"{y}.parts", lambda a, b: F.least(a, b).cast("int"))
    bound = F.aggregate(shared, F.lit(0), lambda a, b: a + b)
    # Two full parts may share more than they tell, so they rule nothing out.
    return ((100 + percent) * bound >= percent * (F.col(f"{x}.size") + F.col(f"{y}.size"))) | F.array_contains(shared, F.lit(FULL))


def near_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) the group of documents that links connect.

    Two documents are linked if the Jaccard similarity of their sets of word ``n``-grams is ``percent`` / 100 or more. Returns
    doc_id, n_shingles (size of the set), component_id (the group's smallest doc_id), group (null for documents
    without words, which link with nothing) and the row's key. Null text is empty; null doc_ids are in groups but name none
    unless all are null. Equal sets are one node, so copies cost nothing. No rows give no rows.
    """
    rows = docs.select("doc_id", "text", *row_key(docs))
    counted = rows.select("text").mapInArrow(frequencies(n), "slice long, counts binary").repartition("slice").mapInArrow(summed, "slice long, counts binary").collect()
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(counted)]) if counted else np.zeros(COUNTERS, np.int64)

    keys = rows.select("doc_id", "key_a", "key_b")
    sets = stored(rows.select("key_a", "key_b", "text").mapInArrow(ordered_sets(n, percent, counts), SET), "sets")
    one = F.min(F.struct("key_a", "key_b")).alias("text_of")
    shared = sets.where("size > 0").mapInArrow(shared_prefixes(marks_of_shared(sets)), f"{SET}, places array<int>")
    same = shared.groupBy("set_a", "set_b").agg(one, *(F.first(c).alias(c) for c in ("size", "prefix", "places", "parts", "profile")))
    nodes = stored(same.withColumn("node", F.monotonically_increasing_id()), "nodes")

    grams = nodes.select("node", "size", F.explode(F.arrays_zip("places", "prefix")).alias("at")).select("node", "size", F.col("at.places").alias("pos"), F.col("at.prefix").alias("gram"))
    sharing = Window.partitionBy("gram")
    center = F.min(F.struct("pos", "size", "node")).over(sharing)
    grams = stored(grams.withColumn("sharing", F.count("*").over(sharing)).where("sharing > 1").withColumn("center", center).drop("sharing"), "grams")

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs (x, y) that are similar; each pair's sets are compared once."""
        part = nodes.select("node", F.struct("size", "profile").alias("set"))
        of = lambda x: part.select(F.col("node").alias(x), F.col("set").alias(f"of_{x}"))
        close = stored(pairs.distinct().join(of("x"), "x").join(of("y"), "y").select("x", "y", "of_x", "of_y").mapInArrow(perhaps_similar(percent), "x long, y long"), "pairs")
        wanted = stored(homes(close).join(nodes.select("node", "text_of.*"), "node"), "wanted")
        texts = perhaps_in(rows, wanted).join(wanted, ["key_a", "key_b"]).dropDuplicates(["key_a", "key_b"]).select("node", "homes", "text")
        hashes = texts.mapInArrow(full_sets(n), "node long, homes array<struct<home:long,part:int>>, hashes binary")
        sent = hashes.select("node", "hashes", F.explode("homes").alias("to")).select("to.*", "node", "hashes").repartition("home", "part")
        return stored(sent.sortWithinPartitions("home", "part", F.col("node") != F.col("home")).mapInArrow(verified(percent), "x long, y long"), "verified")

    x, y = F.col("x.node"), F.col("y.node")
    met = grams.select(F.struct("node", "size", "pos").alias("x"), F.col("center").alias("y")).where(can_be_similar("x", "y", percent) & (x != y))
    central = stored(met.select(F.least(x, y).alias("x"), F.greatest(x, y).alias("y")).distinct(), "central")
    found = links(central)
    labels = components(found)

    label = F.coalesce("label", "node")
    apart = grams.join(labels, "node", "left").select("gram", "node", "size", "pos", label.alias("label"))
    # N-grams of one passage are mostly shared by the same sets. The first of them finds the same pairs as all of them.
    owners = F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), "node")).over(sharing) for seed in (0, 1)))
    apart = apart.withColumn("mixed", F.min("label").over(sharing) != F.max("label").over(sharing)).withColumn("owners", owners).where("mixed")
    apart = apart.groupBy("node", "size", "label", "owners").agg(F.min(F.struct("pos", "gram")).alias("at")).select("node", "size", "label", "at.*")
    apart = stored(apart.join(nodes.select("node", "parts"), "node"), "apart")
    rest = apart.alias("x").join(apart.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (x < y) & (F.col("x.label") != F.col("y.label")) & can_be_similar("x", "y", percent) & can_overlap("x", "y", percent))
    more = links(rest.select(x.alias("x"), y.alias("y")).distinct().join(central, ["x", "y"], "left_anti"))
    labels = components(found.unionAll(more))

    member = sets.select("key_a", "key_b", "size", "set_a", "set_b").distinct().join(nodes.join(labels, "node", "left").select("set_a", "set_b", label.alias("group")), ["set_a", "set_b"], "left")
    placed = stored(keys.join(member, ["key_a", "key_b"]).select("doc_id", F.col("size").cast("long").alias("n_shingles"), "group", "key_a", "key_b"), "placed")
    least = placed.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "group", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), "group", "key_a", "key_b")


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row of each group, all columns unchanged: the longest, then the one with the smallest doc_id."""
    groups = near_groups(docs, **settings)
    best = F.min(F.struct((-F.col("n_shingles")).alias("length"), "doc_id", "key_a", "key_b")).alias("best")
    chosen = groups.where("group IS NOT NULL").groupBy("group").agg(best).select("best.key_a", "best.key_b")
    empty = groups.where("group IS NULL").select("key_a", "key_b")
    return keep_copies(docs, chosen.unionAll(empty).withColumn("copies", F.lit(1)))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_groups(table(spark, folder, "documents")).drop("group", "key_a", "key_b")
