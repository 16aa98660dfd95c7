"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents, shuffled, into one queue, a second time once all have been
sent. A document's virtual finish time is the number of tokens its source has sent by then, divided by the
source's target. The queue is sorted by that time and cut where the total budget is spent,
so every source has then sent about its target. Documents stay whole: one counts as sent with its middle
token, so a source ends within about half a document of its target, above or below.

Both running sums, within a source and over the whole queue, are taken in slices: slice totals
first, then rows within a slice, so that no task holds a whole source or the whole queue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD, keep_copies, row_key, stored, table

#: Rows that a slice of a running sum holds, about.
SLICE_ROWS = 50_000


def running_sum(rows: DataFrame, value: str, group: list[str], place: Column, order: list[str], slices: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the group's rows up to each row, by ``place`` (0 to 1) and ``order``."""
    cut = rows.withColumn("slice", F.floor(place * slices).cast("long"))
    totals = cut.groupBy(*group, "slice").agg(F.sum(value).alias("slice_sum"))
    before = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("before", F.coalesce(F.sum("slice_sum").over(before), F.lit(0))).drop("slice_sum")
    within = Window.partitionBy(*group, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return cut.join(totals, [*group, "slice"]).withColumn(name, F.col("before") + F.sum(value).over(within)).drop("slice", "before")


def source_targets(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Each source's size and target, from rows (source, size).

    Sources by code point, null last, take ``weights`` in turn and share ``share`` times all sizes. No target
    exceeds ``most`` times its source's size; what is over goes to the others by weight. So
    target = min(most * size, level * weight), with the one level at which the targets add up.
    Works on one row per source. The key ``of`` is the source with a mark in front, empty for null.
    """
    every = Window.partitionBy()
    by_name, by_need = Window.orderBy(F.col("of") == "", "of"), Window.orderBy("need", "nth")
    fuller = by_need.rowsBetween(Window.unboundedPreceding, -1)
    pick = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("nth") % len(weights) + 1).cast("int"))
    sources = (
        rows.groupBy("of")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .withColumn("nth", F.row_number().over(by_name) - 1)
        .withColumn("weight", pick)
        .withColumn("full", F.lit(float(most)) * F.col("source_size"))
        .withColumn("need", F.col("full") / F.col("weight"))
        # The level if just the sources with a smaller need are full; it holds from the first source that it does not fill.
        .withColumn("left", share * F.sum("source_size").over(every) - F.coalesce(F.sum("full").over(fuller), F.lit(0.0)))
        .withColumn("level", F.col("left") / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("need"), F.struct("need", "nth", "level"))).over(every)["level"])
    )
    return sources.select("of", "source_size", "source_rows", F.least("full", F.coalesce(F.col("level") * F.col("weight"), "full")).alias("target"))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, source) how often the mix takes it.

    Returns doc_id, size (words), source_size, target, taken (words, repeats counted), copies and the row's key.
    Null texts and texts without words have size 0 and are taken once, as they cost nothing. Null is a
    source of its own. The shuffle depends on ``seed`` and the row's content only, so reruns agree; repeated
    rows are separate rows. No rows give no rows.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    of = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = stored(docs.select("doc_id", of.alias("of"), words.alias("size"), *row_key(docs)).withColumn("row", F.monotonically_increasing_id()), "sizes")
    rows = rows.join(source_targets(rows, weights, share, most), "of")

    draw = F.xxhash64(F.lit(seed), "key_a", "key_b")
    sent = running_sum(
        rows.where("size > 0").withColumn("draw", draw), "size", ["of"], F.col("draw") / F.lit(2.0**64) + 0.5, ["draw", "key_b", "row"], F.ceil(F.col("source_rows") / SLICE_ROWS), "sent"
    )
    finish = (F.col("sent") - F.col("size") / 2 + F.col("turn") * F.col("source_size")) / F.col("target")
    queue = sent.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1)))).select("row", "size", "key_a", "key_b", "turn", finish.alias("finish"))
    queue = stored(queue, "queue")

    budget = source_targets(rows.select("of", "size"), weights, share, most).agg(F.sum("target")).first()[0] or 0.0
    queued, last = queue.agg(F.count("*"), F.max("finish")).first()
    slices = F.lit(-(-queued // SLICE_ROWS))
    spent = running_sum(queue, "size", [], F.col("finish") / F.lit(last or 1.0), ["finish", "key_a", "key_b", "turn", "row"], slices, "spent")
    taken = spent.where(F.col("spent") - F.col("size") / 2 <= budget).groupBy("row").agg(F.count("*").alias("times"))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.coalesce("times", F.lit(0))).cast("long")
    return (
        rows.join(taken, "row", "left")
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "key_a", "key_b")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, kept, or repeated, all columns unchanged."""
    return keep_copies(docs, mixed(docs, **settings).select("key_a", "key_b", "copies"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    return mixed(table(spark, folder, "documents")).drop("copies", "key_a", "key_b")
