"""Exact de-duplication that takes heavy hitters out before the shuffle.

A Misra-Gries style summary (``approx_top_k``) names digests that may fill a large part of
the corpus. Their groups are counted and their winners chosen exactly, with partial sums in
every task, and this table of at most ``hot`` rows is broadcast: copies of a frequent text are
settled where they lie. All other digests go through an ordinary shuffle, in which no group
can be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import keep_copies, row_key, stored, table


def exact_duplicates(docs: DataFrame, hot: int = 1000, tracked: int = 10_000) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its group of equal texts and whether it stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256 and the row's key. Texts are equal when
    identical; null counts as empty. The largest doc_id stays, null being the smallest; of
    rows with that same doc_id exactly one stays. No rows give no rows; other columns are ignored.

    ``hot`` bounds the broadcast table. A text with more than about rows / ``tracked`` copies is
    certain to be summarised as frequent.
    """
    rows = stored(
        docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"), *row_key(docs)).withColumn("row", F.monotonically_increasing_id()),
        "digests",
    )
    winner, size = F.max(F.struct("doc_id", "row")), F.count("*")
    frequent = rows.agg(F.expr(f"approx_top_k(text_sha256, {hot}, {tracked})").alias("top")).select(F.explode("top.item").alias("text_sha256"))
    winners = rows.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256").agg(winner.alias("winner"), size.alias("group_size")).where("group_size > 1")
    winners = stored(winners, "frequent")

    settled = rows.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    others = rows.join(F.broadcast(winners), "text_sha256", "left_anti").withColumns({"winner": winner.over(same), "group_size": size.over(same)})
    return settled.unionByName(others).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("winner.row")).alias("kept"), "text_sha256", "key_a", "key_b"
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    return keep_copies(docs, exact_duplicates(docs).select("key_a", "key_b", F.col("kept").cast("int").alias("copies")))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return exact_duplicates(table(spark, folder, "documents")).drop("key_a", "key_b")
