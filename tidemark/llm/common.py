"""Helpers shared by the corpus operators: stored intermediate tables and row keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_dir

#: White space as words see it: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and values that depend on how rows were split stay as they were written.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_key(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes of the given columns; nulls allowed."""
    marked = [x for c in columns for x in (c.isNull(), c)]
    return [F.xxhash64(*marked).alias("key_a"), F.xxhash64(F.lit(1), *marked).alias("key_b")]


def row_key(docs: DataFrame) -> list[Column]:
    """Key of a whole row. Rows alike in every column share it; maps and variants are not hashed."""
    plain = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    return content_key(*(docs[f"`{c}`"] for c in plain))


def marked_bits(values: DataFrame, column: str, size: int) -> np.ndarray:
    """A bitmap of ``size`` bits, in words of 64, with the bit of each value (modulo ``size``) set. Spark builds it in blocks of 4096 bytes."""
    slot = F.pmod(column, F.lit(size)) + 1
    blocks = values.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    marked = np.zeros((max(1, size >> 15), 1 << 12), np.uint8)
    for row in blocks.toLocalIterator():
        marked[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return marked.reshape(-1).view(np.uint64)[: size >> 6]


def keep_copies(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` with each row as often as ``decisions`` (key_a, key_b, copies) says.

    Rows that are alike in every column share a key: their copies are added up and
    written from one of them, so it does not matter which of them a decision meant.
    """
    total = decisions.groupBy("key_a", "key_b").agg(F.sum("copies").alias("copies")).where("copies > 0")
    rows = docs.select(*row_key(docs), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
    same = Window.partitionBy("key_a", "key_b").orderBy("key_a")
    return (
        rows.join(total, ["key_a", "key_b"])
        .withColumn("nth", F.row_number().over(same))
        .where("nth = 1")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("row.*")
    )
