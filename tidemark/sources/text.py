"""Plain text log files as lines with their file, line number and an arrival number.

Spark reads a large file in blocks, in parallel. Lines are numbered within their block where they
are read; the blocks' line counts, one row per block, then give each block its offset in its
file and in the order of arrival. So no file passes through one task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SCHEMA = "arrival_no BIGINT, file STRING, line_no BIGINT, line STRING"
#: Arrival numbers set aside for one load: later loads get larger numbers than all before.
LOAD_SIZE = 1 << 40


def _below(root: str, path: Column) -> Column:
    """The part of a file's address below ``root``, as it was named."""
    base = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", root).rstrip("/")
    plain = F.regexp_replace(path, r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "")
    return F.substring(F.url_decode(F.replace(plain, F.lit("+"), F.lit("%2B"))), len(base) + 2, 1 << 30)


def _blocks(reader, root: str) -> DataFrame:
    """Raw lines with the file and block they stand in. Only a newline ends a line."""
    lines = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    return lines.select(F.col("value").alias("line"), _below(root, F.col("_metadata.file_path")).alias("file"),
                        F.col("_metadata.file_block_start").alias("block"))


def _numbered(lines: DataFrame, load: int = 0) -> DataFrame:
    """Number the lines of one load: files in code-point order, lines in the order of their file."""
    read = lines.withColumn("row", F.monotonically_increasing_id())
    blocks = read.groupBy("file", "block").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_load = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "block", "first", F.coalesce(F.sum("size").over(in_file), F.lit(0)).alias("before"),
                            F.coalesce(F.sum("size").over(in_load), F.lit(0)).alias("arrived"))
    at = F.col("row") - F.col("first") + 1
    return read.join(offsets, ["file", "block"]).select(
        (F.lit(load * LOAD_SIZE) + F.col("arrived") + at).alias("arrival_no"), "file", (F.col("before") + at).alias("line_no"), "line")


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of all text files below the folder ``root``."""
    return _numbered(_blocks(spark.read, root))


def load_text_lines(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Store the lines of text files that landed below ``root`` since the last run; returns all lines stored below ``out``.

    A load that was cut off is written again in place, so no line is skipped or repeated.
    """
    def store(lines: DataFrame, load: int) -> None:
        _numbered(lines, load).write.mode("overwrite").parquet(f"{out}/lines/load={load}")

    _blocks(spark.readStream, root).writeStream.foreachBatch(store).option("checkpointLocation", f"{out}/progress") \
        .trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(LINE_SCHEMA).parquet(f"{out}/lines").select("arrival_no", "file", "line_no", "line")
