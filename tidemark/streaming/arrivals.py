"""Streams in arrival order: each row is stamped with the newest event time before it.

Spark's watermark moves once per micro-batch, but here a row is late by what arrived just before it. So
every job has two queries. The first stamps the rows that arrived (:func:`stamp`), reduces them and appends them to
a table. The second reads that table as a stream and keeps its windows, bursts or rankings in Spark's own
state; as the stamps decide what is late, its watermark only decides when a result is final and its state can go.

Both queries handle what has arrived and stop. Run again after more has landed or after a failure, they go on
from their checkpoints. The second starts only once the first has committed, so it never reads a part that is written again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.order import bucket_width, common_range, prior_max

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CLOCK = "newest BIGINT, seq BIGINT"


@dataclass(frozen=True)
class Parts:
    """A table below ``root`` to which micro-batches append; a repeated micro-batch replaces what it wrote."""

    spark: SparkSession
    root: str
    schema: str

    def write(self, rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch}")

    def part(self, batch: int) -> DataFrame:
        """What one micro-batch wrote."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch={batch}")

    def read(self) -> DataFrame:
        """All rows so far, with the ``batch`` that wrote them."""
        try:
            return self.spark.read.schema(f"{self.schema}, batch BIGINT").parquet(self.root)
        except AnalysisException:  # nothing was written yet
            return self.spark.createDataFrame([], f"{self.schema}, batch BIGINT")

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(f"{self.root}/batch=*")


@dataclass(frozen=True)
class Span:
    """The newest event time before a micro-batch and after it; None while there is none."""

    before: int | None
    after: int | None


def run_available(rows: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Handle what has arrived on the stream ``rows`` since the last run, with state in RocksDB, beyond the heap."""
    conf = rows.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKS)
    try:
        query = rows.writeStream.foreachBatch(handle).outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)
    query.awaitTermination()


def state(spark: SparkSession, checkpoint: str, **options: str) -> DataFrame:
    """What a query's state holds after its last micro-batch: ``key`` and ``value``."""
    return spark.read.format("statestore").options(**options).load(checkpoint)


def stamp(stream: DataFrame, root: str, time: str, outputs: dict[str, str], reduce: Callable[[DataFrame], dict[str, DataFrame]],
          settle: Callable[[dict[str, Parts], int, Span], None] | None = None) -> dict[str, Parts]:
    """Stamp the rows of ``stream`` that arrived since the last run, in the order of their ``seq``.

    ``reduce`` gets them with ``newest_before``, the largest ``time`` among all rows with a smaller ``seq`` (null if there are
    none), and returns what to append to each of the tables named in ``outputs``, with their schemas. A micro-batch is
    everything that landed, in whatever files, so later ones must bring larger ``seq``; smaller ones are an error.
    ``settle`` then gets the tables, with the micro-batch's number and time span, to go on from what was written.
    """
    spark = stream.sparkSession
    tables = {name: Parts(spark, f"{root}/{name}", schema) for name, schema in outputs.items()}
    clock = f"{root}/clock/batch="

    def handle(batch: DataFrame, number: int) -> None:
        newest, seq = spark.read.schema(CLOCK).parquet(f"{clock}{number - 1}").first() if number else (None, None)
        batch = batch.persist()  # read several times, and a log of text lines is parsed once
        first, last, top, ends = batch.agg(F.min("seq"), F.max("seq"), F.max(time), common_range("seq")).first()
        if None not in (first, seq) and first <= seq:
            raise ValueError(f"rows from arrival number {first} on came after {seq} was handled; feed rows in arrival order")
        rows = prior_max(batch, "seq", time, "newest_before", bucket_width(ends), carry=None if newest is None else F.lit(newest).cast("bigint"))
        for name, part in reduce(rows).items():
            tables[name].write(part, number)
        batch.unpersist()
        later = lambda a, b: max((x for x in (a, b) if x is not None), default=None)
        if settle:
            settle(tables, number, Span(newest, later(newest, top)))
        spark.createDataFrame([(later(newest, top), later(seq, last))], CLOCK).coalesce(1).write.mode("overwrite").parquet(f"{clock}{number}")

    run_available(stream, handle, f"{root}/arrived")
    return tables
