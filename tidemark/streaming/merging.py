"""The partitions of a message topic merged into one log, in an order that doesn't depend on how fast each partition is read.

A partition keeps its own order, but nothing orders partitions among each other. Here records are ordered by the newest time
that their partition had reached with them, then by partition and offset. A record is given out once every partition has got past its
place. So rules that depend on the order of arrival, such as lateness, give the same result on every run.

Newly read records are appended to a table. Each micro-batch gives out the range of that table that has become safe, so
one slow partition makes the others' records wait there, not in memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.streaming.arrivals import Parts, run_available

#: Offsets, and seconds of newest time, that one task handles at a time.
OFFSETS, SECONDS = 1 << 16, 1 << 12
PLACE = "STRUCT<newest: BIGINT, partition: INT, offset: BIGINT>"
#: Per partition its newest time and next offset; the place up to which records are out; the last number given; whether the input has ended.
PROGRESS = f"reached ARRAY<{PLACE}>, out {PLACE}, last BIGINT, ended BOOLEAN"
FIRST, LAST = -(1 << 63), (1 << 63) - 1


def _place() -> Column:
    return F.struct(F.col("newest_ts_s").alias("newest"), "partition", "offset")


def with_newest(records: DataFrame, time: str, reached: DataFrame) -> DataFrame:
    """Add ``newest_ts_s``, the largest ``time`` in a record's partition up to itself; ``reached`` has what earlier micro-batches reached.

    Partitions are cut at fixed offsets, so a partition with most of the records still spreads over many tasks.
    """
    rows = records.withColumn("_cut", F.floor(F.col("offset") / OFFSETS).cast("bigint"))
    before = Window.partitionBy("partition").orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    cuts = rows.groupBy("partition", "_cut").agg(F.max(time).alias("_top")).select("partition", "_cut", F.max("_top").over(before).alias("_before"))
    upto = Window.partitionBy("partition", "_cut").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.withColumn("_own", F.max(time).over(upto)).join(cuts, ["partition", "_cut"])
    joined = joined.join(F.broadcast(reached.select("partition", F.col("newest").alias("_reached"))), "partition", "left")  # a row for each partition
    newest = F.coalesce(F.greatest("_own", "_before", "_reached"), F.lit(FIRST))  # no time yet: first of all
    return joined.select(*records.columns, newest.alias("newest_ts_s"))


def numbered(records: DataFrame, last: int) -> DataFrame:
    """Number records from ``last`` on in merged order.

    Records of one partition with the same newest time follow each other, so it is enough to order those runs. Missing offsets leave gaps.
    """
    runs = records.groupBy("newest_ts_s", "partition").agg(F.min("offset").alias("_first"), (F.max("offset") - F.min("offset") + 1).alias("_size"))
    runs = runs.withColumn("_span", F.floor(F.col("newest_ts_s") / SECONDS).cast("bigint"))
    inside = F.sum("_size").over(Window.partitionBy("_span").orderBy("newest_ts_s", "partition")) - F.col("_size")
    spans = runs.groupBy("_span").agg(F.sum("_size").alias("_total"))  # a row for about each hour
    spans = spans.select("_span", (F.sum("_total").over(Window.orderBy("_span")) - F.col("_total")).alias("_earlier"))
    starts = runs.withColumn("_inside", inside).join(spans, "_span").select("newest_ts_s", "partition", (F.col("_earlier") + F.col("_inside") - F.col("_first")).alias("_shift"))
    number = F.lit(last + 1) + F.col("_shift") + F.col("offset")
    return records.join(starts, ["newest_ts_s", "partition"]).select(number.alias("arrival_no"), *records.columns)


@dataclass(frozen=True)
class MergedLog:
    """The merged log below ``root`` of a topic with so many ``partitions``, whose records have the columns ``schema``.

    Among them are ``partition``, ``offset`` and ``time``. Records whose time is null take their partition's newest so far.
    """

    spark: SparkSession
    root: str
    schema: str
    partitions: int
    time: str = "ts_s"

    @cached_property
    def waiting(self) -> Parts:
        return Parts(self.spark, f"{self.root}/records", f"{self.schema}, newest_ts_s BIGINT")

    @cached_property
    def merged(self) -> Parts:
        """What is out: even parts come from micro-batches, odd ones from the end of the input."""
        return Parts(self.spark, f"{self.root}/merged", f"arrival_no BIGINT, {self.schema}, newest_ts_s BIGINT")

    def _progress(self, batch: int) -> tuple:
        return tuple(self.spark.read.schema(PROGRESS).parquet(f"{self.root}/progress/batch={batch}").first()) if batch >= 0 else ([], None, 0, False)

    def _release(self, part: int, batch: int, reached: list, out: tuple | None, last: int, upto: tuple | None) -> None:
        """Write the records from the place ``out`` up to before ``upto`` (None: all), then the progress."""
        rows = self.waiting.read().where(F.col("batch") <= batch).drop("batch")
        literal = lambda place: F.struct(*(F.lit(v).cast(t).alias(n) for v, t, n in zip(place, ("bigint", "int", "bigint"), ("newest", "partition", "offset"), strict=True)))
        if out:
            rows = rows.where((F.col("newest_ts_s") >= out[0]) & (_place() >= literal(out)))
        if upto:
            rows = rows.where((F.col("newest_ts_s") <= upto[0]) & (_place() < literal(upto)))
        self.merged.write(numbered(rows, last), part)
        top = self.merged.read().where(F.col("batch") == part).agg(F.max("arrival_no")).first()[0]
        state = [(reached, upto or (LAST, 0, 0), top or last, upto is None)]
        self.spark.createDataFrame(state, PROGRESS).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/progress/batch={batch}")

    def take(self, records: DataFrame) -> None:
        """Read what arrived on the stream ``records`` since the last run, and give out what no partition can precede any more."""

        def handle(rows: DataFrame, batch: int) -> None:
            reached, out, last, ended = self._progress(batch - 1)
            if ended:
                raise ValueError("records came after the end of the input")
            before = self.spark.createDataFrame(reached, "newest BIGINT, partition INT, offset BIGINT")
            self.waiting.write(with_newest(rows, self.time, before), batch)
            new = self.waiting.read().where(F.col("batch") == batch).groupBy("partition").agg(F.max("newest_ts_s").alias("newest"), (F.max("offset") + 1).alias("offset"))
            now = {r.partition: tuple(r) for r in before.collect()} | {r.partition: (r.newest, r.partition, r.offset) for r in new.collect()}
            # A partition that has delivered nothing may still come first.
            upto = min(now.values()) if len(now) == self.partitions else (FIRST, -1, 0)
            self._release(2 * batch, batch, list(now.values()), out, last, upto)

        run_available(records, handle, f"{self.root}/read")

    def end(self) -> None:
        """Give out all records that still wait, as the input has ended. Later records are an error."""
        batches = self.waiting.read().agg(F.max("batch")).first()[0]
        if batches is None:
            return
        reached, out, last, ended = self._progress(batches)
        if not ended:
            self._release(2 * batches + 1, batches, reached, out, last, None)

    def stream(self) -> DataFrame:
        """The merged log as a stream, ``arrival_no`` ascending. A run takes all that is out as one micro-batch."""
        return self.spark.readStream.schema(self.merged.schema).option("maxFilesPerTrigger", (1 << 31) - 1).parquet(f"{self.merged.root}/batch=*")

    def read(self) -> DataFrame:
        return self.merged.read().drop("batch")
