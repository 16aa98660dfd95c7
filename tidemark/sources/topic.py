"""Message topics, read and written by Spark's own streaming sources and sinks.

A topic is a Spark format with its options: ``kafka`` where a broker exists, or a folder of
Parquet files in shared storage. Records have a binary ``key`` and a text ``value``. The sink's
checkpoint remembers what was published; over files, a stopped or retried run publishes no
record twice, while Kafka may repeat the records of a batch that was cut off.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = "key BINARY, value STRING"
PLACED_SCHEMA = f"{RECORD_SCHEMA}, partition INT, offset BIGINT"


@dataclass(frozen=True)
class Topic:
    """``options`` go to source and sink alike, such as ``path``, or for Kafka
    ``kafka.bootstrap.servers``, ``topic``, ``subscribe`` and ``startingOffsets``."""

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, values: DataFrame, checkpoint: str) -> None:
        """Publish the column ``value`` of a stream, as far as it has arrived, with its column ``key`` if there is one."""
        key = F.col("key") if "key" in values.columns else F.lit(None)
        records = values.select(key.cast("binary").alias("key"), "value")
        (records.writeStream.format(self.format).options(**self.options).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())

    def _load(self, reader, schema: str = RECORD_SCHEMA) -> DataFrame:
        if self.format != "kafka":  # its records bring their schema
            reader = reader.schema(schema)
        place = ["partition", "offset"] if schema == PLACED_SCHEMA else []
        return reader.format(self.format).options(**self.options).load().select("key", F.col("value").cast("string").alias("value"), *place)

    def read(self, spark: SparkSession) -> DataFrame:
        """All records present now."""
        return self._load(spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """The records as an unbounded stream."""
        return self._load(spark.readStream)

    def placed_stream(self, spark: SparkSession) -> DataFrame:
        """The same with each record's ``partition`` and ``offset``, which files have to hold as columns."""
        return self._load(spark.readStream, PLACED_SCHEMA)
