"""One hourly table of page views, visitors, ad clicks and logins, kept up as text log files land.

Three streaming queries follow each other: new text files become numbered lines, the lines are published to a
message topic, and the topic's records are parsed and counted. Each goes on from its own checkpoint.

A record's key names the file and line it came from. Kafka may repeat records when publishing was cut off; a line counts once all
the same. Parsed events are stored by hour, and only the hours that new events fall into are counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import hour_end_s, seconds_to_ts
from tidemark.operators.ingest import ADCLICK, BEHAVIOR, FORMATS, LOGIN, field_by_format, format_of, reason_by_format
from tidemark.session import scratch_dir
from tidemark.sources.text import LINE_SCHEMA, load_text_lines
from tidemark.sources.topic import Topic
from tidemark.streaming.arrivals import Parts

EVENTS = "file STRING, line_no BIGINT, kind STRING, what STRING, user_id BIGINT, hour BIGINT, batch BIGINT"
REJECTED = "file STRING, line_no BIGINT, line STRING, reason STRING"
HOURS = "pv BIGINT, visitors BIGINT, ad_clicks BIGINT, logins BIGINT, failed_logins BIGINT, hour BIGINT"
#: Seconds whose hour ends within the years 1 to 9999. Lines with other times are rejected with the reason ``time``.
FIRST_S, LAST_S = -62_135_596_800, 253_402_293_599


def publish_text_logs(spark: SparkSession, logs: str, topic: Topic, root: str) -> None:
    """Publish each line of the text files that landed below ``logs``, with its file and line number as key.

    Files whose first folder names none of the known formats are left out.
    """
    load_text_lines(spark, logs, f"{root}/text")
    lines = spark.readStream.schema(LINE_SCHEMA).parquet(f"{root}/text/lines/load=*")
    key = F.concat_ws(":", F.col("line_no").cast("string"), "file")
    topic.publish(lines.where(format_of(F.col("file")).isin(*FORMATS)).select(key.alias("key"), F.col("line").alias("value")), f"{root}/published")


def parsed_records(records: DataFrame) -> DataFrame:
    """Each record's event, or the reason why it has none."""
    key = F.split(F.col("key").cast("string"), ":", 2)
    lines = records.select(key[1].alias("file"), key[0].cast("bigint").alias("line_no"), F.col("value").alias("line"))
    kind, parts = format_of(F.col("file")), F.split("line", ",", -1)
    ts_s = field_by_format(kind, parts, "ts_s")
    reason = F.coalesce(reason_by_format(kind, parts), F.when(~ts_s.between(FIRST_S, LAST_S), "time"))
    what = F.coalesce(field_by_format(kind, parts, "behavior"), field_by_format(kind, parts, "event_type"))
    return lines.select("*", kind.alias("kind"), what.alias("what"), field_by_format(kind, parts, "user_id").alias("user_id"), hour_end_s(ts_s).alias("hour"), reason.alias("reason"))


def counted_hours(events: DataFrame) -> DataFrame:
    """Counts per hour. Each user's views are added up first, so that a busy hour spreads over many tasks."""
    viewed = (F.col("kind") == BEHAVIOR.name) & (F.col("what") == "pv")
    login = F.col("kind") == LOGIN.name
    kinds = {"pv": viewed, "ad_clicks": F.col("kind") == ADCLICK.name, "logins": login, "failed_logins": login & (F.col("what") == "fail")}
    once = events.dropDuplicates(["file", "line_no"])
    by_user = once.groupBy("hour", F.when(viewed, F.col("user_id")).alias("visitor")).agg(*(F.count_if(of).alias(name) for name, of in kinds.items()))
    return by_user.groupBy("hour").agg(F.count("visitor").alias("visitors"), *(F.sum(name).alias(name) for name in kinds))


def count_topic(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Bring the hourly table below ``root`` up to date with the topic; returns it. Rejected lines go to ``rejected`` there."""
    rejected = Parts(spark, f"{root}/rejected", REJECTED)

    def handle(batch: DataFrame, number: int) -> None:
        rows = parsed_records(batch)
        rejected.write(rows.where("reason IS NOT NULL").select("file", "line_no", "line", "reason"), number)
        new = rows.where("reason IS NULL").select("file", "line_no", "kind", "what", "user_id", "hour")
        new.hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").parquet(f"{root}/events/batch={number}")
        stored = spark.read.schema(EVENTS).parquet(f"{root}/events")
        touched = stored.where(F.col("batch") == number).select("hour").distinct()
        first, last = touched.agg(F.min("hour"), F.max("hour")).first()
        if first is None:
            return
        again = stored.where(F.col("hour").between(first, last)).join(touched, "hour", "left_semi")
        (counted_hours(again).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(f"{root}/hours"))

    (topic.stream(spark).writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/counted")
     .trigger(availableNow=True).start().awaitTermination())
    return hourly_table(spark, root)


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored table, a row for each hour with an event."""
    spark.createDataFrame([], HOURS).write.mode("append").parquet(f"{root}/hours")  # so that it exists without events too
    hours = spark.read.schema(HOURS).parquet(f"{root}/hours")
    return hours.select(seconds_to_ts("hour").alias("window_end"), "pv", "visitors", "ad_clicks", "logins", "failed_logins")


def landed_logs_hourly(spark: SparkSession, logs: str, root: str | None = None, topic: Topic | None = None) -> DataFrame:
    """The hourly table of all text logs that have landed below the folder ``logs``, by way of ``topic`` (files below ``root`` if not given).

    The files' first folder names their format: ``behavior``, ``adclick`` or ``login``. Every event counts however late, and
    equal lines count each time. Run again after more files landed or after a stop, it goes on where it was.
    """
    root = root or scratch_dir(spark, "hourly-logs")
    topic = topic or Topic(options={"path": f"{root}/records"})
    publish_text_logs(spark, logs, topic, root)
    return count_topic(spark, topic, root)
