"""Ingestion of landed comma-separated log files into typed tables.

The raw lines carry ``(file, line_no)``, the key of a line. Each run picks up the files that
landed since the last one with the same ``root`` and appends their lines to a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ingest import ADCLICK, BEHAVIOR, LOGIN, LineFormat, accepted, append_new, landed_of, rejected_landed_lines, typed_lines
from tidemark.session import scratch_dir
from tidemark.sources.tables import read_log, stream_log
from tidemark.sources.topic import Topic

#: Landed files that one micro-batch takes at most, which bounds its planning, not its results.
FILES_PER_BATCH = 10_000


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "log_lines")


def ingest_format(spark: SparkSession, folder: str, fmt: LineFormat, root: str | None = None) -> DataFrame:
    """Append newly landed lines of one format to its table below ``root``, each file once; returns the table.

    ``accepted`` and ``quarantined`` of that table are the typed events and the rejected lines.
    """
    landed = landed_of(stream_log(spark, folder, "log_lines", FILES_PER_BATCH), fmt)
    return append_new(typed_lines(landed, fmt), root or scratch_dir(spark, f"{fmt.name}-lines"))


def ingest_behavior(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed behaviour events from landed ``behavior/`` lines."""
    return accepted(ingest_format(spark, folder, BEHAVIOR, root))


def ingest_ad_clicks(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed ad clicks from landed ``adclick/`` lines."""
    return accepted(ingest_format(spark, folder, ADCLICK, root))


def ingest_logins(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed login events from landed ``login/`` lines."""
    return accepted(ingest_format(spark, folder, LOGIN, root))


def ingest_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line that its file's format cannot parse, with a reason."""
    return rejected_landed_lines(landed_lines(spark, folder))


def publish_behavior_lines(spark: SparkSession, folder: str, topic: Topic, checkpoint: str) -> None:
    """Publish each newly landed ``behavior/`` line, malformed and empty ones too, as one record without key."""
    topic.publish(landed_of(stream_log(spark, folder, "log_lines", FILES_PER_BATCH), BEHAVIOR).select(F.col("line").alias("value")), checkpoint)


def publish_behavior_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the landed behaviour lines to a topic of files below ``root``; the records there, one row each."""
    root = root or scratch_dir(spark, "topic")
    topic = Topic(options={"path": f"{root}/records"})
    publish_behavior_lines(spark, folder, topic, f"{root}/published")
    return topic.read(spark).select("value")


def ingest_topic(spark: SparkSession, topic: Topic, root: str) -> DataFrame:
    """Append the topic's new behaviour records to the table of typed lines below ``root``; returns the table."""
    return append_new(typed_lines(topic.stream(spark).select(F.col("value").alias("line")), BEHAVIOR, keys=()), root)


def behavior_topic_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the landed behaviour lines, then read the topic as a stream into typed events."""
    root = root or scratch_dir(spark, "topic-ingest")
    topic = Topic(options={"path": f"{root}/records"})
    publish_behavior_lines(spark, folder, topic, f"{root}/published")
    return accepted(ingest_topic(spark, topic, f"{root}/ingested"))


_INT = "regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS {t}) IS NOT NULL"


def _ok(fields: list[tuple[int, str]]) -> str:
    return " AND ".join(_INT.format(f=f"p[{i + 1}]", t=t) for i, t in fields)


# DuckDB statements stating each query's expected result.
INGEST_BEHAVIOR_SQL = f"""
SELECT file, line_no, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS item_id,
       CAST(p[3] AS INTEGER) AS category_id, p[4] AS behavior, CAST(p[5] AS BIGINT) AS ts_s
FROM (SELECT *, string_split(line, ',') AS p FROM log_lines WHERE starts_with(file, 'behavior/'))
WHERE len(p) >= 5 AND {_ok([(0, 'BIGINT'), (1, 'BIGINT'), (2, 'INTEGER'), (4, 'BIGINT')])}"""
INGEST_AD_CLICKS_SQL = f"""
SELECT file, line_no, CAST(p[1] AS BIGINT) AS user_id, CAST(p[2] AS BIGINT) AS ad_id,
       p[3] AS province, p[4] AS city, CAST(p[5] AS BIGINT) AS ts_s
FROM (SELECT *, string_split(line, ',') AS p FROM log_lines WHERE starts_with(file, 'adclick/'))
WHERE len(p) >= 5 AND {_ok([(0, 'BIGINT'), (1, 'BIGINT'), (4, 'BIGINT')])}"""
INGEST_LOGINS_SQL = f"""
SELECT file, line_no, CAST(p[1] AS BIGINT) AS user_id, p[2] AS ip, p[3] AS event_type, CAST(p[4] AS BIGINT) AS ts_s
FROM (SELECT *, string_split(line, ',') AS p FROM log_lines WHERE starts_with(file, 'login/'))
WHERE len(p) >= 4 AND {_ok([(0, 'BIGINT'), (3, 'BIGINT')])}"""
INGEST_REJECTED_LINES_SQL = f"""
SELECT file, line_no, line, reason FROM (
  SELECT file, line_no, line,
    CASE split_part(file, '/', 1)
      WHEN 'behavior' THEN CASE WHEN len(p) < 5 THEN 'fields'
        WHEN NOT ({_ok([(0, 'BIGINT'), (1, 'BIGINT'), (2, 'INTEGER'), (4, 'BIGINT')])}) THEN 'number' END
      WHEN 'adclick' THEN CASE WHEN len(p) < 5 THEN 'fields'
        WHEN NOT ({_ok([(0, 'BIGINT'), (1, 'BIGINT'), (4, 'BIGINT')])}) THEN 'number' END
      WHEN 'login' THEN CASE WHEN len(p) < 4 THEN 'fields'
        WHEN NOT ({_ok([(0, 'BIGINT'), (3, 'BIGINT')])}) THEN 'number' END
      ELSE 'format' END AS reason
  FROM (SELECT *, string_split(line, ',') AS p FROM log_lines)
) WHERE reason IS NOT NULL"""
PUBLISH_BEHAVIOR_LOG_SQL = "SELECT line AS value FROM log_lines WHERE starts_with(file, 'behavior/')"
BEHAVIOR_TOPIC_INGEST_SQL = f"SELECT user_id, item_id, category_id, behavior, ts_s FROM ({INGEST_BEHAVIOR_SQL})"
