"""App marketing statistics per acquisition channel.

Channels and behaviours are grouped exactly as stored; only rows whose
behaviour is exactly ``uninstall`` are left out of the marketing counts.
A row lies in 720 windows of 1 h every 5 s, so the counts go through pane
partials (see :mod:`tidemark.operators.windows`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.histories import latest_value
from tidemark.operators.windows import sliding_sum, tumbling_end
from tidemark.sources.tables import read_log


def market_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "market_events")


def without_uninstalls(events: DataFrame) -> DataFrame:
    """Drop rows whose behaviour is exactly ``uninstall``; null stays."""
    return events.where(~F.col("behavior").eqNullSafe(F.lit("uninstall")))


def channel_window_counts(events: DataFrame, size="1 hour", slide="5 seconds") -> DataFrame:
    return sliding_sum(without_uninstalls(events).select("channel", "behavior", "ts_ms"), "ts_ms",
                       ["channel", "behavior"], size, slide, unit_ms=1)


def marketing_by_channel(spark: SparkSession, folder: str, size="1 hour", slide="5 seconds") -> DataFrame:
    """Events per channel and behaviour (uninstalls excluded) per sliding window."""
    return channel_window_counts(market_events(spark, folder), size, slide)


def marketing_totals(spark: SparkSession, folder: str, size="1 hour", slide="5 seconds") -> DataFrame:
    """Events across all channels (uninstalls excluded) per sliding window."""
    ev = without_uninstalls(market_events(spark, folder)).select("ts_ms")
    return sliding_sum(ev, "ts_ms", [], size, slide, unit_ms=1)


def installs_by_channel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Installs, uninstalls and distinct installing users per channel per UTC day."""
    ev = market_events(spark, folder).where(F.col("behavior").isin("install", "uninstall")).select(
        "channel", "behavior", "user_id",
        F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(86_400_000)).cast("int")).alias("day"))
    inst = F.col("behavior") == "install"
    return ev.groupBy("day", "channel").agg(
        F.count(F.when(inst, F.lit(1))).cast("bigint").alias("installs"),
        F.count(F.when(~inst, F.lit(1))).cast("bigint").alias("uninstalls"),
        F.countDistinct(F.when(inst, F.col("user_id"))).cast("bigint").alias("installers"),
    )


def channel_unique_users_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per channel per hour, uninstalls excluded."""
    ev = without_uninstalls(market_events(spark, folder)).select(
        "channel", "user_id", tumbling_end("ts_ms", "1 hour", unit_ms=1).alias("window_end"))
    return ev.groupBy("window_end", "channel").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))


def installs_by_last_touch(spark: SparkSession, folder: str) -> DataFrame:
    """Installs per day, credited to the channel where the user last viewed or downloaded the app before."""
    touch = F.when(F.col("behavior").isin("view", "download"), F.struct("channel"))
    events = latest_value(market_events(spark, folder), ["user_id"], "ts_ms", touch, "touch", ties=("seq",), span=3_600_000)
    return events.where("behavior = 'install'").groupBy(
        F.date_from_unix_date(F.floor(F.col("ts_ms") / 86_400_000).cast("int")).alias("day"),
        F.col("touch").isNotNull().alias("touched"), F.col("touch.channel").alias("channel"),
    ).agg(F.count("*").alias("installs"))


def _slide_sql(keys: str) -> str:
    k = f"{keys}, " if keys else ""
    return f"""
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3600000) * 1000) AS window_end, {k}count(*) AS cnt
FROM (SELECT {k}(ts_ms // 5000 - i) * 5000 AS s FROM market_events, range(0, 720) t(i)
      WHERE behavior IS DISTINCT FROM 'uninstall')
GROUP BY ALL"""


# DuckDB statements stating each query's expected result.
MARKETING_BY_CHANNEL_SQL = _slide_sql("channel, behavior")
MARKETING_TOTALS_SQL = _slide_sql("")
INSTALLS_BY_CHANNEL_DAILY_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(ts_ms // 86400000 AS INTEGER) AS DATE) AS day, channel,
       count(*) FILTER (WHERE behavior = 'install') AS installs,
       count(*) FILTER (WHERE behavior = 'uninstall') AS uninstalls,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'install') AS installers
FROM market_events WHERE behavior IN ('install', 'uninstall') GROUP BY ALL"""
CHANNEL_UNIQUE_USERS_HOURLY_SQL = """
SELECT make_timestamp((ts_ms // 3600000 * 3600000 + 3600000) * 1000) AS window_end, channel,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM market_events WHERE behavior IS DISTINCT FROM 'uninstall' GROUP BY ALL"""
STREAM_MARKETING_BY_CHANNEL_SQL = """
WITH s AS (SELECT seq, max(ts_ms) AS m FROM market_events GROUP BY seq),
p AS (SELECT seq, max(m) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM s),
w AS (SELECT channel, behavior, newest_before, (ts_ms // 5000 - i) * 5000 AS s
      FROM market_events JOIN p USING (seq), range(0, 720) t(i) WHERE behavior IS DISTINCT FROM 'uninstall')
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3600000) * 1000) AS window_end,
       channel, behavior, count(*) AS cnt
FROM w WHERE newest_before IS NULL OR newest_before < s + 3600000 GROUP BY ALL"""

INSTALLS_BY_LAST_TOUCH_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(ts_ms // 86400000 AS INTEGER) AS DATE) AS day, touch IS NOT NULL AS touched, touch.channel AS channel, count(*) AS installs
FROM (
  SELECT *, last_value(CASE WHEN behavior IN ('view', 'download') THEN {'channel': channel} END IGNORE NULLS)
              OVER (PARTITION BY user_id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS touch
  FROM market_events
) WHERE behavior = 'install' GROUP BY ALL"""
