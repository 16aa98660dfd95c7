"""Login monitoring: failed-login bursts and hourly login statistics.

Burst detection is a sequential rule between two events that are no failures,
so each such run of failures is scanned in order on its own, in one
Arrow-batched pass per partition (see :mod:`tidemark.operators.bursts`). The hourly statistics
are plain two-phase aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.bursts import FAIL, arrival_bursts, event_time_bursts, with_message
from tidemark.operators.histories import latest_value
from tidemark.operators.order import join_null_safe
from tidemark.operators.windows import tumbling_end
from tidemark.sources.tables import read_log

_WARNING_COLS = ["user_id", "first_seq", "first_fail_time", "last_fail_time", "fail_count", "warning_msg"]


def login_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "logins")


def login_fail_warnings(spark: SparkSession, folder: str, within: int = 2, delay: int = 3) -> DataFrame:
    """Failed-login warnings by the arrival-order timer rule.

    Rows apply in arrival order; the watermark trails the largest event time
    by ``delay`` seconds, and a user's burst closes once the watermark passes
    its first failure plus ``within`` seconds.
    """
    found = arrival_bursts(login_events(spark, folder), within=within, delay=delay, min_count=2)
    return with_message(found).select(*_WARNING_COLS)


def login_fail_event_time(spark: SparkSession, folder: str, within: int = 2) -> DataFrame:
    """Failed-login warnings by event time alone, whatever the arrival order."""
    found = event_time_bursts(login_events(spark, folder), key="user_id", within=within, min_count=2)
    return with_message(found).select(*_WARNING_COLS)


def login_fail_warnings_by_ip(spark: SparkSession, folder: str, within: int = 2) -> DataFrame:
    """Failure bursts from one client address, with the number of users they target."""
    found = event_time_bursts(login_events(spark, folder), key="ip", within=within, min_count=2, with_users=True)
    return found.select("ip", "first_seq", "first_fail_time", "last_fail_time", "fail_count", "users")


def ip_login_failures_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Failed logins and distinct targeted users per address per hour."""
    return (
        login_events(spark, folder)
        .where(F.col("event_type") == F.lit(FAIL))
        .select("ip", "user_id", tumbling_end("ts_s", "1 hour").alias("window_end"))
        .groupBy("window_end", "ip")
        .agg(F.count(F.lit(1)).alias("fails"), F.countDistinct("user_id").alias("users"))
    )


def login_events_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Login events and distinct users per raw event type per hour."""
    return (
        login_events(spark, folder)
        .select("event_type", "user_id", tumbling_end("ts_s", "1 hour").alias("window_end"))
        .groupBy("window_end", "event_type")
        .agg(F.count(F.lit(1)).alias("cnt"), F.countDistinct("user_id").alias("users"))
    )


def _with_run(events: DataFrame) -> DataFrame:
    """Login events with ``fails``, their ``position`` in the user's history and the position of the last event before them that was no failure."""
    events = events.withColumn("fails", F.col("event_type").eqNullSafe(FAIL)).withColumn("position", F.struct("ts_s", "seq"))
    return latest_value(events, ["user_id"], "ts_s", F.when(~F.col("fails"), F.col("position")), "run", ties=("seq",))


def login_fail_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of a user's failed logins with their length and span, for tuning the burst rule."""
    runs = _with_run(login_events(spark, folder)).where("fails").groupBy("user_id", "run").agg(
        F.min("position").alias("first"), F.max("ts_s").alias("last_fail_time"), F.count("*").alias("fail_count"))
    return runs.select("user_id", F.col("first.seq").alias("first_seq"), F.col("first.ts_s").alias("first_fail_time"), "last_fail_time",
                       "fail_count", (F.col("last_fail_time") - F.col("first.ts_s")).alias("span_s"))


def logins_after_failures(spark: SparkSession, folder: str, min_fails: int = 2) -> DataFrame:
    """Successful logins right after ``min_fails`` or more failures, and whether the address is new for the user."""
    events = _with_run(login_events(spark, folder))
    # A copy of the event that starts a run stands at the run's own position and does not end it.
    ends = ~F.col("fails") & (F.col("run").isNull() | (F.col("position") > F.col("run")))
    failed_at = F.when(F.col("fails"), F.col("ts_s"))
    runs = events.groupBy("user_id", "run").agg(
        F.max(F.when(ends, F.struct("position", "event_type", "ip"))).alias("end"), F.count_if("fails").alias("fail_count"),
        F.min(failed_at).alias("first_fail_time"), F.max(failed_at).alias("last_fail_time"))
    found = runs.where((F.col("end.event_type") == "success") & (F.col("fail_count") >= min_fails)).select(
        "user_id", "end.position", "end.ip", "fail_count", "first_fail_time", "last_fail_time")
    first_use = events.where("event_type = 'success' AND ip IS NOT NULL").groupBy("user_id", "ip").agg(F.min("position").alias("first_use"))
    return join_null_safe(found, first_use, ["user_id", "ip"], "left").select(
        "user_id", "position.seq", "position.ts_s", "ip", "fail_count", "first_fail_time", "last_fail_time",
        (F.col("position") == F.col("first_use")).alias("new_ip"))


_HOUR = "make_timestamp((ts_s // 3600 * 3600 + 3600) * 1000000)"

# DuckDB statements stating each query's expected result.
IP_LOGIN_FAILURES_HOURLY_SQL = f"""
SELECT {_HOUR} AS window_end, ip, count(*) AS fails, count(DISTINCT user_id) AS users
FROM logins WHERE event_type = 'fail' GROUP BY ALL"""
LOGIN_EVENTS_HOURLY_SQL = f"""
SELECT {_HOUR} AS window_end, event_type, count(*) AS cnt, count(DISTINCT user_id) AS users
FROM logins GROUP BY ALL"""

_RUNS = """
SELECT *, sum(CAST(NOT fails AS INTEGER)) OVER h - CAST(NOT fails AS INTEGER) AS run
FROM (SELECT *, coalesce(event_type = 'fail', false) AS fails FROM logins)
WINDOW h AS (PARTITION BY user_id ORDER BY ts_s, seq ROWS UNBOUNDED PRECEDING)"""
LOGIN_FAIL_SESSIONS_SQL = f"""
SELECT user_id, arg_min(seq, (ts_s, seq)) AS first_seq, min(ts_s) AS first_fail_time, max(ts_s) AS last_fail_time,
       count(*) AS fail_count, max(ts_s) - min(ts_s) AS span_s
FROM ({_RUNS}) WHERE fails GROUP BY user_id, run"""
LOGINS_AFTER_FAILURES_SQL = f"""
WITH r AS ({_RUNS}), f AS (
  SELECT user_id, run, count(*) AS fail_count, min(ts_s) AS first_fail_time, max(ts_s) AS last_fail_time FROM r WHERE fails GROUP BY ALL
)
SELECT r.user_id, r.seq, r.ts_s, r.ip, f.fail_count, f.first_fail_time, f.last_fail_time,
       CASE WHEN r.ip IS NOT NULL THEN NOT EXISTS (
         SELECT 1 FROM logins e WHERE e.event_type = 'success' AND e.user_id IS NOT DISTINCT FROM r.user_id AND e.ip = r.ip AND (e.ts_s, e.seq) < (r.ts_s, r.seq)) END AS new_ip
FROM r JOIN f ON r.user_id IS NOT DISTINCT FROM f.user_id AND r.run = f.run
WHERE r.event_type = 'success' AND f.fail_count >= 2"""
