"""Site traffic from the shop behaviour log: page views and unique visitors.

Hourly windows are epoch-aligned and half-open in UTC. Spark's two-phase
aggregation (partial counts per task, then a shuffle of the partials)
spreads a dominant hour or key over all tasks, so no salting is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import day_of_s
from tidemark.operators.ranking import top_n
from tidemark.operators.windows import tumbling_end
from tidemark.plans.items import behavior_events, page_view_rows


def _hourly_pv(spark: SparkSession, folder: str) -> DataFrame:
    return page_view_rows(behavior_events(spark, folder)).select(
        "user_id", "item_id", "category_id", tumbling_end("ts_s", "1 hour").alias("window_end"))


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Number of page views per event-time hour."""
    return _hourly_pv(spark, folder).groupBy("window_end").agg(F.count(F.lit(1)).alias("cnt"))


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct page-viewing users per hour."""
    return _hourly_pv(spark, folder).groupBy("window_end").agg(F.countDistinct("user_id").alias("uv"))


def pv_uv_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Page views, unique visitors and views per visitor, per hour."""
    return (
        _hourly_pv(spark, folder)
        .groupBy("window_end")
        .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv"))
        .withColumn("views_per_visitor", F.col("pv") / F.col("uv"))
    )


def unique_visitors_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct page-viewing users per UTC day."""
    return (
        page_view_rows(behavior_events(spark, folder))
        .select("user_id", day_of_s("ts_s").alias("day"))
        .groupBy("day").agg(F.countDistinct("user_id").alias("uv"))
    )


def unique_visitors_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct page-viewing users per hour with HyperLogLog++.

    Each task keeps one fixed-size register array per hour, whatever the
    number of users, and merging registers does not depend on row order or
    partitioning. ``rsd`` is the target relative standard deviation.
    """
    return _hourly_pv(spark, folder).groupBy("window_end").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("uv_estimate"))


def behavior_mix_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw behaviour value per hour (dirty spellings kept apart)."""
    return (
        behavior_events(spark, folder)
        .select("behavior", tumbling_end("ts_s", "1 hour").alias("window_end"))
        .groupBy("window_end", "behavior").agg(F.count(F.lit(1)).alias("cnt"))
    )


def category_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct page-viewing users and page views per category per hour."""
    return _hourly_pv(spark, folder).groupBy("window_end", "category_id").agg(
        F.countDistinct("user_id").alias("uv"), F.count(F.lit(1)).alias("pv"))


def hot_users(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top ``n`` users by page views per hour, ties by user id."""
    counts = _hourly_pv(spark, folder).groupBy("window_end", "user_id").agg(F.count(F.lit(1)).alias("cnt"))
    return top_n(counts, ["window_end"], "cnt", ["user_id"], n).select("window_end", "user_id", "cnt", "row_num")


_HOUR = "make_timestamp((ts_s // 3600 * 3600 + 3600) * 1000000)"
_DAY = "CAST(DATE '1970-01-01' + CAST(ts_s // 86400 AS INTEGER) AS DATE)"

# DuckDB statements stating each query's expected result.
PAGE_VIEWS_SQL = f"SELECT {_HOUR} AS window_end, count(*) AS cnt FROM user_behavior WHERE behavior = 'pv' GROUP BY 1"
UNIQUE_VISITORS_SQL = (
    f"SELECT {_HOUR} AS window_end, count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv' GROUP BY 1")
PV_UV_HOURLY_SQL = f"""
SELECT {_HOUR} AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(*) / count(DISTINCT user_id) AS views_per_visitor
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1"""
UNIQUE_VISITORS_DAILY_SQL = (
    f"SELECT {_DAY} AS day, count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv' GROUP BY 1")
BEHAVIOR_MIX_HOURLY_SQL = f"SELECT {_HOUR} AS window_end, behavior, count(*) AS cnt FROM user_behavior GROUP BY ALL"
CATEGORY_UNIQUE_VISITORS_SQL = f"""
SELECT {_HOUR} AS window_end, category_id, count(DISTINCT user_id) AS uv, count(*) AS pv
FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL"""
HOT_USERS_SQL = f"""
WITH c AS (SELECT {_HOUR} AS window_end, user_id, count(*) AS cnt FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL)
SELECT window_end, user_id, cnt,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, user_id) AS INTEGER) AS row_num
FROM c QUALIFY row_num <= 10"""

# Largest ts_s among rows with a smaller seq, per behaviour row.
_NEWEST_BEFORE = """
WITH s AS (SELECT seq, max(ts_s) AS m FROM user_behavior GROUP BY seq),
p AS (SELECT seq, max(m) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM s)
SELECT b.*, p.newest_before FROM user_behavior b JOIN p USING (seq)
"""
_COUNTED_IN_HOUR = f"""
SELECT *, ts_s // 3600 * 3600 + 3600 AS end_s FROM ({_NEWEST_BEFORE})
WHERE behavior = 'pv' AND (newest_before IS NULL OR newest_before < ts_s // 3600 * 3600 + 3600)
"""
STREAM_PAGE_VIEWS_SQL = f"SELECT make_timestamp(end_s * 1000000) AS window_end, count(*) AS cnt FROM ({_COUNTED_IN_HOUR}) GROUP BY 1"
STREAM_UNIQUE_VISITORS_SQL = (
    f"SELECT make_timestamp(end_s * 1000000) AS window_end, count(DISTINCT user_id) AS uv FROM ({_COUNTED_IN_HOUR}) GROUP BY 1")
