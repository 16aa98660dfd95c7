"""Ad click statistics behind the click-fraud cap.

Every statistic counts only the clicks that pass the cap (the first 100 per
user, ad and UTC+8 day in arrival order); the warnings and the audit of dropped
clicks report the rest. Provinces and cities are grouped exactly as stored,
nulls forming their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import day_of_s, duration_s, floor_to
from tidemark.operators import caps
from tidemark.operators.order import prior_max
from tidemark.operators.windows import sliding_sum, sliding_top, tumbling_end
from tidemark.sources.tables import read_log

STORED = ["seq", "user_id", "ad_id", "province", "city", "ts_s"]


def ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "ad_clicks")


def ad_clicks_capped(spark: SparkSession, folder: str, cap: int = 100, zone_hours: float = 8) -> DataFrame:
    """Clicks passing the cap, with their UTC+8 ``day`` and ``click_no``."""
    return caps.kept_clicks(ad_clicks(spark, folder), cap, zone_hours).select(*STORED, "day", "click_no")


def ad_clicks_over_cap(spark: SparkSession, folder: str, cap: int = 100, zone_hours: float = 8) -> DataFrame:
    """Clicks dropped by the cap, for audit."""
    return caps.dropped_clicks(ad_clicks(spark, folder), cap, zone_hours).select(*STORED, "day", "click_no")


def ad_blacklist_warnings(spark: SparkSession, folder: str, cap: int = 100, zone_hours: float = 8) -> DataFrame:
    """One warning per user, ad and day over the cap."""
    return caps.warnings(ad_clicks(spark, folder), cap, zone_hours)


def ad_clicks_by_province(spark: SparkSession, folder: str, size="1 hour", slide="5 seconds",
                          cap: int = 100) -> DataFrame:
    """Kept clicks per province in sliding windows (720 per click at 1 h / 5 s)."""
    kept = caps.kept_clicks(ad_clicks(spark, folder), cap).select("province", "ts_s")
    return sliding_sum(kept, "ts_s", ["province"], size, slide)


def ad_clicks_by_province_daily(spark: SparkSession, folder: str, cap: int = 100, zone_hours: float = 8) -> DataFrame:
    """Kept clicks and distinct clicking users per province per UTC+8 day."""
    kept = caps.kept_clicks(ad_clicks(spark, folder), cap, zone_hours)
    return kept.groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users"))


def ad_clicks_by_city(spark: SparkSession, folder: str, cap: int = 100) -> DataFrame:
    """Kept clicks per province and city per UTC hour."""
    kept = caps.kept_clicks(ad_clicks(spark, folder), cap)
    return kept.select("province", "city", tumbling_end("ts_s", "1 hour").alias("window_end")) \
        .groupBy("window_end", "province", "city").agg(F.count(F.lit(1)).alias("cnt"))


def hot_ads(spark: SparkSession, folder: str, size="1 hour", slide="5 minutes", n: int = 5, cap: int = 100) -> DataFrame:
    """Top ``n`` ads by kept clicks in every sliding window, ties by ad id."""
    kept = caps.kept_clicks(ad_clicks(spark, folder), cap).select("ad_id", "ts_s")
    return sliding_top(kept, "ts_s", ["ad_id"], size, slide, n)


def late_ad_clicks(spark: SparkSession, folder: str, size="1 hour", slide="5 seconds", cap: int = 100) -> DataFrame:
    """Kept clicks that arrive after every window holding them has closed.

    ``P`` is the latest event time among all earlier arrivals (kept or not);
    a click is late when ``P`` reaches the end of its last window.
    """
    size_s, slide_s = duration_s(size), duration_s(slide)
    clicks = prior_max(ad_clicks(spark, folder), "seq", "ts_s", "_p")
    kept = caps.kept_clicks(clicks, cap)
    last_end = F.floor(F.col("ts_s") / F.lit(slide_s)).cast("bigint") * F.lit(slide_s) + F.lit(size_s)
    return kept.where(F.col("_p") >= last_end).select(
        "seq", "user_id", "ad_id", "province", "ts_s", (F.col("_p") - F.col("ts_s")).alias("behind_s"))


def ad_clicks_by_province_late_audit(spark: SparkSession, folder: str, size="1 hour", slide="5 seconds", cap: int = 100) -> DataFrame:
    """Kept clicks that arrive after some, but not all, of their windows have closed, and how many they miss."""
    size_s, slide_s = duration_s(size), duration_s(slide)
    kept = caps.kept_clicks(prior_max(ad_clicks(spark, folder), "seq", "ts_s", "_p"), cap)
    missed = F.floor((F.col("_p") - floor_to("ts_s", slide_s)) / slide_s).cast("int")
    return kept.select(*STORED, (F.col("_p") - F.col("ts_s")).alias("behind_s"), missed.alias("missed_windows")) \
        .where(F.col("missed_windows").between(1, size_s // slide_s - 1))


_DAY8 = "CAST(DATE '1970-01-01' + CAST((ts_s + 28800) // 86400 AS INTEGER) AS DATE)"
_NUMBERED = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS INTEGER) AS click_no
FROM (SELECT *, {_DAY8} AS day FROM ad_clicks)"""
_KEPT = f"SELECT * FROM ({_NUMBERED}) WHERE click_no <= 100"

# DuckDB statements stating each query's expected result.
AD_CLICKS_CAPPED_SQL = _KEPT
AD_CLICKS_OVER_CAP_SQL = f"SELECT * FROM ({_NUMBERED}) WHERE click_no > 100"
AD_BLACKLIST_WARNINGS_SQL = f"""
SELECT user_id, ad_id, day, seq, 'Click ad over 100 times today' AS warning_msg
FROM ({_NUMBERED}) WHERE click_no = 101"""
AD_CLICKS_BY_PROVINCE_SQL = f"""
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end,
       province, count(*) AS cnt
FROM (SELECT province, (ts_s // 5 - i) * 5 AS s FROM ({_KEPT}), range(0, 720) t(i)) GROUP BY ALL"""
AD_CLICKS_BY_PROVINCE_DAILY_SQL = f"""
SELECT day, province, count(*) AS clicks, count(DISTINCT user_id) AS users FROM ({_KEPT}) GROUP BY ALL"""
AD_CLICKS_BY_CITY_SQL = f"""
SELECT make_timestamp((ts_s // 3600 * 3600 + 3600) * 1000000) AS window_end, province, city, count(*) AS cnt
FROM ({_KEPT}) GROUP BY ALL"""
HOT_ADS_SQL = f"""
WITH c AS (
  SELECT make_timestamp(((ts_s // 300 - i) * 300 + 3600) * 1000000) AS window_end, ad_id, count(*) AS cnt
  FROM ({_KEPT}), range(0, 12) t(i) GROUP BY ALL)
SELECT window_end, ad_id, cnt,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, ad_id) AS INTEGER) AS row_num
FROM c QUALIFY row_num <= 5"""
_PRIOR = """max(ts_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
LATE_AD_CLICKS_SQL = f"""
SELECT seq, user_id, ad_id, province, ts_s, p - ts_s AS behind_s
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS INTEGER) AS click_no
      FROM (SELECT *, {_DAY8} AS day, {_PRIOR} AS p FROM ad_clicks))
WHERE click_no <= 100 AND p >= ts_s // 5 * 5 + 3600"""
_KEPT_WITH_PRIOR = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY seq) AS INTEGER) AS click_no
  FROM (SELECT *, {_DAY8} AS day, {_PRIOR} AS p FROM ad_clicks))
WHERE click_no <= 100"""
STREAM_AD_CLICKS_BY_PROVINCE_SQL = f"""
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end,
       province, count(*) AS cnt
FROM (SELECT province, p, (ts_s // 5 - i) * 5 AS s FROM ({_KEPT_WITH_PRIOR}), range(0, 720) t(i))
WHERE p IS NULL OR p < s + 3600
GROUP BY ALL"""
AD_BLACKLIST_TABLE_SQL = f"""
SELECT user_id, ad_id, day, count(*) AS clicks, count(*) - 100 AS dropped,
       max(CASE WHEN click_no = 101 THEN seq END) AS first_blocked_seq, max(ts_s) AS last_ts_s
FROM ({_NUMBERED}) GROUP BY user_id, ad_id, day HAVING count(*) > 100"""

AD_CLICKS_BY_PROVINCE_LATE_AUDIT_SQL = f"""
SELECT seq, user_id, ad_id, province, city, ts_s, p - ts_s AS behind_s, CAST((p - ts_s // 5 * 5) // 5 AS INTEGER) AS missed_windows
FROM ({_NUMBERED}) JOIN (
  SELECT seq AS arrival, max(max(ts_s)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM ad_clicks GROUP BY seq
) ON seq = arrival
WHERE click_no <= 100 AND (p - ts_s // 5 * 5) // 5 BETWEEN 1 AND 719"""
