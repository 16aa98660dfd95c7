"""The click-fraud cap: the first ``cap`` clicks per user, ad and day pass.

Clicks of a ``(user_id, ad_id, day)`` are numbered in arrival order
(``seq``); copies of one arrival are successive clicks. ``day`` is the
calendar date of the event time in a fixed zone (UTC+8 by default), so a
key's count starts again when its day changes, however late a click lands.

Kept clicks and the warning need only the first ``cap + 1`` numbers of a
key, so they use ``row_number() <= cap + 1``, which Spark limits per key on
both sides of the shuffle: a key clicked a billion times still moves at
most ``cap + 1`` rows per map task. Numbering every click (for the audit of
dropped clicks) uses the bucketed numbering of :mod:`tidemark.operators.order`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import day_of_s
from tidemark.operators.order import join_null_safe, number_within

KEY = ["user_id", "ad_id", "day"]
WARNING_TEMPLATE = "Click ad over %d times today"


def with_day(clicks: DataFrame, zone_hours: float = 8) -> DataFrame:
    return clicks.withColumn("day", day_of_s("ts_s", zone_hours))


def first_clicks(clicks: DataFrame, limit: int, zone_hours: float = 8) -> DataFrame:
    """Clicks numbered ``click_no`` within their key, only numbers up to ``limit``."""
    w = Window.partitionBy(*KEY).orderBy("seq")
    return (
        with_day(clicks, zone_hours)
        .withColumn("click_no", F.row_number().over(w))
        .where(F.col("click_no") <= limit)
    )


def kept_clicks(clicks: DataFrame, cap: int = 100, zone_hours: float = 8) -> DataFrame:
    """Clicks that pass the cap, with ``day`` and ``click_no``."""
    return first_clicks(clicks, cap, zone_hours)


def dropped_clicks(clicks: DataFrame, cap: int = 100, zone_hours: float = 8) -> DataFrame:
    """Clicks beyond the cap, with ``day`` and ``click_no``."""
    numbered = number_within(with_day(clicks, zone_hours), KEY, "seq", "click_no")
    return numbered.where(F.col("click_no") > cap)


def warnings(clicks: DataFrame, cap: int = 100, zone_hours: float = 8) -> DataFrame:
    """One warning per key over the cap, at its click number ``cap + 1``."""
    return (
        first_clicks(clicks, cap + 1, zone_hours)
        .where(F.col("click_no") == cap + 1)
        .select(*KEY, "seq", F.format_string(WARNING_TEMPLATE, F.lit(cap)).alias("warning_msg"))
    )
