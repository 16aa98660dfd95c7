"""What shop users do in a visit and on the way to a purchase."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import day_of_s, seconds_to_ts
from tidemark.operators.histories import latest_value
from tidemark.plans.items import behavior_events, page_view_rows

#: Pairs are written out for hours with up to so many items.
FEW = 32


def user_sessions(spark: SparkSession, folder: str, gap_s: int = 1800) -> DataFrame:
    """Visits of each user: rows at most ``gap_s`` seconds apart, with their views, purchases and items."""
    events = behavior_events(spark, folder).select("user_id", "item_id", "behavior", "ts_s")
    # Most users do little in an hour, so days hand over far fewer ends than hours would.
    timed = latest_value(events, ["user_id"], "ts_s", F.col("ts_s"), "_previous", span=86_400)
    opens = F.col("_previous").isNull() | (F.col("ts_s") - F.col("_previous") > gap_s)
    # Of rows at the same second the one that opens the visit comes first, so all of them join it.
    timed = timed.withColumn("_follows", ~opens)
    visits = latest_value(timed, ["user_id"], "ts_s", F.when(~F.col("_follows"), F.col("ts_s")), "_start", ties=("_follows",), span=86_400, inclusive=True)
    return visits.groupBy("user_id", "_start").agg(
        F.max("ts_s").alias("_end"),
        F.count("*").alias("events"),
        F.count_if(F.col("behavior") == "pv").alias("pv"),
        F.count_if(F.col("behavior") == "buy").alias("buy"),
        F.countDistinct("item_id").alias("items"),
    ).select("user_id", seconds_to_ts("_start").alias("session_start"), seconds_to_ts("_end").alias("session_end"), "events", "pv", "buy", "items")


def view_to_purchase_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and day of a user's first view of an item: how many such views led to the cart and to a purchase."""
    def when(word: str):
        return F.when(F.col("behavior") == word, F.col("ts_s"))

    paths = behavior_events(spark, folder).where(F.col("behavior").isin("pv", "cart", "buy")) \
        .groupBy("user_id", "item_id", "category_id") \
        .agg(F.min(when("pv")).alias("first_view"), F.max(when("cart")).alias("last_cart"), F.max(when("buy")).alias("last_buy")) \
        .where("first_view IS NOT NULL")
    return paths.groupBy(day_of_s("first_view").alias("day"), "category_id").agg(
        F.count("*").alias("viewed"),
        F.count_if(F.col("last_cart") >= F.col("first_view")).alias("carted"),
        F.count_if(F.col("last_buy") >= F.col("first_view")).alias("bought"),
    ).withColumn("buy_rate", F.col("bought") / F.col("viewed"))


def items_viewed_together(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """For each item the ``n`` others that most users viewed within the same hour.

    The pairs of an hour grow with the square of its items, so only those of hours with up to :data:`FEW` items are
    written out and counted, each from one side and then mirrored. Fuller hours stay lists, which go to each block of items that
    they touch, and are counted there item by item.
    """
    events = behavior_events(spark, folder)
    hours = page_view_rows(events).where("user_id IS NOT NULL").groupBy("user_id", F.floor(F.col("ts_s") / 3600).alias("hour")).agg(F.collect_set("item_id").alias("items"))
    pairs = hours.where(F.size("items") <= FEW).select(F.explode("items").alias("item_id"), "items").select("item_id", F.explode("items").alias("other_item_id"))
    pairs = pairs.where("item_id < other_item_id").groupBy("item_id", "other_item_id").agg(F.count("*").alias("together"))
    mirrored = pairs.select("together", F.explode(F.array(
        F.struct("item_id", "other_item_id"),
        F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))).alias("p")).select("p.*", "together")
    # A block has the items of about a million rows. An odd number spreads ids with a common even step, too.
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), events.count() >> 20) | 1
    block = lambda item: F.pmod(item, F.lit(blocks))
    full = hours.where(F.size("items") > FEW).select("items", F.explode(F.array_distinct(F.transform("items", block))).alias("block"))
    few = mirrored.withColumn("block", block(F.col("item_id")))
    return few.groupBy("block").cogroup(full.groupBy("block")).applyInPandas(
        lambda key, few, full: leading_partners(few, [*full["items"]], key[0], blocks, n), "item_id BIGINT, other_item_id BIGINT, together BIGINT, row_num INT")


def leading_partners(pairs: pd.DataFrame, hours: list[np.ndarray], block: int, blocks: int, n: int) -> pd.DataFrame:
    """The ``n`` leading partners of each item of one block, from counted ``pairs`` and the item lists of full ``hours``."""
    columns, found = ["item_id", "other_item_id", "together"], []
    pairs = pairs[columns].sort_values("item_id", ignore_index=True)
    own = [h[h % blocks == block] for h in hours]
    items, at = np.concatenate([np.empty(0, "int64"), *own]), np.repeat(np.arange(len(own)), [len(x) for x in own])
    order = np.argsort(items, kind="stable")
    items, starts = np.unique(items[order], return_index=True)
    low, high = (np.searchsorted(pairs["item_id"], items, side) for side in ("left", "right"))
    others, counts = pairs["other_item_id"].to_numpy(), pairs["together"].to_numpy()
    for item, visits, a, b in zip(items, np.split(at[order], starts)[1:], low, high, strict=True):
        partners, together = np.unique(np.concatenate([hours[i] for i in visits]), return_counts=True)
        together[np.searchsorted(partners, item)] = 0
        if a < b:
            partners, where = np.unique(np.concatenate([partners, others[a:b]]), return_inverse=True)
            together = np.bincount(where, np.concatenate([together, counts[a:b]])).astype("int64")
        if len(partners) > n:
            high_enough = together >= np.partition(together, -n)[-n]
            partners, together = partners[high_enough], together[high_enough]
        best = np.argsort(-together, kind="stable")[:n]
        found.append(np.stack([np.full(len(best), item), partners[best], together[best]], axis=1))
    rest = pairs[~pairs["item_id"].isin(items)]
    full = pd.DataFrame(np.concatenate([np.empty((0, 3), "int64"), *found]), columns=columns)
    ranked = pd.concat([rest, full]).query("together > 0").sort_values(["item_id", "together", "other_item_id"], ascending=[True, False, True])
    ranked["row_num"] = ranked.groupby("item_id").cumcount() + 1
    return ranked[ranked["row_num"] <= n]


# DuckDB statements stating each query's expected result.
USER_SESSIONS_SQL = """
WITH gaps AS (
  SELECT *, CAST(coalesce(ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) > 1800, true) AS INTEGER) AS opens FROM user_behavior
), visits AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts_s RANGE UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT user_id, make_timestamp(min(ts_s) * 1000000) AS session_start, make_timestamp(max(ts_s) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'buy') AS buy, count(DISTINCT item_id) AS items
FROM visits GROUP BY user_id, visit"""
VIEW_TO_PURCHASE_DAILY_SQL = """
WITH first AS (
  SELECT user_id, item_id, category_id, min(ts_s) AS t FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL
), led AS (
  SELECT f.*, bool_or(coalesce(b.behavior = 'cart', false)) AS cart, bool_or(coalesce(b.behavior = 'buy', false)) AS buy
  FROM first f LEFT JOIN user_behavior b ON b.user_id IS NOT DISTINCT FROM f.user_id AND b.item_id IS NOT DISTINCT FROM f.item_id
    AND b.category_id IS NOT DISTINCT FROM f.category_id AND b.ts_s >= f.t
  GROUP BY ALL
)
SELECT CAST(make_timestamp(t * 1000000) AS DATE) AS day, category_id, count(*) AS viewed, count(*) FILTER (cart) AS carted,
       count(*) FILTER (buy) AS bought, count(*) FILTER (buy) / count(*) AS buy_rate
FROM led GROUP BY ALL"""
ITEMS_VIEWED_TOGETHER_SQL = """
WITH v AS (SELECT DISTINCT user_id, floor(ts_s / 3600) AS hour, item_id FROM user_behavior WHERE behavior = 'pv')
SELECT a.item_id, b.item_id AS other_item_id, count(*) AS together,
       CAST(row_number() OVER (PARTITION BY a.item_id ORDER BY count(*) DESC, b.item_id) AS INTEGER) AS row_num
FROM v a JOIN v b ON a.user_id = b.user_id AND a.hour = b.hour AND a.item_id <> b.item_id
GROUP BY a.item_id, b.item_id QUALIFY row_num <= 5"""
