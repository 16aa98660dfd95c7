"""Trending items and categories from the shop behaviour log.

Page views are rows whose ``behavior`` is exactly ``pv``; every row counts
in its event-time windows however late it arrived, and repeated rows count
each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import day_of_s, duration_s, floor_to, seconds_to_ts
from tidemark.operators.order import prior_max
from tidemark.operators.ranking import top_n
from tidemark.operators.reports import ITEM_LABEL, leaderboard
from tidemark.operators.windows import PaneSpec, sliding_sum, sliding_top
from tidemark.sources.tables import read_log


def behavior_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_log(spark, folder, "user_behavior")


def page_view_rows(events: DataFrame, behavior: str = "pv") -> DataFrame:
    """Rows whose behaviour equals ``behavior`` exactly (null never does)."""
    return events.where(F.col("behavior") == F.lit(behavior))


def item_window_counts(events: DataFrame, key: str = "item_id", size="1 hour", slide="5 minutes") -> DataFrame:
    return sliding_sum(page_view_rows(events).select(key, "ts_s"), "ts_s", [key], size, slide)


def item_view_counts(spark: SparkSession, folder: str, size="1 hour", slide="5 minutes") -> DataFrame:
    """Page-view count of every item in every sliding window."""
    return item_window_counts(behavior_events(spark, folder), "item_id", size, slide).select(
        "window_start", "window_end", "item_id", "cnt")


def most_viewed(events: DataFrame, key: str, size: str, slide: str, n: int) -> DataFrame:
    return sliding_top(page_view_rows(events).select(key, "ts_s"), "ts_s", [key], size, slide, n)


def hot_items(spark: SparkSession, folder: str, size="1 hour", slide="5 minutes", n: int = 5) -> DataFrame:
    """Top ``n`` items by page views in every sliding window, ties by item id."""
    return most_viewed(behavior_events(spark, folder), "item_id", size, slide, n)


def hot_categories(spark: SparkSession, folder: str, size="1 hour", slide="5 minutes", n: int = 5) -> DataFrame:
    """Top ``n`` item categories by page views in every sliding window."""
    return most_viewed(behavior_events(spark, folder), "category_id", size, slide, n)


def hot_items_report(spark: SparkSession, folder: str, size="1 hour", slide="5 minutes", n: int = 5,
                     key_label: str = ITEM_LABEL) -> DataFrame:
    """One printable leaderboard per window of the hot-items ranking."""
    return leaderboard(hot_items(spark, folder, size, slide, n), "item_id", key_label)


def _daily_top(events: DataFrame, keys: list[str], rank_key: str, n: int, behavior: str = "pv") -> DataFrame:
    daily = (
        page_view_rows(events, behavior)
        .select(day_of_s("ts_s").alias("day"), *keys, rank_key)
        .groupBy("day", *keys, rank_key)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return top_n(daily, ["day", *keys], "cnt", [rank_key], n).select("day", *keys, rank_key, "cnt", "row_num")


def hot_items_daily(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Top ``n`` items by page views per UTC day."""
    return _daily_top(behavior_events(spark, folder), [], "item_id", n)


def hot_items_per_category(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Top ``n`` items by page views within each category per UTC day."""
    return _daily_top(behavior_events(spark, folder), ["category_id"], "item_id", n)


def hot_purchased_items(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top ``n`` items by purchases (behaviour exactly ``buy``) per UTC day."""
    return _daily_top(behavior_events(spark, folder), [], "item_id", n, behavior="buy")


def item_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per item and UTC day: views, carts, favourites, purchases, distinct viewers."""
    ev = behavior_events(spark, folder).select("item_id", "user_id", "behavior", day_of_s("ts_s").alias("day"))

    def n(word: str):
        return F.count(F.when(F.col("behavior") == word, F.lit(1))).cast("bigint").alias(word)

    return ev.groupBy("day", "item_id").agg(
        n("pv"), n("cart"), n("fav"), n("buy"),
        F.countDistinct(F.when(F.col("behavior") == "pv", F.col("user_id"))).cast("bigint").alias("viewers"),
    )



def hot_items_approx(spark: SparkSession, folder: str, size="1 hour", slide="5 minutes", n: int = 5,
                     error: float = 0.001) -> DataFrame:
    """Approximate top ``n`` items per sliding window, each estimate within ``error`` times the window's views.

    Views are counted per item and pane (``gcd(size, slide)``). In each pane
    only items with at least ``error`` times the pane's views survive, plus
    the pane's own top ``n``, so at most ``1 / error + n`` partials per pane
    reach the window sweep, however many distinct items the log holds. An
    item loses fewer than ``error * N_pane`` views in each pane where it is
    dropped, so adding ``floor(error * N)`` (``N`` the window's views) to its
    surviving count gives ``est_cnt`` with ``c <= est_cnt <= c + error * N``.
    The pane's top ``n`` keeps every window with at least ``n`` items at
    ``n`` ranked rows.
    """
    spec = PaneSpec(size, slide)
    pv = page_view_rows(behavior_events(spark, folder)).select(
        "item_id", F.floor(F.col("ts_s") / F.lit(spec.width)).cast("bigint").alias("pane"))
    per_item = pv.groupBy("pane", "item_id").agg(F.count(F.lit(1)).alias("c"))
    per_pane = per_item.groupBy("pane").agg(F.sum("c").alias("n_pane"))
    heavy = per_item.join(per_pane, "pane").where(F.col("c") >= F.col("n_pane") * F.lit(error)).drop("n_pane")
    top = top_n(per_item, ["pane"], "c", ["item_id"], n).select("pane", "item_id", "c")
    kept = heavy.unionByName(top).distinct()

    def at_pane_start(df: DataFrame) -> DataFrame:
        return df.withColumn("t", F.col("pane") * F.lit(spec.width)).drop("pane")

    counts = sliding_sum(at_pane_start(kept), "t", ["item_id"], size, slide, measures={"f": F.sum("c")})
    totals = sliding_sum(at_pane_start(per_pane), "t", [], size, slide, measures={"views": F.sum("n_pane")})
    est = counts.join(totals.select("window_end", "views"), "window_end").select(
        "window_end", "item_id",
        (F.col("f") + F.floor(F.col("views") * F.lit(error))).cast("bigint").alias("est_cnt"))
    return top_n(est, ["window_end"], "est_cnt", ["item_id"], n).select("window_end", "item_id", "est_cnt", "row_num")


def with_newest_before(events: DataFrame, time_col: str = "ts_s", out_col: str = "newest_before") -> DataFrame:
    """Add the largest event time among all rows that arrived earlier (smaller ``seq``)."""
    return prior_max(events, "seq", time_col, out_col)


def hot_items_in_arrival_order(spark: SparkSession, folder: str, size="1 hour", slide="5 minutes",
                               n: int = 5) -> DataFrame:
    """Final hot-items ranking per window when time only moves forward in arrival order.

    A page view counts in a window ending at ``e`` only if every earlier
    arrival has an event time before ``e``: windows already passed by the
    newest earlier event are closed to it.
    """
    pv = page_view_rows(with_newest_before(behavior_events(spark, folder))).select("item_id", "ts_s", "newest_before")
    return sliding_top(pv, "ts_s", ["item_id"], size, slide, n, min_end=F.col("newest_before") + F.lit(1))


def late_behavior_events(spark: SparkSession, folder: str, size="1 hour", slide="5 minutes") -> DataFrame:
    """Page views that arrive after every window holding them has closed, for audit."""
    size_s, slide_s = duration_s(size), duration_s(slide)
    pv = page_view_rows(with_newest_before(behavior_events(spark, folder)))
    last_end = floor_to("ts_s", slide_s) + F.lit(size_s)
    return pv.where(F.col("newest_before") >= last_end).select(
        "seq", "user_id", "item_id", "ts_s", (F.col("newest_before") - F.col("ts_s")).alias("behind_s"))

# The hot-items ranking as one SQL statement over a named view of behaviour
# events with an event-time column ``ts``. Views are counted per pane first. An item's count changes
# where a pane enters a window and where it leaves it, so a running sum gives the counts. An item has at least the views of any of
# a window's panes there, so only items that reach the pane's n-th highest count are ranked.
HOT_ITEMS_STATEMENT = """
WITH panes AS (
  SELECT item_id, window(ts, '{pane_s} seconds').start AS pane, count(*) AS views
  FROM {view}
  WHERE behavior = 'pv'
  GROUP BY item_id, window(ts, '{pane_s} seconds')
), bounds AS (
  SELECT window(pane, '{size}', '{slide}').end AS window_end, max(views) AS least
  FROM (SELECT pane, views, row_number() OVER (PARTITION BY pane ORDER BY views DESC) AS place FROM panes)
  WHERE place = {n}
  GROUP BY window(pane, '{size}', '{slide}')
), changes AS (
  SELECT item_id, change.at, change.views
  FROM (SELECT * FROM panes DISTRIBUTE BY item_id) LATERAL VIEW explode(array(
    named_struct('at', pane, 'views', views),
    named_struct('at', pane + INTERVAL {size}, 'views', -views))) AS change
), counts AS (
  SELECT item_id, at, sum(views) OVER (PARTITION BY item_id ORDER BY at) AS cnt,
         lead(at) OVER (PARTITION BY item_id ORDER BY at) AS until
  FROM changes
), windows AS (
  SELECT item_id, cnt, explode(sequence(at + INTERVAL {pane_s} seconds, until, INTERVAL {pane_s} seconds)) AS window_end
  FROM counts
  WHERE cnt > 0 AND until > at
)
SELECT item_id, window_end, cnt, row_num
FROM (
  SELECT item_id, window_end, cnt,
         row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
  FROM windows LEFT JOIN bounds USING (window_end)
  WHERE cnt >= coalesce(least, 0) AND pmod(unix_seconds(window_end) - {size_s}, {slide_s}) = 0
)
WHERE row_num <= {n}
"""


def register_behavior_view(events: DataFrame, view: str = "behavior_events") -> str:
    """Expose behaviour events as a named view with an event-time column ``ts``."""
    events.select("user_id", "item_id", "category_id", "behavior", seconds_to_ts("ts_s").alias("ts")) \
        .createOrReplaceTempView(view)
    return view


def hot_items_sql(spark: SparkSession, folder: str, size="1 hour", slide="5 minutes", n: int = 5,
                  view: str = "behavior_events") -> DataFrame:
    """The hot-items ranking stated as SQL over a registered view."""
    register_behavior_view(behavior_events(spark, folder), view)
    spec = PaneSpec(size, slide)
    return spark.sql(HOT_ITEMS_STATEMENT.format(pane_s=spec.width, size=size, slide=slide, size_s=spec.size_u, slide_s=spec.slide_u, n=n, view=view))


# DuckDB statements over the raw tables (registered as views under their
# names) that state each query's expected result; tests compare with them.
ITEM_VIEW_COUNTS_SQL = """
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end,
       item_id, count(*) AS cnt
FROM (SELECT item_id, (ts_s // 300 - i) * 300 AS s FROM user_behavior, range(0, 12) t(i) WHERE behavior = 'pv')
GROUP BY ALL
"""

HOT_ITEMS_SQL = """
WITH c AS (
  SELECT make_timestamp(((ts_s // 300 - i) * 300 + 3600) * 1000000) AS window_end, item_id, count(*) AS cnt
  FROM user_behavior, range(0, 12) t(i) WHERE behavior = 'pv' GROUP BY ALL
)
SELECT window_end, item_id, cnt,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
FROM c QUALIFY row_num <= 5
"""

HOT_ITEMS_SQL_SQL = """
SELECT item_id, window_end, cnt, row_num FROM (""" + HOT_ITEMS_SQL + ")"

HOT_CATEGORIES_SQL = """
WITH c AS (
  SELECT make_timestamp(((ts_s // 300 - i) * 300 + 3600) * 1000000) AS window_end, category_id, count(*) AS cnt
  FROM user_behavior, range(0, 12) t(i) WHERE behavior = 'pv' GROUP BY ALL
)
SELECT window_end, category_id, cnt,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, category_id) AS INTEGER) AS row_num
FROM c QUALIFY row_num <= 5
"""


def _daily_top_sql(behavior: str, keys: str, n: int) -> str:
    part = ", ".join(["day"] + ([keys] if keys else []))
    sel = ", ".join(["CAST(DATE '1970-01-01' + CAST(ts_s // 86400 AS INTEGER) AS DATE) AS day"] + ([keys] if keys else []))
    return f"""
WITH c AS (
  SELECT {sel}, item_id, count(*) AS cnt FROM user_behavior WHERE behavior = '{behavior}' GROUP BY ALL
)
SELECT {part}, item_id, cnt,
       CAST(row_number() OVER (PARTITION BY {part} ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
FROM c QUALIFY row_num <= {n}
"""


HOT_ITEMS_DAILY_SQL = _daily_top_sql("pv", "", 10)
HOT_ITEMS_PER_CATEGORY_SQL = _daily_top_sql("pv", "category_id", 3)
HOT_PURCHASED_ITEMS_SQL = _daily_top_sql("buy", "", 5)

ITEM_DAILY_STATS_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(ts_s // 86400 AS INTEGER) AS DATE) AS day, item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers
FROM user_behavior GROUP BY ALL
"""

# Largest ts_s among rows with a smaller seq, per row.
_NEWEST_BEFORE = """
WITH s AS (SELECT seq, max(ts_s) AS m FROM user_behavior GROUP BY seq),
p AS (SELECT seq, max(m) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM s)
SELECT b.*, p.newest_before FROM user_behavior b JOIN p USING (seq)
"""

LATE_BEHAVIOR_EVENTS_SQL = f"""
SELECT seq, user_id, item_id, ts_s, newest_before - ts_s AS behind_s
FROM ({_NEWEST_BEFORE}) WHERE behavior = 'pv' AND newest_before >= ts_s // 300 * 300 + 3600
"""

STREAM_HOT_ITEMS_SQL = f"""
WITH c AS (
  SELECT make_timestamp(((ts_s // 300 - i) * 300 + 3600) * 1000000) AS window_end, item_id, count(*) AS cnt
  FROM ({_NEWEST_BEFORE}), range(0, 12) t(i)
  WHERE behavior = 'pv' AND (newest_before IS NULL OR newest_before < (ts_s // 300 - i) * 300 + 3600)
  GROUP BY ALL
)
SELECT window_end, item_id, cnt,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num
FROM c QUALIFY row_num <= 5
"""
