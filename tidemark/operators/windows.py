"""Sliding and tumbling window aggregates over integer event times.

A sliding window of ``size`` starting every ``slide`` puts each row in
``size / slide`` windows (12 for 1 h / 5 min, 720 for 1 h / 5 s). Expanding
every raw row that many times is what ``F.window`` does; at high overlap it
multiplies the data by hundreds before the shuffle. Instead rows are first
counted per *pane* (a slice of ``gcd(size, slide)``) with a map-side combined
aggregate (panes, Li et al. 2005), and window values are swept from the pane
partials as running sums, so no row is expanded before the last step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import duration_ms
from tidemark.operators.ranking import top_n


class PaneSpec:
    """Window geometry in panes: ``k`` panes per window, ``r`` panes per slide."""

    def __init__(self, size: str | int, slide: str | int, unit_ms: int = 1000):
        size_ms, slide_ms = duration_ms(size), duration_ms(slide)
        g = math.gcd(size_ms, slide_ms)
        if size_ms % unit_ms or slide_ms % unit_ms or g % unit_ms:
            raise ValueError("window size and slide must be whole time units")
        self.unit_ms = unit_ms
        self.width = g // unit_ms
        self.size_u, self.slide_u = size_ms // unit_ms, slide_ms // unit_ms
        self.k, self.r = self.size_u // self.width, self.slide_u // self.width

    def to_ts(self, c: Column) -> Column:
        return F.timestamp_seconds(c) if self.unit_ms == 1000 else F.timestamp_millis(c * F.lit(self.unit_ms))


def pane_partials(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    spec: PaneSpec,
    measures: dict[str, Column] | None = None,
    min_end: Column | None = None,
) -> DataFrame:
    """Additive partials per key, pane and earliest window start a row may count in.

    Columns: the keys, ``pane``, ``lo`` (both in panes), one column per
    measure (default ``cnt``) and ``_rows``. Partials of the same
    ``(keys, pane, lo)`` add up, so partials of increments can be merged by
    summing them.
    """
    measures = dict(measures or {"cnt": F.count(F.lit(1))})
    measures["_rows"] = F.count(F.lit(1))
    pane = F.floor(F.col(time_col) / F.lit(spec.width)).cast("bigint")
    lo = pane - F.lit(spec.k - 1)
    if min_end is not None:
        # window start s (in panes) ends at s * width + size_u >= min_end
        s_min = F.ceil((min_end - F.lit(spec.size_u)) / F.lit(spec.width)).cast("bigint")
        lo = F.greatest(lo, F.coalesce(s_min, lo))
    return (
        df.select(*keys, pane.alias("pane"), lo.alias("lo"), *[F.col(c) for c in _inputs(df, keys, time_col)])
        .where(F.col("lo") <= F.col("pane"))
        .groupBy(*keys, "pane", "lo")
        .agg(*[m.alias(n) for n, m in measures.items()])
    )


def change_points(parts: DataFrame, keys: Sequence[str], spec: PaneSpec, names: Sequence[str]) -> DataFrame:
    """Where each key's window values change: ``_blk``, ``at`` (a window start in panes) and by how much.

    A pane ``p`` belongs to the windows starting at panes ``p - k + 1 .. p``,
    so each partial adds its value where its range of window starts begins
    and removes it after the range ends. Points are kept per key and block of
    ``k`` window starts; a range touches at most two blocks, and every block stands
    alone. Points of the same key, block and start add up.
    """
    k = spec.k

    def change(blk: Column, at: Column, sign: int) -> Column:
        return F.struct(blk.alias("_blk"), at.alias("at"), *[(F.col(v) * F.lit(sign)).alias(v) for v in names])

    lo_blk = F.floor(F.col("lo") / F.lit(k)).cast("bigint")
    hi_blk = F.floor(F.col("pane") / F.lit(k)).cast("bigint")
    changes = F.when(
        lo_blk == hi_blk,
        F.array(change(lo_blk, F.col("lo"), 1), change(hi_blk, F.col("pane") + F.lit(1), -1)),
    ).otherwise(F.array(
        change(lo_blk, F.col("lo"), 1),
        change(hi_blk, hi_blk * F.lit(k), 1),
        change(hi_blk, F.col("pane") + F.lit(1), -1),
    ))
    return parts.select(*keys, F.explode(changes).alias("c")).select(*keys, "c.*").where(
        F.col("at") < (F.col("_blk") + F.lit(1)) * F.lit(k))


def stretches(points: DataFrame, keys: Sequence[str], spec: PaneSpec, names: Sequence[str]) -> DataFrame:
    """Runs of window starts, ``at`` to ``_stop``, over which a key's values stay the same.

    A running sum over the sorted change points of a key and block; such a
    group holds at most ``2k`` points per distinct start, however heavy the key.
    """
    order = Window.partitionBy(*keys, "_blk").orderBy("at")
    running = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    block_end = (F.col("_blk") + F.lit(1)) * F.lit(spec.k)
    return points.select(
        *keys, "_blk", "at",
        *[F.sum(v).over(running).alias(v) for v in names],
        (F.coalesce(F.lead("at").over(order), block_end) - F.lit(1)).alias("_stop"),
    )


def leading_stretches(runs: DataFrame, keys: Sequence[str], spec: PaneSpec, n: int, score: str) -> DataFrame:
    """Only the stretches that can be among a window's ``n`` highest.

    If ``n`` keys have at least ``x`` in every window of a block, nothing below ``x`` ranks there. So the many
    keys that are seldom seen are left out before windows are expanded. There is one such bound for each block of
    windows, whatever the number of rows; a block without it keeps all its stretches.
    """
    steady = runs.groupBy(*keys, "_blk").agg(F.min(score).alias("_least"), F.min("at").alias("_from")).where(
        (F.col("_from") <= F.col("_blk") * F.lit(spec.k)) & (F.col("_least") > 0))
    bounds = top_n(steady, ["_blk"], "_least", keys, n).where(F.col("row_num") == n).select("_blk", F.col("_least").alias("_bound"))
    return runs.join(F.broadcast(bounds), "_blk", "left").where(F.col("_bound").isNull() | (F.col(score) >= F.col("_bound"))).drop("_bound")


def expand_windows(runs: DataFrame, keys: Sequence[str], spec: PaneSpec, names: Sequence[str], rows: str = "_rows") -> DataFrame:
    """One row per key and window with counted rows; ``rows`` tells how many a window has."""
    r = spec.r
    first = F.ceil(F.col("at") / F.lit(r)).cast("bigint") * F.lit(r)
    last = F.floor(F.col("_stop") / F.lit(r)).cast("bigint") * F.lit(r)
    starts = F.when((F.col(rows) > 0) & (first <= last), F.sequence(first, last, F.lit(r)))
    out = runs.select(*keys, *names, F.explode(starts).alias("_start"))
    start_u = F.col("_start") * F.lit(spec.width)
    return out.select(
        spec.to_ts(start_u).alias("window_start"),
        spec.to_ts(start_u + F.lit(spec.size_u)).alias("window_end"),
        *keys,
        *[F.col(n).cast("bigint").alias(n) for n in names],
    )


def sweep_partials(parts: DataFrame, keys: Sequence[str], spec: PaneSpec, names: Sequence[str]) -> DataFrame:
    """Window values from pane partials, one row per key and window with counted rows.

    Change points are swept per key and block of windows, and window rows are generated last.
    """
    values = [*names, "_rows"]
    return expand_windows(stretches(change_points(parts, keys, spec, values), keys, spec, values), keys, spec, names)


def top_of_points(points: DataFrame, keys: Sequence[str], spec: PaneSpec, n: int) -> DataFrame:
    """The ``n`` keys with the highest ``cnt`` per window, ties by key, from change points."""
    runs = leading_stretches(stretches(points, keys, spec, ["cnt"]), keys, spec, n, "cnt")
    return top_n(expand_windows(runs, keys, spec, ["cnt"], "cnt"), ["window_end"], "cnt", keys, n).select("window_end", *keys, "cnt", "row_num")


def sliding_top(df: DataFrame, time_col: str, keys: Sequence[str], size: str | int, slide: str | int, n: int, unit_ms: int = 1000,
                min_end: Column | None = None) -> DataFrame:
    """The ``n`` keys with most rows per sliding window, as :func:`sliding_sum` counts them, ties by key.

    Columns: ``window_end``, the keys, ``cnt`` and ``row_num`` from 1.
    """
    spec = PaneSpec(size, slide, unit_ms)
    return top_of_points(change_points(pane_partials(df, time_col, keys, spec, min_end=min_end), keys, spec, ["cnt"]), keys, spec, n)


def sliding_sum(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    size: str | int,
    slide: str | int,
    unit_ms: int = 1000,
    measures: dict[str, Column] | None = None,
    min_end: Column | None = None,
) -> DataFrame:
    """Per key and epoch-aligned half-open sliding window, additive measures.

    Output columns: ``window_start``, ``window_end`` (timestamps), the keys,
    and one column per measure (default ``cnt``, the number of rows). Only
    windows holding at least one counted row appear.

    ``min_end``, in the units of ``time_col``, is the earliest window end a
    row may still count in (for lateness rules); null means no limit. A row
    too late for all its windows counts nowhere.

    Plan: rows are combined per key, pane (a slice of ``gcd(size, slide)``)
    and earliest allowed window start with one map-side combined aggregate
    (:func:`pane_partials`); window values are swept from the partials
    (:func:`sweep_partials`), so no row is expanded before the last step.
    """
    spec = PaneSpec(size, slide, unit_ms)
    names = list(measures or {"cnt": None})
    parts = pane_partials(df, time_col, keys, spec, measures, min_end)
    return sweep_partials(parts, keys, spec, names)


def _inputs(df: DataFrame, keys: Sequence[str], time_col: str) -> list[str]:
    """Columns other than keys and time that measures may read."""
    return [c for c in df.columns if c not in set(keys) and c != time_col]


def tumbling_end(time_col: str, size: str | int, unit_ms: int = 1000) -> Column:
    """Exclusive end timestamp of the epoch-aligned tumbling window of a row."""
    size_ms = duration_ms(size)
    size_u = size_ms // unit_ms
    end = F.floor(F.col(time_col) / F.lit(size_u)).cast("bigint") * F.lit(size_u) + F.lit(size_u)
    return F.timestamp_seconds(end) if unit_ms == 1000 else F.timestamp_millis(end * F.lit(unit_ms))


def window_count_law(size: str | int, slide: str | int) -> int:
    """How many sliding windows hold each row (size / slide when it divides)."""
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    return -(-size_ms // slide_ms)
