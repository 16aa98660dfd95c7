"""Scans in arrival order without a single-task window.

A running aggregate "over all earlier rows" has no partition key, and an
unpartitioned ``Window`` would pull every row into one task. Instead rows are
cut into buckets of a fixed range of the order column. Each bucket's own
aggregate is computed in parallel; the prefix over the (small, bounded)
table of bucket aggregates is broadcast back; each bucket finishes its
running aggregate locally and combines it with the prefix of the buckets
before it. A bucket holds at most ``width`` order values however the rows
are spread, so no task holds more than that.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on the number of buckets, so the broadcast prefix table stays
# a few megabytes whatever the range of the order column.
MAX_BUCKETS = 200_000
DEFAULT_WIDTH = 1 << 16


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null; each key appears once, as with a join on names."""
    other = right.select(*(F.col(k).alias(f"_right_{k}") for k in keys), *(c for c in right.columns if c not in keys))
    on = reduce(and_, (left[k].eqNullSafe(other[f"_right_{k}"]) for k in keys))
    rest = [c for c in (*left.columns, *other.columns) if c not in keys and not c.startswith("_right_")]
    return left.join(other, on, how).select(*(F.coalesce(k, f"_right_{k}").alias(k) for k in keys), *rest)


def common_range(order_col: str) -> Column:
    """The range that nearly all rows lie in, as an aggregate: a few outlying values only add a few buckets."""
    return F.percentile_approx(order_col, [0.005, 0.995], 1000)


def _bucket_width(df: DataFrame, order_col: str, width: int | None) -> int:
    return width or bucket_width(df.approxQuantile(order_col, [0.005, 0.995], 0.001))


def bucket_width(ends: list | None) -> int:
    """How wide a bucket is, given the range of most rows."""
    if not ends:
        return DEFAULT_WIDTH
    span = int(ends[1]) - int(ends[0]) + 1
    return max(DEFAULT_WIDTH, -(-span // MAX_BUCKETS))


def prior_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str = "prior_max",
    width: int | None = None,
    carry: Column | None = None,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows with a smaller ``order_col``.

    Rows with equal ``order_col`` do not see each other (they are copies of
    one arrival). Null values are ignored; a row with no earlier value gets
    ``carry`` (a literal, e.g. the maximum of an earlier increment), or null.
    """
    return prior_extreme(df, order_col, value_col, out_col, "max", width, carry)


def prior_extreme(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    how: str = "max",
    width: int | None = None,
    carry: Column | None = None,
) -> DataFrame:
    """Largest (``how="max"``) or smallest value among rows with a smaller order."""
    agg, pick = (F.max, F.greatest) if how == "max" else (F.min, F.least)
    w = _bucket_width(df, order_col, width)
    staged = df.withColumn("_bkt", F.floor(F.col(order_col) / F.lit(w)).cast("bigint"))
    per_bucket = staged.groupBy("_bkt").agg(agg(value_col).alias("_bval"))
    # Prefix over buckets: at most MAX_BUCKETS rows, so one small task.
    prefix = per_bucket.select(
        "_bkt",
        agg("_bval").over(Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    frame = Window.partitionBy("_bkt").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    within = staged.withColumn("_inside", agg(value_col).over(frame))
    joined = within.join(F.broadcast(prefix), "_bkt", "left")
    best = pick(F.col("_before"), F.col("_inside"))
    if carry is not None:
        best = pick(best, carry)
    return joined.withColumn(out_col, best).drop("_bkt", "_before", "_inside")


def number_within(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    out_col: str = "n",
    width: int | None = None,
) -> DataFrame:
    """Number the rows of each key from 1 in ``order_col`` order, skew-safe.

    Equal ``order_col`` values get consecutive numbers in an arbitrary order
    (they are copies). A key's rows are split into buckets of ``order_col``
    ranges; per key and bucket a count is taken, a running sum over the
    key's buckets gives each bucket's offset, and numbering finishes inside
    each (key, bucket) group, which holds at most ``width`` order values.
    """
    w = _bucket_width(df, order_col, width)
    # Structs are equal where the same fields are null, so numbering and join share one shuffle of the rows.
    staged = df.withColumn("_key", F.struct(*keys, F.floor(F.col(order_col) / F.lit(w)).cast("bigint").alias("_bkt")))
    sizes = staged.groupBy("_key").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*(F.col("_key").getField(k) for k in keys)).orderBy("_key._bkt")
    offsets = sizes.select("_key", (F.sum("_size").over(earlier) - F.col("_size")).alias("_offset"))
    local = Window.partitionBy("_key").orderBy(order_col)
    numbered = staged.withColumn("_local", F.row_number().over(local))
    return (
        numbered.join(offsets, "_key")
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .select(*keys, *(c for c in df.columns if c not in keys), out_col)
    )
