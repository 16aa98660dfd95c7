"""What a key did last before each of its rows, without one task per key.

``F.last(...).over(Window.partitionBy(key))`` puts all rows of a key into one task. Here a
key's rows are cut into spans of event time: each span is scanned on its own, and what earlier
spans end with comes from a table of one row per key and span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_value(df: DataFrame, keys: list[str], time_col: str, value: Column, out_col: str, ties: tuple[str, ...] = (),
                 span: int = 3600, inclusive: bool = False) -> DataFrame:
    """Add ``out_col``: the newest value that is not null among the key's earlier rows.

    Rows of a key are ordered by ``time_col`` and ``ties``; ``inclusive`` counts the row
    itself. Null if there is no such value. ``span`` is in the units of ``time_col``.
    """
    order = [time_col, *ties]
    staged = df.withColumn("_value", value).withColumn("_span", F.floor(F.col(time_col) / F.lit(span)))
    ends = staged.groupBy(*keys, "_span").agg(
        F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_span", F.last("_end", ignorenulls=True).over(earlier).alias("_value")).where("_value IS NOT NULL")
    # What earlier spans end with stands before a span's own rows, so one scan finds both, and the rows are shuffled once.
    known = {*keys, "_span", "_value"}
    handed = carried.select(*(F.col(c) if c in known else F.lit(None).alias(c) for c in staged.columns), F.lit(False).alias("_own"))
    rows = staged.select("*", F.lit(True).alias("_own")).union(handed)
    so_far = Window.partitionBy(*keys, "_span").orderBy("_own", *order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    return rows.withColumn(out_col, F.last("_value", ignorenulls=True).over(so_far)).where("_own").drop("_value", "_span", "_own")
