"""Top N per group.

``row_number`` over a partition of the group keys, cut at N. Spark plans
this as a ``WindowGroupLimit`` on both sides of the shuffle, so each map
task forwards at most N rows per group it holds; a heavy group never sends
more than N rows per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group: Sequence[str],
    score: str,
    tie: Sequence[str],
    n: int,
    rank_col: str = "row_num",
) -> DataFrame:
    """Keep the ``n`` rows with the largest ``score`` per ``group``.

    Ties on the score are broken by ``tie`` ascending, so the result is
    deterministic. ``rank_col`` numbers the kept rows from 1.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), *[F.col(t).asc() for t in tie])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
