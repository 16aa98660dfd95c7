"""Rankings per window that change while rows arrive, as additions and retractions.

Counts are stored per pane, the step by which windows move, so a row is stored once however many windows it lies in. A micro-batch
ranks only the windows that its rows lie in, from the stored counts of their panes. Spark's state holds each window's ranking alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from tidemark.operators.windows import PaneSpec, change_points, pane_partials, top_of_points
from tidemark.streaming.arrivals import Parts, run_available


class Ranking(StatefulProcessor):
    """The ranking of one window: its keys and their counts, highest first, ties by key."""

    def __init__(self, key: str, kind: str, n: int):
        self.key, self.kind, self.n = key, kind, n

    def init(self, handle) -> None:
        self.ranking = handle.getValueState("ranking", f"keys ARRAY<{self.kind}>, counts ARRAY<BIGINT>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        stored = self.ranking.get()
        before = [*zip(*stored, strict=True)] if stored else []
        counts = dict(before)
        for grown in rows:
            for k, count in zip(grown[self.key].tolist(), grown["cnt"].tolist(), strict=True):
                counts[k] = max(count, counts.get(k, 0))
        after = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[: self.n]
        old, new = ({(*x, i) for i, x in enumerate(ranking, 1)} for ranking in (before, after))
        changes = [("-", key[0], *x) for x in sorted(old - new, key=lambda x: x[2])] + [("+", key[0], *x) for x in sorted(new - old, key=lambda x: x[2])]
        if changes:
            self.ranking.update(([k for k, _ in after], [c for _, c in after]))
            yield pd.DataFrame(changes, columns=["op", "window_end", self.key, "cnt", "row_num"])

    def close(self) -> None:
        pass


def ranking_changes(stream: DataFrame, root: str, key: str, kind: str, size: str, slide: str, n: int,
                    select: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Parts:
    """How the top ``n`` of each window changed with what arrived on ``stream`` since the last run.

    Returns all changes so far, with the micro-batch that made them: ``op`` is ``-`` for a row that left and ``+`` for one that
    entered. Every row counts however late, so applying all changes in order gives the ranking of all rows.
    """
    spark, spec = stream.sparkSession, PaneSpec(size, slide)
    schema = f"window_end TIMESTAMP, {key} {kind}, cnt BIGINT"
    counted, grown = Parts(spark, f"{root}/counted", f"pane BIGINT, {key} {kind}, cnt BIGINT"), Parts(spark, f"{root}/grown", schema)
    changes = Parts(spark, f"{root}/changes", f"op STRING, {schema}, row_num INT")

    def count(rows: DataFrame, batch: int) -> None:
        pane = F.floor(F.col("ts_s") / spec.width).cast("bigint")
        counted.write(rows.groupBy(pane.alias("pane"), key).agg(F.count(F.lit(1)).alias("cnt")), batch)
        reached = counted.part(batch).select("pane").distinct()  # a row for each step of time
        around = lambda last: F.broadcast(reached.select(F.explode(F.sequence(F.col("pane") - spec.k + 1, last)).alias("pane")).distinct())
        needed = counted.read().where(F.col("batch") <= batch).join(around(F.col("pane") + spec.k - 1), "pane", "left_semi")
        panes = pane_partials(needed.select(key, "cnt", (F.col("pane") * spec.width).alias("ts_s")), "ts_s", [key], spec, {"cnt": F.sum("cnt")})
        ranked = top_of_points(change_points(panes, [key], spec, ["cnt"]), [key], spec, n)
        # The other windows around have only a part of their panes here.
        ends = around(F.col("pane")).select(spec.to_ts(F.col("pane") * spec.width + spec.size_u).alias("window_end"))
        grown.write(ranked.join(ends, "window_end", "left_semi").drop("row_num"), batch)

    run_available(select(stream).select(key, "ts_s"), count, f"{root}/arrived")
    ranked = grown.stream().groupBy("window_end").transformWithStateInPandas(Ranking(key, kind, n), changes.schema, "Update", "None")
    run_available(ranked, changes.write, f"{root}/ranking", "update")
    return changes
