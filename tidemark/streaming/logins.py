"""Bursts of failed logins on a stream, with each user's open burst and the time it is due in Spark's state.

A burst closes once the newest event time reaches its due time. The stamps of a user's own logins tell whether that happened
before them; where the user does nothing more, the timer closes the burst. Nothing closes while the newest
time stands still, so a user's logins between two of its steps are added up before they reach the state: however many
there are, they make two rows for each second that passes. Users are dealt into :data:`BUCKETS`, whose open bursts are read and
stored at once, as each call to the state costs far more than a login. What is due within newly landed logins never enters the state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from tidemark.operators.bursts import FAIL, with_message
from tidemark.operators.order import join_null_safe
from tidemark.streaming.arrivals import Parts, run_available, stamp, state

#: Logins between two steps of the newest time: whether they emptied the user's burst, and their failures after that.
STEP = ("user_id BIGINT, step_seq BIGINT, newest_before BIGINT, now BIGINT, newest TIMESTAMP, rose BOOLEAN, emptied BOOLEAN, fails BIGINT, "
        "first_seq BIGINT, first_fail_time BIGINT, last_fail_time BIGINT")
BURST = "user_id BIGINT, first_seq BIGINT, first_fail_time BIGINT, last_fail_time BIGINT, fail_count BIGINT"
WARNING = f"{BURST}, warning_msg STRING"
OPEN = [*(c.split()[0] for c in BURST.split(", ")), "due"]
#: So many parts of the users. Of a hundred million logins that land at once, each has 400,000.
BUCKETS = 256


def steps(stamped: DataFrame) -> DataFrame:
    """Each user's logins, added up between two steps of the newest time. Copies of one login make one row."""
    now = F.greatest("newest_before", "ts_s")
    rose = F.col("newest_before").isNull() | (F.col("ts_s") > F.col("newest_before"))
    rows = stamped.select("user_id", "seq", "ts_s", "newest_before", now.alias("now"), rose.alias("rose"), F.col("event_type").eqNullSafe(FAIL).alias("failed"))
    key = ["user_id", "newest_before", "now"]
    emptied = rows.groupBy(*key).agg(F.max(F.when(~F.col("failed"), F.col("seq"))).alias("cut"), F.min("seq").alias("step_seq"), F.max("rose").alias("rose"))
    fails = join_null_safe(rows.where("failed").drop("rose"), emptied.drop("step_seq", "rose"), key).where("cut IS NULL OR seq > cut")
    order = lambda pick, at: pick(F.struct("seq", "ts_s")).getField(at)
    added = fails.groupBy(*key).agg(F.count(F.lit(1)).alias("fails"), order(F.min, "seq").alias("first_seq"),
                                    order(F.min, "ts_s").alias("first_fail_time"), order(F.max, "ts_s").alias("last_fail_time"))
    return join_null_safe(emptied, added, key, "left").select(
        "user_id", "step_seq", "newest_before", "now", F.timestamp_seconds("now").alias("newest"), "rose", F.col("cut").isNotNull().alias("emptied"),
        F.coalesce("fails", F.lit(0)).alias("fails"), "first_seq", "first_fail_time", "last_fail_time")


class Bursts(StatefulProcessor):
    """The open bursts of one part of the users, each with its ``due``: the newest event time that closes it."""

    def __init__(self, within: int, delay: int, least: int):
        self.wait, self.least = within + delay, least

    def init(self, handle) -> None:
        self.handle, self.open = handle, handle.getValueState("open", ", ".join(f"{c} ARRAY<BIGINT>" for c in OPEN))

    def settle(self, bursts: dict[int, tuple], closed: list[tuple], newest: int) -> Iterator[pd.DataFrame]:
        """Close what is due by ``newest``, keep the rest with a timer for the one that is due first, and give out what closed."""
        still = [(user, *b) for user, b in bursts.items() if b[4] > newest]
        closed += [(user, *b) for user, b in bursts.items() if b[4] <= newest]
        if still:
            self.open.update(tuple(map(list, zip(*still, strict=True))))
            self.handle.registerTimer(min(b[5] for b in still) * 1000)
        elif self.open.exists():
            self.open.clear()
        found = [b[:5] for b in closed if b[4] >= self.least]
        if found:
            yield pd.DataFrame(found, columns=OPEN[:5])

    def stored(self) -> dict[int, tuple]:
        return {user: burst for user, *burst in zip(*(self.open.get() or ()), strict=True)}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        steps = pd.concat(list(rows)).sort_values(["user_id", "step_seq", "now"])
        bursts, closed = self.stored(), []
        for s in steps.itertuples(index=False):
            burst = bursts.pop(s.user_id, None)
            if burst and s.newest_before == s.newest_before and burst[4] <= s.newest_before:
                closed.append((s.user_id, *burst))
                burst = None
            if s.emptied:
                burst = None
            # The first copy of a login that moves time may close the burst before the next copy applies.
            for count in (1, s.fails - 1) if s.rose and s.fails > 1 else (s.fails,):
                if not count:
                    continue
                if burst:
                    burst = (*burst[:2], int(s.last_fail_time), burst[3] + count, burst[4])
                else:
                    burst = (int(s.first_seq), int(s.first_fail_time), int(s.last_fail_time), count, max(int(s.first_fail_time) + self.wait, s.now + 1))
                if burst[4] <= s.now:
                    closed.append((s.user_id, *burst))
                    burst = None
            if burst:
                bursts[s.user_id] = burst
        yield from self.settle(bursts, closed, int(steps["now"].max()))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        bursts = self.stored()
        if bursts:  # else the timer of earlier bursts
            yield from self.settle(bursts, [], timerValues.getCurrentWatermarkInMs() // 1000)

    def close(self) -> None:
        pass


def watch_logins(stream: DataFrame, root: str, within: int = 2, delay: int = 3, least: int = 2) -> Parts:
    """Warnings for bursts that closed among the logins that arrived on ``stream`` since the last run, each once.

    A failure within ``within`` seconds of a burst's first one joins it, any other event empties it, and it closes once
    the newest event time less ``delay`` has passed that span. Logins without a user are left out.
    """
    known = stream.where("user_id IS NOT NULL").select("seq", "user_id", "event_type", "ts_s")
    logins = stamp(known, root, "ts_s", {"steps": STEP}, lambda rows: {"steps": steps(rows)})["steps"]
    done = Parts(stream.sparkSession, f"{root}/final", WARNING)
    dealt = logins.stream().withColumn("bucket", F.pmod(F.hash("user_id"), F.lit(BUCKETS)))
    found = dealt.withWatermark("newest", "1 millisecond").groupBy("bucket").transformWithStateInPandas(
        Bursts(within, delay, least), BURST, "Append", "EventTime")
    run_available(found, lambda rows, batch: done.write(with_message(rows), batch), f"{root}/watching")
    return done


def all_warnings(done: Parts, root: str, least: int = 2) -> DataFrame:
    """The result where the input ends: the warnings given so far, and the open bursts as they stand."""
    kept = state(done.spark, f"{root}/watching", stateVarName="open").select("value.*")
    still = kept.select(F.inline(F.arrays_zip(*OPEN))).drop("due").where(F.col("fail_count") >= least)
    return done.read().drop("batch").unionByName(with_message(still))
