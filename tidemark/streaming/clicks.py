"""The click cap on a stream: at most so many clicks for each user, ad and day, with one warning beyond.

Spark's state counts each key's clicks while its day lasts. Keys are dealt into :data:`BUCKETS` for each day, and a bucket's counts
are read and stored at once. A timer at the end of the day moves them into a table of ended
days, which is partitioned by day, and frees the state. Later clicks of that day go on from there, however late they
are, and add to the table. Only the clicks up to the cap and one more of a key leave a micro-batch's map tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from tidemark.operators import caps
from tidemark.operators.order import join_null_safe
from tidemark.streaming.arrivals import Parts, run_available, stamp
from tidemark.streaming.windows import WindowCounts

CLICK = "user_id BIGINT, ad_id BIGINT, day DATE, seq BIGINT, province STRING, ts_s BIGINT, newest_before BIGINT, newest TIMESTAMP, click_no INT"
#: ``counted`` says that the day's state has numbered the click; a row without ``seq`` has a day's count at its end.
NUMBERED = "user_id BIGINT, ad_id BIGINT, day DATE, seq BIGINT, province STRING, ts_s BIGINT, newest_before BIGINT, click_no BIGINT, counted BOOLEAN"
WARNING = "user_id BIGINT, ad_id BIGINT, day DATE, seq BIGINT, warning_msg STRING"
ENDED = "user_id BIGINT, ad_id BIGINT, n BIGINT, day DATE, batch BIGINT"
TOTAL = "user_id BIGINT, ad_id BIGINT, day DATE, clicks BIGINT, last_ts_s BIGINT"


COLUMNS = [c.split()[0] for c in NUMBERED.split(", ")]
WHO = ["user_id", "ad_id"]
#: So many parts of a day's users and ads. A day with a hundred million of them has 800,000 in each.
BUCKETS = 128


def bucket() -> Column:
    """The part of the day that a user and ad belong to. Those without a user or an ad have parts of their own, so ids stay whole numbers."""
    blank = F.col("user_id").isNull().cast("int") + F.col("ad_id").isNull().cast("int") * 2
    return F.pmod(F.hash(*WHO), F.lit(BUCKETS)) + blank * BUCKETS


class DayCount(StatefulProcessor):
    """How many clicks each user and ad of one bucket have had on one day, up to ``limit``."""

    def __init__(self, limit: int, zone_hours: float):
        self.limit, self.zone_s = limit, int(zone_hours * 3600)

    def init(self, handle) -> None:
        self.handle, self.counts = handle, handle.getValueState("clicks", "user_id ARRAY<BIGINT>, ad_id ARRAY<BIGINT>, n ARRAY<BIGINT>")

    def day_end_ms(self, day) -> int:
        return ((day - pd.Timestamp(0).date()).days + 1) * 86_400_000 - self.zone_s * 1000

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        clicks = pd.concat(list(rows)).sort_values(["seq", "click_no"], ignore_index=True)
        stored, end = self.counts.get(), self.day_end_ms(key[0])
        live = stored is not None or timerValues.getCurrentWatermarkInMs() < end
        before = pd.DataFrame(dict(zip([*WHO, "n"], stored or ([], [], []), strict=True)), dtype="int64")
        who = clicks[WHO].fillna(0).astype("int64")
        clicks["click_no"] = who.merge(before, "left", WHO)["n"].fillna(0).astype("int64") + who.groupby(WHO).cumcount() + 1
        if live:
            after = pd.concat([before, who.assign(n=1)]).groupby(WHO, as_index=False)["n"].sum()
            self.counts.update((after["user_id"].tolist(), after["ad_id"].tolist(), after["n"].clip(upper=self.limit).tolist()))
            if stored is None:
                self.handle.registerTimer(end)
            clicks = clicks[clicks["click_no"] <= self.limit]
        if len(clicks):
            yield clicks.assign(counted=live)[COLUMNS]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        stored = self.counts.get()
        if stored:
            self.counts.clear()
            users, ads, counts = stored
            blank = key[1] // BUCKETS
            ended = pd.DataFrame({"user_id": None if blank & 1 else users, "ad_id": None if blank & 2 else ads, "click_no": counts})
            yield ended.assign(day=key[0], counted=True, **dict.fromkeys(["seq", "province", "ts_s", "newest_before"])).reindex(columns=COLUMNS)

    def close(self) -> None:
        pass


def ended_days(spark, path: str) -> DataFrame:
    try:
        return spark.read.schema(ENDED).parquet(path)
    except AnalysisException:  # no day has ended yet
        return spark.createDataFrame([], ENDED)


def cap_clicks(stream: DataFrame, root: str, cap: int = 100, zone_hours: float = 8, how: WindowCounts | None = None) -> dict[str, Parts]:
    """Number the clicks that arrived on ``stream`` since the last run within their user, ad and day.

    Returns ``warnings`` (one for each key beyond the cap), ``totals`` (each micro-batch's clicks per key, capped or
    not) and, with ``how``, ``counted`` (the clicks that pass the cap, per window). Clicks without a user or an ad share a key.
    """
    spark = stream.sparkSession
    outputs = {"clicks": CLICK, "totals": TOTAL}

    def first(stamped: DataFrame) -> dict[str, DataFrame]:
        rows = caps.first_clicks(stamped, cap + 1, zone_hours).withColumn("newest", F.timestamp_seconds(F.greatest("newest_before", "ts_s")))
        totals = caps.with_day(stamped, zone_hours).groupBy(*caps.KEY).agg(F.count(F.lit(1)).alias("clicks"), F.max("ts_s").alias("last_ts_s"))
        return {"clicks": rows.select(*(c.split()[0] for c in CLICK.split(", "))), "totals": totals}

    stamped = stamp(stream, root, "ts_s", outputs, first)
    warnings = Parts(spark, f"{root}/warnings", WARNING)
    tables = {"warnings": warnings, "totals": stamped["totals"]} | ({"counted": Parts(spark, f"{root}/counted", how.points)} if how else {})
    ended, stored = f"{root}/ended-days", Parts(spark, f"{root}/numbered", NUMBERED)

    def settle(rows: DataFrame, batch: int) -> None:
        stored.write(rows, batch)  # used four times; lost cached rows would count on a state that has already moved on
        rows = stored.part(batch)
        late = rows.where("seq IS NOT NULL AND NOT counted")
        days = F.broadcast(late.select("day").distinct())
        before = ended_days(spark, ended).where(F.col("batch") < batch).join(days, "day", "left_semi").groupBy(*caps.KEY).agg(F.sum("n").alias("n"))
        late = join_null_safe(late, before, caps.KEY, "left").withColumn("click_no", F.col("click_no") + F.coalesce("n", F.lit(0))).drop("n")
        numbered = rows.where("seq IS NOT NULL AND counted").unionByName(late)
        over = numbered.where(F.col("click_no") == cap + 1)
        warnings.write(over.select(*caps.KEY, "seq", F.format_string(caps.WARNING_TEMPLATE, F.lit(cap)).alias("warning_msg")), batch)
        if how:
            tables["counted"].write(how.counted(numbered.where(F.col("click_no") <= cap))["counted"], batch)
        counts = rows.where("seq IS NULL").select(*caps.KEY, F.col("click_no").alias("n"))
        more = counts.unionByName(late.groupBy(*caps.KEY).agg(F.count(F.lit(1)).alias("n"))).withColumn("batch", F.lit(batch).cast("bigint"))
        more.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(ended)

    numbered = stamped["clicks"].stream().withColumn("bucket", bucket()).withWatermark("newest", "1 millisecond").groupBy("day", "bucket").transformWithStateInPandas(
        DayCount(cap + 1, zone_hours), NUMBERED, "Append", "EventTime")
    run_available(numbered, settle, f"{root}/capping")
    return tables


def blacklist(tables: dict[str, Parts], cap: int = 100) -> DataFrame:
    """Each key beyond the cap with its clicks so far, those dropped, the click that was blocked first, and its latest time."""
    blocked = tables["warnings"].read().select(*caps.KEY, F.col("seq").alias("first_blocked_seq"))
    totals = tables["totals"].read().groupBy(*caps.KEY).agg(F.sum("clicks").alias("clicks"), F.max("last_ts_s").alias("last_ts_s"))
    return join_null_safe(blocked, totals, caps.KEY).select(*caps.KEY, "clicks", (F.col("clicks") - cap).alias("dropped"), "first_blocked_seq", "last_ts_s")
