"""Streaming jobs whose input lands in parts, with stops between, checked against one SQL reading of all rows."""

import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidemark.cli import main, parser
from tidemark.plans import items, logins, traffic
from tidemark.sources.tables import read_log, stream_log
from tidemark.streaming import clicks
from tidemark.streaming.arrivals import stamp
from tidemark.streaming.clicks import cap_clicks
from tidemark.streaming.logins import all_warnings, watch_logins
CLICKS = "seq long, user_id long, ad_id long, province string, city string, ts_s long"


class Landing:
    """A log that lands in three parts, each in files of no particular order."""

    def __init__(self, source, name, folder):
        self.source, self.name, self.folder = source, name, str(folder)
        self.cuts = [int(x) for x in source.approxQuantile("seq", [1 / 3, 2 / 3], 0.0)]

    def land(self, part):
        low, high = ([None, *self.cuts][part], [*self.cuts, None][part])
        rows = self.source.where((F.lit(low is None) | (F.col("seq") >= (low or 0))) & (F.lit(high is None) | (F.col("seq") < (high or 0))))
        rows.repartition(2).write.mode("append").parquet(f"{self.folder}/{self.name}.parquet")


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_login_warnings_equal_the_batch_rule(spark, data_dir, tmp_path, sample):
    folder, root = os.path.join(data_dir, sample), str(tmp_path / "job")
    log = Landing(read_log(spark, folder, "logins"), "logins", tmp_path / "in")
    given = []
    for part in range(3):
        log.land(part)
        done = watch_logins(stream_log(spark, log.folder, "logins", 1000), root)
        given.append(done.read().drop("batch").collect())
    wanted = logins.login_fail_warnings(spark, folder)
    assert sorted(map(tuple, all_warnings(done, root).select(*wanted.columns).collect())) == sorted(map(tuple, wanted.collect()))
    # Warnings are given out before the end, and stay.
    assert given[2] and {*given[0]} <= {*given[1]} <= {*given[2]}


def test_open_bursts_are_stored_together(spark, tmp_path):
    """Made-up logins: 600 users fail twice at the same time; only a later login of someone else closes their bursts."""
    first, schema = 1_750_000_000, "seq long, user_id long, ip string, event_type string, ts_s long"
    for rows in [(i, i // 2, "a", "fail", first) for i in range(1200)], [(1200, 9999, "a", "success", first + 10)]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/logins.parquet")
        done = watch_logins(stream_log(spark, str(tmp_path), "logins", 1000), f"{tmp_path}/job")
        given = done.read().count()
        kept = spark.read.format("statestore").option("stateVarName", "open").load(f"{tmp_path}/job/watching").count()
        assert all_warnings(done, f"{tmp_path}/job").where("fail_count = 2").count() == 600
        assert (given == 0 and 0 < kept < 300) if len(rows) > 1 else (given == 600 and kept == 0)


def test_late_clicks_continue_an_ended_day(spark, tmp_path):
    """Made-up clicks: two users click on one day, then one click comes ten days later, then both click on that first day again."""
    first, folder = 1_750_000_000, f"{tmp_path}/ad_clicks.parquet"
    batches = [[(1, 150, first), (2, 60, first)], [(3, 1, first + 864_000)], [(1, 150, first), (2, 60, first)], [(2, 5, first), (4, 101, first)]]
    seq = 0
    for batch in batches:
        rows = []
        for user, times, at in batch:
            rows += [(seq + i, user, 1, "x", "y", at + i) for i in range(times)]
            seq += times
        spark.createDataFrame(rows, CLICKS).coalesce(1).write.mode("append").parquet(folder)
        tables = cap_clicks(stream_log(spark, str(tmp_path), "ad_clicks", 1000), f"{tmp_path}/job")
    warned = tables["warnings"].read().orderBy("user_id").select("user_id", "seq").collect()
    assert [tuple(r) for r in warned] == [(1, 100), (2, 150 + 60 + 1 + 150 + 40), (4, seq - 1)]
    # Only the day of the newest click is still in the state.
    left = spark.read.format("statestore").option("stateVarName", "clicks").load(f"{tmp_path}/job/capping")
    assert [r.user_id for r in left.select(F.explode("value.user_id").alias("user_id")).collect()] == [3]


def test_clicks_are_numbered_once(spark, tmp_path, monkeypatch):
    """Made-up clicks of one user, on executors that lose all cached rows: the day's state may not be asked again for what it has numbered."""
    calls = spark.sparkContext.accumulator(0)

    class Counted(clicks.DayCount):
        def handleInputRows(self, key, rows, timerValues):
            calls.add(1)
            yield from super().handleInputRows(key, rows, timerValues)

    monkeypatch.setattr(clicks, "DayCount", Counted)
    monkeypatch.setattr(DataFrame, "persist", lambda rows, *level: rows)
    spark.createDataFrame([(i, 1, 1, "x", "y", 1_750_000_000 + i) for i in range(5)], CLICKS).write.parquet(f"{tmp_path}/ad_clicks.parquet")
    tables = cap_clicks(stream_log(spark, str(tmp_path), "ad_clicks", 1000), f"{tmp_path}/job", cap=3)
    assert [r.seq for r in tables["warnings"].read().collect()] == [3]
    assert calls.value == 1


def test_arrived_rows_are_parsed_once(spark, tmp_path):
    """Made-up rows with a parser that counts them: parsing may not run again for each thing that is read from the rows."""
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def parse(value):
        parsed.add(1)
        return value

    spark.range(100).select(F.col("id").alias("seq"), F.col("id").alias("ts_s")).write.parquet(f"{tmp_path}/rows")
    rows = spark.readStream.schema("seq long, ts_s long").parquet(f"{tmp_path}/rows").withColumn("ts_s", parse("ts_s"))
    found = stamp(rows, f"{tmp_path}/job", "ts_s", {"out": "seq long, newest_before long"}, lambda r: {"out": r.select("seq", "newest_before")})
    assert found["out"].read().where("newest_before = seq - 1").count() == 99
    assert parsed.value == 100


def plain_page_changes(requests, size=600, slide=5, lateness=60, n=3):
    """The changes of each window's ranking, one arrival after the other. ``requests``: seq, url or None, event time; in order."""
    newest, counts, published, found = None, {}, {}, []

    def compare(seq, ends):
        for e in sorted(ends):
            now = {(u, c, i) for i, (u, c) in enumerate(sorted(counts.get(e, {}).items(), key=lambda x: (-x[1], x[0]))[:n], 1)}
            before = published.get(e, set())
            found.extend([(seq, e, False, *x) for x in before - now] + [(seq, e, True, *x) for x in now - before])
            published[e] = now

    for seq in sorted({r[0] for r in requests}):
        arrived, before = [r for r in requests if r[0] == seq], newest
        for _, url, t in arrived:
            for e in range(t // slide * slide + slide, t // slide * slide + size + 1, slide):
                if url and (before is None or before <= e + lateness):
                    counts.setdefault(e, {})[url] = counts.get(e, {}).get(url, 0) + 1
            newest = t if newest is None else max(newest, t)
        compare(seq, [e for e in counts if newest >= e + 1])
    compare(None, [e for e in counts if e not in published])
    return found


def test_command_line_passes_parameters(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr("tidemark.cli.build_session", lambda master: spark)
    main(["hot-items-sql-table", "--input", sf0001, "--output", f"{tmp_path}/table", "--size", "30 minutes", "--slide", "10 minutes", "--top", "2"])
    found = spark.read.parquet(f"{tmp_path}/table")
    wanted = items.hot_items(spark, sf0001, size="30 minutes", slide="10 minutes", n=2).select(*found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))
    main(["page-views", "--input", sf0001, "--output", f"{tmp_path}/job"])
    assert_same(spark.read.parquet(f"{tmp_path}/job/result-*"), sf0001, traffic.STREAM_PAGE_VIEWS_SQL)
    with pytest.raises(SystemExit):
        parser().parse_args(["page-views", "--input", "a", "--output", "b", "--top", "3"])


def made_up_requests(spark):
    """Made-up requests of one page a second, stamped; one of another page comes 30 s late and repeats."""
    rows = [(i, "/a", 1_750_000_000 + i, 1_750_000_000 + i - 1 if i else None) for i in range(700)]
    return spark.createDataFrame([*rows, *[(700, "/b", 1_750_000_669, 1_750_000_699)] * 2], "seq long, url string, ts_s long, newest_before long")
