"""The hourly table of landed text logs: the same whatever lands together, repeated records count once."""

import datetime as dt

from tests.test_text import put
from tidemark.plans import hourly
from tidemark.sources.topic import Topic

# Made-up lines: copies, rejected ones, a time before 1970, one that no timestamp holds, and a format that isn't known.
FILES = {
    "behavior/a.csv": ["1,10,3,pv,3600", "1,10,3,pv,3600", "2,10,3,pv,7199", "3,10,3,buy,3600", "x,10,3,pv,3600", "1,2,3"],
    "behavior/late.csv": ["4,10,3,pv,3601", "1,11,3,pv,-1", "1,11,3,pv,9000000000000000000"],
    "adclick/a.csv": ["1,5,p,c,3700", "1,5,p,c,7200"],
    "login/a.csv": ["1,ip,fail,3600", "1,ip,success,3600", "1,ip,FAIL,3600"],
    "other/a.csv": ["1,10,3,pv,3600"],
}
EXPECTED = [(0, 1, 1, 0, 0, 0), (7200, 4, 3, 1, 3, 1), (10800, 0, 0, 1, 0, 0)]


def rows(table):
    found = [(r.window_end, *r[1:]) for r in table.orderBy("window_end").collect()]
    return [(int((end - dt.datetime.fromtimestamp(0)).total_seconds()), *rest) for end, *rest in found]


def test_same_table_whatever_lands_together(spark, tmp_path):
    together, apart = tmp_path / "together", tmp_path / "apart"
    for name, lines in FILES.items():
        put(together / "logs" / name, lines)
    assert rows(hourly.landed_logs_hourly(spark, str(together / "logs"), str(together / "out"))) == EXPECTED
    for some in (["other/a.csv"], ["login/a.csv", "behavior/late.csv"], ["behavior/a.csv", "adclick/a.csv"], []):
        for name in some:
            put(apart / "logs" / name, FILES[name])
        table = hourly.landed_logs_hourly(spark, str(apart / "logs"), str(apart / "out"))
    assert rows(table) == EXPECTED
    rejected = spark.read.parquet(str(apart / "out/rejected"))
    assert sorted(r.reason for r in rejected.collect()) == ["fields", "number", "time"]


def test_repeated_records_count_once(spark, tmp_path):
    """A broker may hold a record twice when publishing was cut off; the copies may arrive in one batch or later."""
    topic = Topic(options={"path": str(tmp_path / "records")})
    for copies in (2, 1):
        made = [(b"1:login/a:b.csv", "1,ip,fail,3600")] * copies + [(b"2:login/a:b.csv", "1,ip,fail,3600")]
        spark.createDataFrame(made, "key BINARY, value STRING").write.mode("append").parquet(str(tmp_path / "records"))
        assert rows(hourly.count_topic(spark, topic, str(tmp_path / "out"))) == [(7200, 0, 0, 0, 2, 2)]
