"""Rankings per sliding window leave out keys that cannot rank before windows are expanded."""

from pyspark.sql import functions as F

from tidemark.operators.histories import latest_value
from tidemark.operators.windows import PaneSpec, change_points, leading_stretches, pane_partials, sliding_sum, sliding_top, stretches
from tidemark.operators.ranking import top_n
from tidemark.plans.items import HOT_ITEMS_STATEMENT, register_behavior_view


def test_seldom_seen_keys_are_left_out_before_ranking(spark):
    often = [(key, t) for t in range(0, 7200, 60) for key in (1, 2, 3) for _ in range(key)]
    rows = spark.createDataFrame(often + [(100 + t, t) for t in range(7200)], "key long, t long")
    spec = PaneSpec("1 hour", "5 minutes")
    runs = stretches(change_points(pane_partials(rows, "t", ["key"], spec), ["key"], spec, ["cnt"]), ["key"], spec, ["cnt"])
    # Of the block whose windows are all full, only the keys that lead it remain.
    assert {r.key for r in leading_stretches(runs, ["key"], spec, 2, "cnt").where("_blk = 0").collect()} == {2, 3}
    for n in (2, 3, 5):
        wanted = top_n(sliding_sum(rows, "t", ["key"], "1 hour", "5 minutes"), ["window_end"], "cnt", ["key"], n).drop("window_start")
        found = sliding_top(rows, "t", ["key"], "1 hour", "5 minutes", n).select(*wanted.columns)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))


def test_items_that_cannot_rank_are_left_out_of_the_sql_ranking(spark):
    """Made-up views: seven items are seen all the time, thousands only once."""
    rows = [(1, item, 1, "pv", t) for t in range(0, 7200, 60) for item in range(1, 8) for _ in range(item)]
    events = spark.createDataFrame([*rows, *[(1, 100 + t, 1, "pv", t) for t in range(7200)]], "user_id long, item_id long, category_id int, behavior string, ts_s long")
    spec = PaneSpec("1 hour", "5 minutes")
    register_behavior_view(events, "made_up_events")
    statement = HOT_ITEMS_STATEMENT.format(pane_s=spec.width, size="1 hour", slide="5 minutes", size_s=spec.size_u, slide_s=spec.slide_u, n=3, view="made_up_events")
    found = spark.sql(statement)
    wanted = sliding_top(events, "ts_s", ["item_id"], "1 hour", "5 minutes", 3).select(*found.columns)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))
    candidates = spark.sql(statement[: statement.rindex("SELECT item_id, window_end, cnt, row_num")] + "SELECT DISTINCT item_id FROM windows JOIN bounds USING (window_end) WHERE cnt >= least")
    assert {r.item_id for r in candidates.collect()} <= set(range(1, 8))


def test_histories_are_found_without_a_join(spark):
    """Made-up rows of one user and of none, days apart, so that values are handed over between spans."""
    rows = spark.createDataFrame([(u, t, v) for u in (1, None) for t, v in ((0, 5), (1, None), (90_000, None), (400_000, 7), (400_001, None))], "user long, t long, v long")
    found = latest_value(rows, ["user"], "t", F.col("v"), "last")
    assert sorted((r.t, r.last) for r in found.where("user IS NULL").collect()) == [(0, None), (1, 5), (90_000, 5), (400_000, 5), (400_001, 7)]
    assert found.where("user = 1").count() == 5
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
