"""Approximate rankings and counts, checked against exact counts by their error laws."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans import items


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("error", [0.001, 0.05])
def test_hot_items_approx_within_error(spark, data_dir, which, error):
    folder = os.path.join(data_dir, which)
    approx = items.hot_items_approx(spark, folder, error=error)
    exact = items.item_view_counts(spark, folder)
    views = exact.groupBy("window_end").agg(F.sum("cnt").alias("views"), F.count(F.lit(1)).alias("items"))
    c5 = exact.withColumn("r", F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc("cnt")))) \
        .where("r = 5").select("window_end", F.col("cnt").alias("c5"))
    joined = approx.join(exact, ["window_end", "item_id"], "left").join(views, "window_end").join(c5, "window_end", "left")
    bad = joined.where(
        F.col("cnt").isNull()
        | (F.col("est_cnt") < F.col("cnt"))
        | (F.col("est_cnt") > F.col("cnt") + F.col("views") * F.lit(error))
        | (F.col("c5").isNotNull() & (F.col("cnt") < F.col("c5") - F.col("views") * F.lit(error))))
    assert bad.count() == 0
    rows = approx.groupBy("window_end").agg(F.count(F.lit(1)).alias("k"), F.max("row_num").alias("m"))
    want = views.select("window_end", F.least(F.col("items"), F.lit(5)).alias("k"))
    got = sorted((r[0], r[1]) for r in rows.select("window_end", "k").collect())
    assert got == sorted(map(tuple, want.collect()))
    ordered = approx.withColumn("prev", F.lag("est_cnt").over(Window.partitionBy("window_end").orderBy("row_num")))
    assert ordered.where("prev < est_cnt").count() == 0
