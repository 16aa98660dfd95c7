"""What users view together, where full hours are counted apart from others."""

import random

import pytest

from tests.oracle import assert_same
from tidemark.plans import visits


@pytest.mark.parametrize("few", [0, 3, 32])
def test_full_hours_count_like_others(spark, tmp_path, monkeypatch, few):
    """Made-up views of two hours: some users view nearly all items, some only a few."""
    chance, rows = random.Random(5), []
    for user in range(30):
        for item in chance.sample(range(-5, 15), chance.choice([1, 2, 3, 4, 18])):
            rows += [(len(rows), user, item, 1, chance.choice(["pv", "pv", "pv", "buy"]), 1_750_000_000 + chance.randrange(7200))] * chance.choice([1, 2])
    columns = "seq long, user_id long, item_id long, category_id int, behavior string, ts_s long"
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(f"{tmp_path}/parts")
    next(tmp_path.glob("parts/*.parquet")).rename(tmp_path / "user_behavior.parquet")
    monkeypatch.setattr(visits, "FEW", few)
    assert_same(visits.items_viewed_together(spark, str(tmp_path)), str(tmp_path), visits.ITEMS_VIEWED_TOGETHER_SQL)
