"""Ingestion of landed lines and message topics: each line once, rejects kept, runs resumed."""

import pytest

from tests.oracle import assert_same
from tidemark import cli
from tidemark.operators.ingest import BEHAVIOR, accepted, quarantined
from tidemark.plans import landing
from tidemark.sources.topic import Topic


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_publish_and_ingest(spark, data_dir, tmp_path, which):
    src, root = f"{data_dir}/{which}", f"file://{tmp_path}"
    topic = Topic(options={"path": f"{root}/records"})
    for _ in range(2):  # a second run finds nothing new, on a path with a scheme too
        landing.publish_behavior_lines(spark, src, topic, f"{root}/published")
        assert_same(topic.read(spark).select("value"), src, landing.PUBLISH_BEHAVIOR_LOG_SQL)
        table = landing.ingest_topic(spark, topic, f"{root}/ingested")
        assert_same(accepted(table), src, landing.BEHAVIOR_TOPIC_INGEST_SQL)
        assert table.count() == topic.read(spark).count()


def test_files_landing_later_are_appended_once(spark, tmp_path):
    # Made-up lines: one that parses and one that lacks fields in each file.
    folder, root = str(tmp_path / "landed"), str(tmp_path / "table")
    for day in (1, 2):
        rows = [(f"behavior/{day}", 1, f"{day},2,3,pv,4"), (f"behavior/{day}", 2, "broken")]
        spark.createDataFrame(rows, "file STRING, line_no BIGINT, line STRING").coalesce(1).write.mode("append").parquet(f"{folder}/log_lines.parquet")
        cli.main(["ingest-behavior", "--input", folder, "--output", root])
        table = landing.ingest_format(spark, folder, BEHAVIOR, root)
        assert sorted(r.user_id for r in accepted(table).collect()) == list(range(1, day + 1))
        assert sorted(map(tuple, quarantined(table).collect())) == [(f"behavior/{d}", 2, "broken", "fields") for d in range(1, day + 1)]
