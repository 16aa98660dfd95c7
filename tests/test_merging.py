"""Merged topic partitions: the same log however fast each partition is read, every record once."""

import random

import pytest
from tidemark.streaming.merging import MergedLog

RECORD = "partition INT, offset BIGINT, ts_s BIGINT"


def made_records(seed: int = 1, partitions: int = 3) -> dict[int, list[tuple]]:
    """Made-up records out of order, with ties between partitions, a gap in the offsets and times before 1970."""
    draw = random.Random(seed)
    return {p: [(p, i + (i > 5), max(0, i - 20) * 300 + draw.randint(-5, 5)) for i in range(draw.randint(20, 60))] for p in range(partitions)}


def expected(records: dict[int, list[tuple]]) -> list[tuple]:
    found = []
    for p, rows in records.items():
        for i, (_, offset, _) in enumerate(rows):
            found.append((max(t for *_, t in rows[: i + 1]), p, offset))
    return sorted(found)


def places(log: MergedLog) -> list[tuple]:
    rows = log.read().orderBy("arrival_no").collect()
    assert len({r.arrival_no for r in rows}) == len(rows)
    return [(r.newest_ts_s, r.partition, r.offset) for r in rows]


@pytest.mark.parametrize("seed", [1, 2])
def test_order_does_not_depend_on_reading_speed(spark, tmp_path, seed):
    records, draw = made_records(seed), random.Random(seed)
    log, folder, read = MergedLog(spark, str(tmp_path / "log"), RECORD, 3), str(tmp_path / "topic"), dict.fromkeys(records, 0)
    whole, numbers = expected(records), {}
    for step in range(4):
        new = []
        for p, rows in records.items():
            upto = len(rows) if step == 3 else min(len(rows), read[p] + draw.choice([0, 3, 25]))
            new += rows[read[p]: upto]
            read[p] = upto
        spark.createDataFrame(new, RECORD).coalesce(1).write.mode("append").parquet(folder)
        log.take(spark.readStream.schema(RECORD).parquet(folder))
        assert places(log) == whole[: len(places(log))]
        # Nothing waits that no partition can precede: the least place that one may still fill bounds what is out.
        if all(read.values()):
            least = min((max(t for *_, t in rows[: read[p]]), p, rows[read[p] - 1][1] + 1) for p, rows in records.items())
            assert places(log) == [place for place in whole if place < least]
        now = {(r.partition, r.offset): r.arrival_no for r in log.read().collect()}
        assert numbers.items() <= now.items()
        numbers = now
    for _ in range(2):
        log.end()
        assert places(log) == whole
