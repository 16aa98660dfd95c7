"""Numbering the rows of each key in the order of their arrival."""

import re

from tidemark.operators.order import number_within


def test_rows_are_numbered_in_one_shuffle(spark, capsys):
    rows = [(i * 40_000, (None, "a", "b")[i % 3], f"row {i}") for i in range(30)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = number_within(spark.createDataFrame(rows, "seq long, who string, value string"), ["who"], "seq", width=1 << 16)
        found.explain("formatted")
        assert sorted((r.value, r.n) for r in found.collect()) == sorted((f"row {i}", i // 3 + 1) for i in range(30))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall(r"\) Exchange\s*\nInput[^\n]*\bvalue#", capsys.readouterr().out)) == 1
