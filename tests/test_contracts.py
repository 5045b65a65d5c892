"""Frames shaped to a declared contract."""

from __future__ import annotations

from cardmill.plans import contracts
from cardmill.session import work_area


def test_values_beyond_their_declared_type_are_kept_apart(spark):
    rows = spark.createDataFrame([(5_000_000_000, "a"), (7, "b"), (None, "c")], "TransId long, UserName string")
    path = work_area(spark, "conformed")
    contracts.write_conformed(rows, [("UserName", "string"), ("TransId", "int"), ("Zip", "int")], path)
    found = spark.read.parquet(path)
    assert found.dtypes == [("UserName", "string"), ("TransId", "int"), ("Zip", "int")]
    assert sorted(map(tuple, found.collect())) == [("a", None, None), ("b", 7, None), ("c", None, None)]
    assert [tuple(r) for r in spark.read.parquet(f"{path}/_misfits").collect()] == [(5_000_000_000, "a", ["TransId"])]
