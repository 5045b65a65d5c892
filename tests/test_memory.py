"""Work on many rows of one card or tenant does not sort them in one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardmill.jobs.extracts import debit_transactions_extract
from cardmill.jobs.reports import delivery_drift_check
from cardmill.session import work_area
from cardmill.sources import storage


def test_transactions_are_not_sorted_for_the_extracts(spark, sf001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        plan = debit_transactions_extract(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert plan.count("ShuffledHashJoin") == 2
    assert "Sort " not in plan


def test_more_partitions_than_open_files_are_written_whole(spark):
    setting, rows = "spark.sql.maxConcurrentOutputFileWriters", 3 * storage.OPEN_FILES
    before, path = spark.conf.get(setting, None), work_area(spark, "many_partitions")
    df = spark.range(10 * rows, numPartitions=1).withColumn("client_code", F.concat(F.lit("c"), F.col("id") % rows))
    with storage.unsorted_partitions(spark):
        assert int(spark.conf.get(setting)) == storage.OPEN_FILES
    storage.replace_partitions(df, path, ["client_code"])
    assert spark.read.parquet(path).groupBy("client_code").count().where("count = 10").count() == rows
    assert spark.conf.get(setting, None) == before


def test_numbers_of_one_client_are_compared_in_many_tasks(spark, sf001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        plan = delivery_drift_check(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "load_date" in line and "block" in line]
    assert dealt
