"""Second runs on the same folders, and rows the sample tables lack."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardmill.jobs.extracts import silver_datasets
from cardmill.jobs.gold import etl_end_to_end
from cardmill.operators import quality, scd
from cardmill.plans.etl import run_etl
from cardmill.plans.replay import replay_loads
from cardmill.sources import storage
from cardmill.sources.tables import read_table


def test_late_report_survives_days_after_the_last_load(spark):
    rows = [(1, "2024-01-01 10:00:00", dt.date(2024, 3, 5)), (2, "2024-04-01 10:00:00", dt.date(2024, 3, 5))]
    txns = spark.createDataFrame(rows, "id long, date string, load_date date")
    loads = [dt.date(2024, m, 5) for m in (1, 2, 3)]
    (late,) = quality.late_transactions_report(txns, loads).collect()
    assert (late["id"], late["expected_load"], late["loads_late"]) == (1, loads[0], 2)


def test_every_duplicate_key_is_named(spark):
    source = spark.createDataFrame([(k, v) for k in range(30) for v in "ab"], "UserId long, UserName string")
    with pytest.raises(scd.DuplicateKeyError) as error:
        scd.assert_unique_keys(source)
    assert error.value.keys == list(range(30)) and str(error.value).endswith("28, 29")


def test_replace_all_drops_tenants_and_keeps_codes_as_text(spark, scratch):
    write = lambda codes: storage.replace_all(
        spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "id int, client_code string"), f"{scratch}/t", ["client_code"]
    )
    write(["007", "abc"])
    assert {r["client_code"] for r in storage.read_evolving(spark, f"{scratch}/t").collect()} == {"007", "abc"}
    write(["007"])
    assert [tuple(r) for r in storage.read_evolving(spark, f"{scratch}/t").collect()] == [(0, "007")]


def test_replay_merges_a_delivery_that_arrives_later(spark, data_root, scratch):
    base = str(data_root / "sf0.001")
    start, views = read_table(spark, base, "holder_versions"), silver_datasets(spark, base)
    until = lambda day: {**views, "users": views["users"].where(F.col("load_date") <= day)}
    replay_loads(spark, until("2024-02-05"), start, f"{scratch}/a")
    again, _ = replay_loads(spark, until("2024-03-05"), start, f"{scratch}/a")
    once, _ = replay_loads(spark, until("2024-03-05"), start, f"{scratch}/b")
    day = lambda df: df.drop("UpdateDate", "CreateDate")
    assert day(again).exceptAll(day(once)).count() == 0 and again.count() == once.count()


def test_replay_takes_in_late_rows_and_dates(spark, data_root, scratch):
    base = str(data_root / "sf0.001")
    start, views = read_table(spark, base, "holder_versions"), silver_datasets(spark, base)
    users = views["users"].where("load_date <= '2024-04-05'")
    part = users.where("load_date != '2024-03-05' and not (load_date = '2024-02-05' and id % 2 = 0)")
    replay_loads(spark, {**views, "users": part}, start, f"{scratch}/a")
    again, _ = replay_loads(spark, {**views, "users": users}, start, f"{scratch}/a")
    once, _ = replay_loads(spark, {**views, "users": users}, start, f"{scratch}/b")
    assert again.exceptAll(once).count() == 0 and again.count() == once.count()


def test_chain_publishes_a_tenant_that_delivers_late(spark, data_root, scratch):
    base = str(data_root / "sf0.001")
    lines, requests = (read_table(spark, base, t) for t in ("landing_lines", "load_requests"))
    days = [r[0] for r in requests.select("load_date").distinct().orderBy("load_date").limit(2).collect()]
    requests = requests.where(F.col("load_date").isin(days))
    start = read_table(spark, base, "holder_versions")
    first = requests.agg(F.min(F.struct("load_date", "client_code")).alias("f")).first()["f"]
    late = (F.col("load_date") == first["load_date"]) & (F.col("client_code") == first["client_code"])
    run = lambda asked, root: sorted(map(str, run_etl(spark, lines, asked, start, root).collect()))
    before = run(requests.where(~late), f"{scratch}/a")
    once = run(requests, f"{scratch}/b")
    assert run(requests, f"{scratch}/a") == once != before


def test_whole_chain_twice_changes_nothing(spark, data_root, scratch):
    base = str(data_root / "sf0.001")
    first = sorted(map(str, etl_end_to_end(spark, base, out_dir=scratch).collect()))
    assert sorted(map(str, etl_end_to_end(spark, base, out_dir=scratch).collect())) == first
