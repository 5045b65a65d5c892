"""Versioned tables: merges by specification, commits and replays (rows made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_matches_duckdb, normalised
from pyspark.sql import functions as F

from cardmill.jobs.extracts import silver_datasets
from cardmill.jobs.gold import card_dimension_replay
from cardmill.operators import scd
from cardmill.plans import replay
from cardmill.sources import history
from cardmill.sources.tables import read_table

DAYS = [dt.date(2024, m, 5) for m in (1, 2, 3, 4)]
ROWS = "tenant string, no long, colour string, size int, load date"
SPEC = scd.ScdSpec(
    keys=("tenant", "no"),
    tracked=("colour", "size"),
    first={"since": scd.MERGE_DAY, "until": None, "state": "on", "why": "new"},
    changed={"since": scd.MERGE_DAY, "until": None, "state": "on", "why": "changed"},
    closed={"until": scd.MERGE_DAY, "state": "off"},
    status="state",
    active="on",
)


@pytest.fixture(scope="module")
def layout(spark):
    return spark.createDataFrame([], "tenant string, no long, colour string, size int, since date, until date, state string, why string").schema


@pytest.fixture(scope="module")
def deliveries(spark):
    rows = [
        ("a", 1, "red", 1, DAYS[0]), ("b", 1, "red", 1, DAYS[0]), ("a", 2, None, 5, DAYS[0]), ("a", None, "red", 1, DAYS[0]),
        ("a", 1, "blue", 1, DAYS[1]), ("b", 1, "red", 1, DAYS[1]), ("a", 2, "x", 5, DAYS[1]), ("a", 2, "y", 5, DAYS[1]),
        ("a", 1, "blue", 1, DAYS[2]), ("a", 2, None, 5, DAYS[2]), ("b", 3, "red", 2, DAYS[2]), ("b", 3, "red", 2, DAYS[2]),
        ("a", 1, "red", 1, DAYS[3]), ("b", 1, None, 1, DAYS[3]), ("b", 3, None, None, DAYS[3]),
    ]
    return spark.createDataFrame([tuple(r) for r in rows], ROWS)


def merged(table, deliveries, days):
    states = [table.start("start", table.spark.createDataFrame([], table.layout))]
    for day in days:
        states.append(table.merge(f"after-{day}", states[-1], deliveries.where(F.col("load") == F.lit(day)), day))
    return states


def test_merge_by_specification_with_two_keys(spark, layout, deliveries, scratch):
    table = history.History(spark, scratch, layout, SPEC)
    states = merged(table, deliveries, DAYS)
    one = table.read(states[-1]).where("tenant = 'a' and no = 1").orderBy("since").collect()
    assert [tuple(r)[2:] for r in one] == [
        ("red", 1, DAYS[0], DAYS[1], "off", "new"),
        ("blue", 1, DAYS[1], DAYS[3], "off", "changed"),
        ("red", 1, DAYS[3], None, "on", "changed"),
    ]
    assert [tuple(r) for r in table.left_out(states).collect()] == [("a", 2, 2, DAYS[1])]


def test_one_pass_gives_what_merges_give(spark, layout, deliveries, scratch):
    table = history.History(spark, scratch, layout, SPEC)
    clean, left_out = scd.split_ambiguous(deliveries, "load", SPEC)
    versions = scd.build_versions(clean, "load", layout, SPEC)
    expected = table.read(merged(table, deliveries, DAYS)[-1])
    assert versions.schema == expected.schema and normalised(versions.collect()) == normalised(expected.collect())
    assert [tuple(r) for r in left_out.collect()] == [(DAYS[1], "a", 2, 2)]
    assert normalised(scd.apply_scd2(versions, clean.where(F.col("load") == F.lit(DAYS[3])), DAYS[3], SPEC).collect()) == normalised(versions.collect())


def test_merges_leave_closed_rows_where_they_are(spark, layout, deliveries, scratch):
    table = history.History(spark, scratch, layout, SPEC)
    states = merged(table, deliveries, DAYS)
    assert all(later.closed[: len(earlier.closed)] == earlier.closed for earlier, later in zip(states, states[1:]))
    written = spark.read.schema(layout).parquet(states[-1].closed[-1])
    assert {r["until"] for r in written.collect()} == {DAYS[3]}


def test_a_stop_before_the_commit_changes_nothing(spark, layout, deliveries, scratch, monkeypatch):
    table = history.History(spark, scratch, layout, SPEC)
    states = merged(table, deliveries, DAYS[:2])
    before = normalised(table.read(states[-1]).collect())

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(history, "write_text", stop)
    with pytest.raises(KeyboardInterrupt):
        merged(table, deliveries, DAYS[:3])
    monkeypatch.undo()
    assert table.find(f"after-{DAYS[2]}") is None and normalised(table.read(table.find(f"after-{DAYS[1]}")).collect()) == before
    again = history.History(spark, f"{scratch}/other", layout, SPEC)
    assert normalised(table.read(merged(table, deliveries, DAYS)[-1]).collect()) == normalised(again.read(merged(again, deliveries, DAYS)[-1]).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_card_dimension(spark, data_root, scratch, folder):
    base = str(data_root / folder)
    assert assert_matches_duckdb(card_dimension_replay(spark, base, scratch), base, replay.CARD_DIMENSION_REPLAY_DUCKDB_SQL)
    cards = read_table(spark, base, "cards").distinct().groupBy("client_code", "id", "load_date").count().where("count > 1")
    assert spark.read.parquet(f"{scratch}/left_out").count() == cards.count()


def test_replay_starts_anew_from_another_dimension(spark, data_root, scratch):
    base = str(data_root / "sf0.001")
    views, start = silver_datasets(spark, base), read_table(spark, base, "holder_versions")
    views["users"] = views["users"].where("load_date <= '2024-03-05'")
    replay.replay_loads(spark, views, start, f"{scratch}/a")
    again, _ = replay.replay_loads(spark, views, start.limit(0), f"{scratch}/a")
    once, _ = replay.replay_loads(spark, views, start.limit(0), f"{scratch}/b")
    assert normalised(again.collect()) == normalised(once.collect())
