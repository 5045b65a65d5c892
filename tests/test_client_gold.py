"""Each client's own gold tables: contents, second runs and runs after a stop."""

from __future__ import annotations

import pytest
from compare import assert_matches_duckdb, normalised
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from cardmill.jobs.gold import client_gold_tables
from cardmill.plans import client_gold
from cardmill.schemas import DATASET_TABLES, DIMENSION_COLUMNS, struct_of
from cardmill.sources.history import History
from cardmill.sources.tables import read_table

NAMES = list(DATASET_TABLES.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_per_client_table(spark, data_root, scratch, folder):
    base = str(data_root / folder)
    assert assert_matches_duckdb(client_gold_tables(spark, base, out_dir=scratch), base, client_gold.CLIENT_GOLD_TABLES_DUCKDB_SQL)
    log = spark.read.parquet(f"{scratch}/log").collect()
    again = client_gold_tables(spark, base, out_dir=scratch)
    assert_matches_duckdb(again, base, client_gold.CLIENT_GOLD_TABLES_DUCKDB_SQL)
    assert spark.read.parquet(f"{scratch}/log").collect() == log


@pytest.fixture(scope="module")
def deliveries(spark, data_root) -> dict[str, DataFrame]:
    return {name: read_table(spark, str(data_root / "sf0.001"), name) for name in NAMES}


def tables(spark, root: str, client: str) -> list:
    found = [client_gold.read_client_table(spark, root, client, table) for table in client_gold.CLIENT_TABLES]
    return [None if df is None else normalised(df.collect()) for df in found]


def test_clients_do_not_touch_each_other(spark, deliveries, scratch):
    one, other = [r[0] for r in deliveries["cards"].select("client_code").distinct().orderBy("client_code").take(2)]
    client_gold.build_client_tables(spark, deliveries, f"{scratch}/all")
    alone = {name: df.where(F.col("client_code") == one) for name, df in deliveries.items()}
    client_gold.build_client_tables(spark, alone, f"{scratch}/one")
    assert tables(spark, f"{scratch}/all", one) == tables(spark, f"{scratch}/one", one) != tables(spark, f"{scratch}/all", other)


def test_users_equal_merges_load_by_load(spark, deliveries, scratch):
    client_gold.build_client_tables(spark, deliveries, scratch, "2024-01-01")
    client = deliveries["cardholders"].groupBy("client_code").count().orderBy(F.desc("count")).first()[0]
    own = {name: df.where(F.col("client_code") == client) for name, df in deliveries.items()}
    from cardmill.operators.extracts import silver_views
    from cardmill.plans.replay import replay_loads

    start = spark.createDataFrame([], struct_of(DIMENSION_COLUMNS))
    views = silver_views(*(own[name] for name in ("cardholders", "cards", "card_txns")), as_of="2024-01-01")
    merged, _ = replay_loads(spark, views, start, f"{scratch}/replay", after="2000-01-01")
    users = client_gold.read_client_table(spark, scratch, client, "users").drop("client_code")
    assert normalised(users.select(merged.columns).collect()) == normalised(merged.collect())


def test_a_run_after_a_stop_builds_only_what_is_missing(spark, deliveries, scratch, monkeypatch):
    last = deliveries["cards"].agg(F.max(F.struct("load_date", "client_code")).alias("m")).first()["m"]
    late = (F.col("client_code") == last["client_code"]) & (F.col("load_date") == F.lit(last["load_date"]))
    first = {name: df.where(~late) for name, df in deliveries.items()}
    before = client_gold.build_client_tables(spark, first, scratch).collect()
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if path.endswith("/log"):
            raise KeyboardInterrupt
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(KeyboardInterrupt):
        client_gold.build_client_tables(spark, deliveries, scratch)
    monkeypatch.undo()
    assert normalised(client_gold.build_client_tables(spark, first, scratch).collect()) == normalised(before)
    again = client_gold.build_client_tables(spark, deliveries, scratch).collect()
    once = client_gold.build_client_tables(spark, deliveries, f"{scratch}/once").collect()
    assert normalised(again) == normalised(once)
    runs = client_gold.read_log(spark, scratch).groupBy("run").agg(F.collect_set("client_code").alias("clients"))
    assert [last["client_code"]] in [r["clients"] for r in runs.collect()]
