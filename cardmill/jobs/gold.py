"""Gold jobs: extract runs, publishing, contracts, replay and the whole chain."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.jobs.extracts import silver_datasets
from cardmill.operators import extracts as ex
from cardmill.plans import contracts as ct
from cardmill.plans import gold
from cardmill.plans.client_gold import build_client_tables
from cardmill.plans.etl import run_etl
from cardmill.plans.replay import card_versions, replay_loads
from cardmill.schemas import DATASET_TABLES
from cardmill.session import work_area
from cardmill.sources.tables import read_table

AsOf = dt.date | str | None


def gold_extracts_run(spark: SparkSession, base_dir: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """All six extracts over the silver datasets, written; rows per extract."""
    root = out_dir or work_area(spark, "gold_extracts")
    paths = gold.run_extracts(spark, silver_datasets(spark, base_dir, as_of), root, as_of)
    return gold.manifest(spark, paths)


def gold_extracts_current_batch(
    spark: SparkSession, base_dir: str, load_date: str = "2024-02-05", as_of: AsOf = None, out_dir: str | None = None
) -> DataFrame:
    """The six extracts over one delivery only; rows per extract.  Re-running
    for the same delivery replaces the same extract folders."""
    root = out_dir or work_area(spark, "gold_current_batch")
    paths = gold.run_extracts(spark, silver_datasets(spark, base_dir, as_of, load_date=load_date), root, as_of)
    return gold.manifest(spark, paths)


def gold_publish(
    spark: SparkSession, base_dir: str, load_date: str = "2024-02-05", as_of: AsOf = None, out_dir: str | None = None
) -> DataFrame:
    """Write the extracts, then route them to the gold tables; the users
    extract of delivery ``load_date`` merges into the dimension."""
    root = out_dir or work_area(spark, "gold_publish")
    paths = gold.run_extracts(spark, silver_datasets(spark, base_dir, as_of), root, as_of)
    day = F.lit(load_date).cast("date")
    written = gold.publish_extracts(
        spark,
        paths,
        f"{root}/gold",
        read_table(spark, base_dir, "holder_versions"),
        as_of=as_of,
        users_filter=lambda users: users.filter(F.col("load_date") == day),
    )
    return gold.gold_counts(spark, written)


def gold_contract_conform(spark: SparkSession, base_dir: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """Debit transaction extract against its declared contract: the conformed
    extract is written; the report lists ok / cast / missing / extra columns."""
    views = silver_datasets(spark, base_dir, as_of)
    extract = ex.debit_transactions_extract(views["transactions"], views["cards"], views["users"])
    contracts = read_table(spark, base_dir, "extract_contract")
    declared = ct.declared_columns(contracts, "TransData_Debit")
    ct.write_conformed(extract, declared, out_dir or work_area(spark, "conformed_debit"))
    return ct.conformance_report(spark, extract, contracts, "TransData_Debit")


def create_contract_tables(spark: SparkSession, base_dir: str, client: str = "y01", out_dir: str | None = None) -> DataFrame:
    """Empty gold tables per declared contract for ``client`` (when absent)."""
    root = out_dir or work_area(spark, "contract_tables")
    return ct.create_contract_tables(spark, read_table(spark, base_dir, "extract_contract"), client, root)


def scd2_replay_loads(spark: SparkSession, base_dir: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """Every later user delivery merged in load order into the dimension."""
    root = out_dir or work_area(spark, "replay")
    views = silver_datasets(spark, base_dir, as_of)
    final, _ = replay_loads(spark, views, read_table(spark, base_dir, "holder_versions"), root)
    return final


def client_gold_tables(spark: SparkSession, base_dir: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """Every client's own six gold tables, built from all its deliveries; rows per table."""
    deliveries = {name: read_table(spark, base_dir, name) for name in DATASET_TABLES.values()}
    return build_client_tables(spark, deliveries, out_dir or work_area(spark, "client_gold"), as_of)


def card_dimension_replay(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Versions of every card over all deliveries; the cards left out of a load
    because it has several rows for them are listed below ``<out>/left_out``."""
    root = out_dir or work_area(spark, "card_dimension")
    versions, left_out = card_versions(read_table(spark, base_dir, "cards"))
    left_out.write.mode("overwrite").parquet(f"{root}/left_out")
    return versions


def etl_end_to_end(spark: SparkSession, base_dir: str, as_of: AsOf = None, out_dir: str | None = None) -> DataFrame:
    """Requested lanes through bronze, silver and gold; rows per gold table."""
    root = out_dir or work_area(spark, "etl")
    return run_etl(
        spark,
        read_table(spark, base_dir, "landing_lines"),
        read_table(spark, base_dir, "load_requests"),
        read_table(spark, base_dir, "holder_versions"),
        root,
        as_of,
    )
