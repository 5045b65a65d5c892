"""Gold: compute the extracts, write them, publish them to gold tables.

Each extract is computed once, written as Parquet under
``<root>/extracts/<dataset>/<extract>`` (partitioned by tenant), and the
publish step reads those files - the extract plans never run twice.

Publishing routes an extract by name: card extracts overwrite their gold
table (per tenant), transaction extracts append, the users extract is merged
into the versioned dimension.  Gold tables are partitioned by tenant, so a
tenant's table is one ``client_code`` folder and an overwrite replaces only
the tenants present in the extract.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmill.operators import extracts as ex
from cardmill.operators import scd
from cardmill.schemas import DIMENSION_NAMES
from cardmill.sources.storage import append_partitions, clear_partitions, publish_table, replace_all, replace_partitions

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Extract:
    """One gold extract: a SQL text over the dataset views, or a function of
    (transactions, cards, users, keep_client)."""

    name: str
    dataset: str
    sql: str | None = None
    fn: Callable[..., DataFrame] | None = None
    # Select items written beside the extract columns (SQL extracts only).
    extra_columns: tuple[str, ...] = ()

    @property
    def stem(self) -> str:
        return self.name[len(self.dataset) + 1 :]


EXTRACTS = [
    Extract("cards_debit_card_extract", "cards", sql=ex.DEBIT_CARD_EXTRACT_SQL),
    Extract("cards_credit_card_extract", "cards", sql=ex.CREDIT_CARD_EXTRACT_SQL),
    # The users extract keeps each row's delivery date, so that publishing
    # can merge one delivery into the dimension.
    Extract("users_users_extract", "users", sql=ex.USERS_EXTRACT_SQL, extra_columns=("u.load_date AS load_date",)),
    Extract("transactions_transactions_extract", "transactions", sql=ex.TRANSACTIONS_EXTRACT_SQL),
    Extract("transactions_debit_transactions_extract", "transactions", fn=ex.debit_transactions_extract),
    Extract("transactions_credit_transactions_extract", "transactions", fn=ex.credit_transactions_extract),
]

# Extract name -> (gold table, publish mode).  Names starting with 'users_'
# merge into the versioned dimension; any other name is skipped.
ROUTES = {
    "cards_debit_card_extract": ("CardsDebit", "overwrite"),
    "cards_credit_card_extract": ("CardsCredit", "overwrite"),
    "transactions_debit_transactions_extract": ("TransDataDebit", "append"),
    "transactions_credit_transactions_extract": ("TransDataCredit", "append"),
    "transactions_transactions_extract": ("TransData", "append"),
}
DIMENSION_ROUTE = ("users", "scd2")


def compute_extract(
    spark: SparkSession, extract: Extract, views: dict[str, DataFrame], as_of, keep_client: bool = True
) -> DataFrame:
    if extract.sql is not None:
        return ex.run_sql_extract(
            spark, extract.sql, views, as_of, keep_client=keep_client, extra_columns=list(extract.extra_columns)
        )
    return extract.fn(views["transactions"], views["cards"], views["users"], keep_client=keep_client)


@dataclass(frozen=True)
class Written:
    """Where an extract or gold table was written, and its schema (so an
    empty result reads back with its columns)."""

    path: str
    schema: T.StructType


def read_written(spark: SparkSession, written: Written) -> DataFrame:
    return spark.read.schema(written.schema).parquet(written.path)


def extract_path(root: str, extract: Extract) -> str:
    return f"{root.rstrip('/')}/extracts/{extract.dataset}/{extract.stem}"


def run_extracts(
    spark: SparkSession,
    views: dict[str, DataFrame],
    root: str,
    as_of: dt.date | str | None = None,
    extracts: list[Extract] = EXTRACTS,
) -> dict[str, Written]:
    """Register the datasets, compute and write every extract (replacing the
    previous one); returns extract name -> where it was written."""
    ex.register_views(spark, views)
    paths = {}
    for extract in extracts:
        df = compute_extract(spark, extract, views, as_of)
        path = extract_path(root, extract)
        replace_all(df, path, ["client_code"])
        paths[extract.name] = Written(path, df.schema)
    return paths


def manifest(spark: SparkSession, paths: dict[str, Written]) -> DataFrame:
    """Rows per written extract, counted from the files (one job)."""
    out = None
    for name, written in paths.items():
        part = read_written(spark, written).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("extract_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def gold_table_path(gold_root: str, table: str) -> str:
    return f"{gold_root.rstrip('/')}/{table}"


def publish_extracts(
    spark: SparkSession,
    paths: dict[str, Written],
    gold_root: str,
    dimension: DataFrame,
    as_of: dt.date | str | None = None,
    users_filter: Callable[[DataFrame], DataFrame] | None = None,
    skip_duplicate_keys: bool = False,
    keep_other_tenants: bool = False,
    replace_load: dt.date | None = None,
    tenants: DataFrame | None = None,
) -> list[tuple[str, str, Written]]:
    """Route each written extract to its gold table.

    With ``replace_load``, the rows appended to a tenant's table lie below a
    folder of that load, so that publishing the load again replaces them.
    ``tenants`` (client_code) are those whose rows are replaced; without it, those that
    have rows now.  ``dimension`` is the current user dimension; the users extract
    (after ``users_filter``) is merged into it, and the result published as the new
    snapshot.  Returns (table, mode, where) per table written.
    """
    written = []
    for name, extract_written in paths.items():
        extract_rows = read_written(spark, extract_written)
        if name in ROUTES:
            table, mode = ROUTES[name]
            target = gold_table_path(gold_root, table)
            if mode == "overwrite":
                replace = replace_partitions if keep_other_tenants else replace_all
                replace(extract_rows, target, ["client_code"])
            elif replace_load is not None:
                dated = extract_rows.withColumn("load_date", F.lit(replace_load))
                replace_partitions(dated, target, ["client_code", "load_date"])
            else:
                append_partitions(extract_rows, target, ["client_code"])
            if tenants is not None:
                keys = ["client_code"] if mode == "overwrite" else ["client_code", "load_date"]
                there = spark.read.schema("client_code string, load_date date").parquet(target)
                emptied = tenants.join(extract_rows.select("client_code"), "client_code", "left_anti")
                clear_partitions(there, emptied.withColumn("load_date", F.lit(replace_load)).select(*keys), keys)
            written.append((table, mode, Written(target, extract_rows.schema)))
        elif name.startswith("users_"):
            table, mode = DIMENSION_ROUTE
            source = extract_rows
            if users_filter is not None:
                source = users_filter(source)
            source = source.drop("client_code", "load_date")
            source = scd.distinct_source(source).checkpoint()
            if skip_duplicate_keys:
                source, _ = scd.drop_duplicate_keys(source)
            else:
                scd.assert_unique_keys(source)
            merged = scd.apply_scd2(dimension.select(*DIMENSION_NAMES), source, as_of)
            snapshot = f"{gold_table_path(gold_root, table)}/snapshots/{dt.datetime.now():%Y%m%d%H%M%S%f}"
            merged.write.mode("errorifexists").parquet(snapshot)
            publish_table(spark, f"gold_{table}", snapshot)
            written.append((table, mode, Written(snapshot, merged.schema)))
        else:
            log.warning("extract %s has no gold route; skipped", name)
    return written


def gold_counts(spark: SparkSession, written: list[tuple[str, str, Written]]) -> DataFrame:
    """Rows per gold table written (whole table, all tenants)."""
    out = None
    for table, mode, where in written:
        part = read_written(spark, where).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), F.lit(mode).alias("mode"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


# DuckDB statements of the extract manifests and the publish report.
def _count_union(parts: list[tuple[str, str]], label: str = "extract_name") -> str:
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS {label}, count(*) AS row_count FROM ({sql}) x" for name, sql in parts)


def _extract_sqls() -> list[tuple[str, str]]:
    return [
        ("cards_debit_card_extract", ex.DEBIT_CARD_EXTRACT_DUCKDB_SQL),
        ("cards_credit_card_extract", ex.CREDIT_CARD_EXTRACT_DUCKDB_SQL),
        ("users_users_extract", ex.USERS_EXTRACT_DUCKDB_SQL),
        ("transactions_transactions_extract", ex.TRANSACTIONS_EXTRACT_DUCKDB_SQL),
        ("transactions_debit_transactions_extract", ex.DEBIT_TRANSACTIONS_EXTRACT_DUCKDB_SQL),
        ("transactions_credit_transactions_extract", ex.CREDIT_TRANSACTIONS_EXTRACT_DUCKDB_SQL),
    ]


GOLD_EXTRACTS_RUN_DUCKDB_SQL = _count_union(_extract_sqls())


def gold_extracts_current_batch_duckdb_sql(load_date: str = "2024-02-05") -> str:
    only = ", ".join(
        f"{t} AS (SELECT * FROM main.{t} WHERE load_date = DATE '{load_date}')" for t in ("cardholders", "cards", "card_txns")
    )
    return f"WITH {only}\n" + _count_union(_extract_sqls())


def gold_publish_duckdb_sql(load_date: str = "2024-02-05") -> str:
    tables = [
        ("CardsDebit", "overwrite", ex.DEBIT_CARD_EXTRACT_DUCKDB_SQL),
        ("CardsCredit", "overwrite", ex.CREDIT_CARD_EXTRACT_DUCKDB_SQL),
        ("users", "scd2", scd.scd2_duckdb_sql(load_date)),
        ("TransData", "append", ex.TRANSACTIONS_EXTRACT_DUCKDB_SQL),
        ("TransDataDebit", "append", ex.DEBIT_TRANSACTIONS_EXTRACT_DUCKDB_SQL),
        ("TransDataCredit", "append", ex.CREDIT_TRANSACTIONS_EXTRACT_DUCKDB_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{m}' AS mode, count(*) AS row_count FROM ({sql}) x" for t, m, sql in tables
    )
