"""Every client's own gold tables, built from all its deliveries.

A client's tables hold what the extracts give over its rows alone: ids are paired with
the client before the joins, so owners, cards and users of other clients never match.
All clients are built together, one job per kind of table, and written to folders named
``<client_code>_<table>``.

The log has one row per client and run, with a digest of each of the client's loads and
the rows of its tables.  It is written last, as one file.  A client whose loads equal
those of its last entry is left alone, so a second run changes nothing, a run after a
stop builds what the log doesn't list, and what a stopped run wrote is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmill.functions.fingerprint import contents
from cardmill.operators import extracts as ex
from cardmill.operators import scd
from cardmill.plans.gold import EXTRACTS, ROUTES, compute_extract
from cardmill.schemas import DATASET_TABLES, DECLARED_COLUMNS, DIMENSION_COLUMNS, DIMENSION_NAMES, struct_of
from cardmill.sources.storage import append_partitions, path_exists

USERS_TABLE = "users"
CLIENT_TABLES = [*(table for table, _ in ROUTES.values()), USERS_TABLE]
USERS_SPEC = scd.ScdSpec(keys=("client_code", "UserId"))
USERS_LAYOUT = T.StructType([T.StructField("client_code", T.StringType()), *struct_of(DIMENSION_COLUMNS)])
LOG = """client_code string, loads array<struct<load_date: date, dataset: string, content: string>>,
tables array<struct<table_name: string, row_count: long>>, run string, finished timestamp"""
#: Ids by which the extracts join, per dataset.
JOIN_IDS = {"users": ["id"], "cards": ["id", "client_id"], "transactions": ["card_id", "client_id"]}


def delivered_loads(deliveries: dict[str, DataFrame]) -> DataFrame:
    """Per client, its loads with a digest of each one's rows."""
    found = [
        contents(deliveries[dataset], ["client_code", "load_date"], [name for name, _ in columns]).withColumn("dataset", F.lit(dataset))
        for dataset, columns in DECLARED_COLUMNS.items()
    ]
    load = F.struct("load_date", "dataset", "content")
    return reduce(DataFrame.unionByName, found).groupBy("client_code").agg(F.array_sort(F.collect_list(load)).alias("loads"))


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The last entry of each client."""
    path = f"{root}/log"
    log = spark.read.schema(LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG)
    latest = Window.partitionBy("client_code").orderBy(F.desc("finished"), "run")
    return log.withColumn("_nth", F.row_number().over(latest)).where("_nth = 1").drop("_nth")


def _paired(rows: DataFrame, ids: list[str]) -> DataFrame:
    """Ids as pairs of client and id; null ids stay null and match nothing."""
    pair = lambda name: F.when(F.col(name).isNotNull(), F.struct("client_code", F.col(name).alias("id")))
    return rows.withColumns({name: pair(name) for name in ids})


def _plain(rows: DataFrame) -> DataFrame:
    pairs = {f.name for f in rows.schema if isinstance(f.dataType, T.StructType)}
    return rows.select(*[F.col(c)["id"].alias(c) if c in pairs else F.col(c) for c in rows.columns])


def user_versions(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(each client's user dimension over all loads, keys left out per load)."""
    day = {name: F.col("load_date") for name in ("StartDate", "CreateDate", "UpdateDate")}
    rows = extract.withColumns(day).select("client_code", "load_date", *DIMENSION_NAMES)
    clean, left_out = scd.split_ambiguous(rows, "load_date", USERS_SPEC)
    return scd.build_versions(clean, "load_date", USERS_LAYOUT, USERS_SPEC), left_out


def _table_name(table: str | Column) -> Column:
    return F.concat_ws("_", "client_code", F.lit(table) if isinstance(table, str) else table)


def build_client_tables(
    spark: SparkSession, deliveries: dict[str, DataFrame], root: str, as_of: dt.date | str | None = None
) -> DataFrame:
    """Brings the tables of all clients in ``deliveries`` (cardholders, cards, card_txns)
    up to date; client_code, table_name and row_count of each."""
    root, run = root.rstrip("/"), uuid.uuid4().hex
    by_dataset = {dataset: deliveries[table] for dataset, table in DATASET_TABLES.items()}
    delivered_loads(by_dataset).write.parquet(f"{root}/runs/{run}/loads")
    loads = spark.read.parquet(f"{root}/runs/{run}/loads")
    changed = loads.join(read_log(spark, root).select("client_code", "loads"), ["client_code", "loads"], "left_anti")
    if not changed.isEmpty():
        tables = f"{root}/runs/{run}/tables"
        rows = {dataset: df.join(changed.select("client_code"), "client_code", "left_semi") for dataset, df in by_dataset.items()}
        views = {
            dataset: _paired(df, JOIN_IDS[dataset])
            for dataset, df in ex.silver_views(rows["users"], rows["cards"], rows["transactions"], as_of).items()
        }
        for extract in EXTRACTS:
            found = _plain(compute_extract(spark, extract, views, as_of))
            table = ROUTES[extract.name][0] if extract.name in ROUTES else USERS_TABLE
            if table == USERS_TABLE:
                found, left_out = user_versions(found)
                left_out.write.parquet(f"{root}/runs/{run}/left_out")
            append_partitions(found.withColumn("name", _table_name(table)), tables, ["name"])
        counts = changed.select("client_code", "loads", F.explode(F.array(*map(F.lit, CLIENT_TABLES))).alias("table_name"))
        written = spark.read.schema("name string").parquet(tables).groupBy("name").agg(F.count("*").alias("n"))
        counts = counts.withColumn("name", _table_name(F.col("table_name"))).join(written, "name", "left")
        count = F.struct("table_name", F.coalesce("n", F.lit(0)).alias("row_count"))
        entry = counts.groupBy("client_code", "loads").agg(F.collect_list(count).alias("tables"))
        entry = entry.withColumns({"run": F.lit(run), "finished": F.current_timestamp()})
        entry.coalesce(1).write.mode("append").parquet(f"{root}/log")
    current = read_log(spark, root).join(loads.select("client_code"), "client_code", "left_semi")
    return current.select("client_code", F.inline("tables"))


def read_client_table(spark: SparkSession, root: str, client_code: str, table: str) -> DataFrame | None:
    """A client's current table; nothing if it has no rows."""
    entry = read_log(spark, root).where(F.col("client_code") == client_code).first()
    path = f"{root}/runs/{entry['run']}/tables/name={client_code}_{table}" if entry else None
    return spark.read.parquet(path) if path and path_exists(spark, path) else None


def client_gold_duckdb_sql() -> str:
    """Rows of each client's tables, joined with the client in every condition."""
    cards = """SELECT c.client_code FROM cards c JOIN cardholders u ON c.client_id = u.id AND c.client_code = u.client_code
               WHERE upper(c.card_type) LIKE '%{}%'"""
    transactions = """SELECT t.client_code FROM card_txns t
                      JOIN cards c ON t.card_id = c.id AND t.client_code = c.client_code AND c.card_type = '{}'
                      LEFT JOIN cardholders u ON t.client_id = u.id AND t.client_code = u.client_code"""
    compared = """name, gender, birth_year, birth_month, current_age, retirement_age, address, latitude, longitude,
                  per_capita_income, yearly_income, total_debt, credit_score, num_credit_cards"""
    text = ", ".join(f"CAST({name.strip()} AS VARCHAR)" for name in compared.split(","))
    users = f"""SELECT client_code FROM (
                  SELECT *, lag(t) OVER (PARTITION BY client_code, id ORDER BY load_date) AS before FROM (
                    SELECT client_code, id, load_date, count(*) AS n, min(concat_ws('||', {text})) AS t
                    FROM (SELECT DISTINCT client_code, id, load_date, {compared} FROM cardholders) GROUP BY ALL) WHERE n = 1)
                WHERE before IS NULL OR before <> t"""
    found = {
        "CardsDebit": cards.format("DEBIT"),
        "CardsCredit": cards.format("CREDIT"),
        "TransDataDebit": transactions.format("Debit"),
        "TransDataCredit": transactions.format("Credit"),
        "TransData": "SELECT client_code FROM card_txns",
        "users": users,
    }
    rows = " UNION ALL ".join(f"SELECT client_code, '{table}' AS table_name, 1 AS n FROM ({sql})" for table, sql in found.items())
    clients = " UNION ".join(f"SELECT client_code FROM {table}" for table in DATASET_TABLES.values())
    names = ", ".join(f"'{table}'" for table in found)
    return f"""
SELECT client_code, table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count
FROM (SELECT client_code, unnest([{names}]) AS table_name FROM ({clients})) LEFT JOIN ({rows}) USING (client_code, table_name)
GROUP BY 1, 2"""


CLIENT_GOLD_TABLES_DUCKDB_SQL = client_gold_duckdb_sql()
