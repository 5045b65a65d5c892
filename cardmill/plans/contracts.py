"""Declared column contracts of the gold tables.

The contract table lists, per contract, each column's position, name and
Spark SQL type.  ``conform`` shapes a frame to a contract (contract columns
only, in contract order, cast, missing ones null) and ``conformance_report``
says which columns matched, needed a cast, are missing or are extra.
A value that its declared type cannot hold, such as an id beyond an ``int``, is
null in the conformed rows; ``write_conformed`` keeps such rows as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def contract_ddl(contracts: DataFrame) -> DataFrame:
    """Per contract: 'name TYPE, ...' in position order, types upper-cased."""
    pairs = F.struct("position", F.concat_ws(" ", "column_name", F.upper("data_type")).alias("ddl"))
    return contracts.groupBy("contract_name").agg(
        F.concat_ws(", ", F.transform(F.array_sort(F.collect_list(pairs)), lambda p: p["ddl"])).alias("columns")
    )


def create_contract_tables(
    spark: SparkSession, contracts: DataFrame, client: str, root: str
) -> DataFrame:
    """Create ``<client>_<contract>`` as an empty Parquet table with exactly
    the contract's columns when no table of that name exists."""
    ddl = contract_ddl(contracts).withColumn("table_name", F.concat(F.lit(f"{client}_"), F.col("contract_name")))
    for row in ddl.collect():
        name = row["table_name"]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{name}` ({row['columns']}) USING parquet "
            f"LOCATION '{root.rstrip('/')}/{name}'"
        )
    return ddl.select("contract_name", "table_name", "columns")


def declared_columns(contracts: DataFrame, contract_name: str) -> list[tuple[str, str]]:
    """(column, type) of one contract in position order (a few dozen rows)."""
    rows = (
        contracts.filter(F.col("contract_name") == contract_name)
        .orderBy("position")
        .select("column_name", "data_type")
        .collect()
    )
    return [(r[0], r[1].strip().lower()) for r in rows]


#: Greatest value of each whole-number type.
_GREATEST = {"tinyint": 2**7 - 1, "smallint": 2**15 - 1, "int": 2**31 - 1, "bigint": 2**63 - 1}


def _fitted(df: DataFrame, name: str, dtype: str) -> Column:
    """A column in its declared type; null where a value does not fit."""
    if name not in df.columns:
        return F.lit(None).cast(dtype)
    greatest = _GREATEST.get(dtype)
    if greatest and df.schema[name].dataType.simpleString() in _GREATEST:
        # A comparison is far cheaper than a failed cast, and all ids may be too large.
        return F.when(F.col(name).between(-greatest - 1, greatest), F.col(name)).try_cast(dtype)
    return F.col(name).try_cast(dtype)


def conform(df: DataFrame, declared: list[tuple[str, str]]) -> DataFrame:
    """Contract columns only, in contract order, cast to the declared type."""
    return df.select(*[_fitted(df, name, dtype).alias(name) for name, dtype in declared])


def write_conformed(df: DataFrame, declared: list[tuple[str, str]], path: str) -> None:
    """Write the conformed rows to ``path``.  Rows with values that do not fit are also
    written whole to ``<path>/_misfits``, with the names of these columns in ``misfits``."""
    recast = [(n, t) for n, t in declared if n in df.columns and df.schema[n].dataType.simpleString() != t]
    lost = {n: F.col(n).isNotNull() & _fitted(df, n, t).isNull() for n, t in recast}
    is_misfit = reduce(Column.__or__, lost.values(), F.lit(False))
    written = Observation()
    conform(df.observe(written, F.count_if(is_misfit).alias("misfits")), declared).write.mode("overwrite").parquet(path)
    if written.get["misfits"]:
        names = F.array_compact(F.array(*[F.when(is_lost, F.lit(n)) for n, is_lost in lost.items()]))
        df.filter(is_misfit).withColumn("misfits", names).write.parquet(f"{path.rstrip('/')}/_misfits")


def conformance_report(spark: SparkSession, df: DataFrame, contracts: DataFrame, contract_name: str) -> DataFrame:
    """One row per column name in the frame or the contract: ok / cast /
    missing / extra with both types."""
    actual = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields],
        T.StructType([T.StructField("column_name", T.StringType()), T.StructField("actual_type", T.StringType())]),
    )
    declared = contracts.filter(F.col("contract_name") == contract_name).select(
        "column_name", F.lower(F.trim("data_type")).alias("declared_type")
    )
    both = declared.join(actual, "column_name", "full_outer")
    status = (
        F.when(F.col("actual_type").isNull(), "missing")
        .when(F.col("declared_type").isNull(), "extra")
        .when(F.col("declared_type") == F.col("actual_type"), "ok")
        .otherwise("cast")
    )
    return both.select("column_name", status.alias("status"), "declared_type", "actual_type")


# DuckDB statements of the contract jobs.  The debit transaction extract's
# column types are listed as the Spark extract produces them.
def create_contract_tables_duckdb_sql(client: str = "y01") -> str:
    return f"""
SELECT contract_name, '{client}_' || contract_name AS table_name,
       string_agg(column_name || ' ' || upper(data_type), ', ' ORDER BY position) AS columns
FROM extract_contract GROUP BY contract_name
"""


def _debit_extract_types() -> list[tuple[str, str]]:
    from cardmill.schemas import TRANSACTION_EXTRACT_NAMES

    types = {"UserId": "bigint", "TransId": "bigint", "CardId": "bigint", "CardNumber": "bigint", "MerchantId": "bigint",
             "ZipCode": "int", "MCC": "int", "CreateDate": "date", "UpdateDate": "date"}
    return [(n, types.get(n, "string")) for n in TRANSACTION_EXTRACT_NAMES]


GOLD_CONTRACT_CONFORM_DUCKDB_SQL = f"""
WITH a(column_name, actual_type) AS (VALUES {", ".join(f"('{n}', '{t}')" for n, t in _debit_extract_types())}),
d AS (SELECT column_name, lower(trim(data_type)) AS declared_type FROM extract_contract WHERE contract_name = 'TransData_Debit')
SELECT coalesce(d.column_name, a.column_name) AS column_name,
       CASE WHEN a.actual_type IS NULL THEN 'missing' WHEN d.declared_type IS NULL THEN 'extra'
            WHEN d.declared_type = a.actual_type THEN 'ok' ELSE 'cast' END AS status,
       d.declared_type, a.actual_type
FROM d FULL OUTER JOIN a ON d.column_name = a.column_name
"""
