"""Gold extract jobs over the delivered tables of a data folder.

Each job reads cardholders, cards and card_txns from ``base_dir``, puts them
in silver form (audit columns with the run date ``as_of``) and returns one
extract as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.operators import extracts as ex
from cardmill.sources.tables import read_table

AsOf = dt.date | str | None


def silver_datasets(
    spark: SparkSession, base_dir: str, as_of: AsOf = None, load_date: dt.date | str | None = None
) -> dict[str, DataFrame]:
    """users / cards / transactions in silver form, optionally one load only."""
    tables = [read_table(spark, base_dir, n) for n in ("cardholders", "cards", "card_txns")]
    if load_date is not None:
        day = F.lit(load_date).cast("date")
        tables = [t.filter(F.col("load_date") == day) for t in tables]
    return ex.silver_views(*tables, as_of=as_of)


def debit_card_extract(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Debit cards (type contains DEBIT, any case) of known users, 22 gold columns."""
    return ex.run_sql_extract(spark, ex.DEBIT_CARD_EXTRACT_SQL, silver_datasets(spark, base_dir, as_of), as_of)


def credit_card_extract(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Credit cards (type contains CREDIT, any case) of known users, 22 gold columns."""
    return ex.run_sql_extract(spark, ex.CREDIT_CARD_EXTRACT_SQL, silver_datasets(spark, base_dir, as_of), as_of)


def users_extract(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every user delivery row with its total parsed card credit limit, 26 dimension columns."""
    return ex.run_sql_extract(spark, ex.USERS_EXTRACT_SQL, silver_datasets(spark, base_dir, as_of), as_of)


def transactions_extract(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every transaction row in silver form."""
    return ex.run_sql_extract(spark, ex.TRANSACTIONS_EXTRACT_SQL, silver_datasets(spark, base_dir, as_of), as_of)


def debit_transactions_extract(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Transactions on cards typed exactly 'Debit', 23 gold columns."""
    v = silver_datasets(spark, base_dir, as_of)
    return ex.debit_transactions_extract(v["transactions"], v["cards"], v["users"])


def credit_transactions_extract(spark: SparkSession, base_dir: str, as_of: AsOf = None) -> DataFrame:
    """Transactions on cards typed exactly 'Credit', 23 gold columns."""
    v = silver_datasets(spark, base_dir, as_of)
    return ex.credit_transactions_extract(v["transactions"], v["cards"], v["users"])


def credit_limit_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total parsed credit limit per card owner id."""
    return ex.credit_limit_by_client(read_table(spark, base_dir, "cards"))
