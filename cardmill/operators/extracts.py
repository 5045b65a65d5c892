"""Gold extracts over the silver datasets.

Four extracts are Spark SQL over the datasets registered as views ``cards``,
``users`` and ``transactions`` (silver form, with audit columns); two are
DataFrame functions of (transactions, cards, users).  All are lazy plans:
Catalyst prunes each scan to the columns used and pushes the literal
card-type filters below the joins.  No side is forced to broadcast.  In the
SQL extracts AQE switches a join to broadcast when the measured side is small;
the transaction extracts hash the cards and users of each partition.

Two card-type rules coexist on purpose: card extracts keep any card whose
upper-cased type contains DEBIT / CREDIT (so 'Debit (Prepaid)' and 'credit'
pass), while transaction extracts need the exact type 'Debit' / 'Credit'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.money import money_value
from cardmill.operators.audit import resolve_as_of, silver_form

# Plain decimal test for money text after removing '$' (SQL form).
MONEY_SQL_PATTERN = "^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

_CARD_EXTRACT_SQL = """
SELECT
  c.client_id AS UserId,
  u.name AS UserName,
  c.id AS CardId,
  c.card_number AS CardNumber,
  c.card_type AS CardType,
  c.card_brand AS CardBrand,
  c.expires AS ExpireeDate,
  c.cvv AS CardCVV,
  c.num_cards_issued AS NumCards,
  c.credit_limit AS CreditLimit,
  c.acct_open_date AS OpenDate,
  '' AS CloseDate,
  c.year_pin_last_changed AS PinChangeYear,
  CASE WHEN c.has_chip = 'YES' THEN 'Y' WHEN c.has_chip = 'NO' THEN 'N' END AS ChipInd,
  CASE WHEN c.card_on_dark_web = 'YES' THEN 'Y' ELSE 'N' END AS DarkWebInd,
  c.batch_id AS BatchId,
  c.create_date AS CreateDate,
  c.create_user AS CreateUser,
  '{process}' AS CreateProcess,
  c.update_date AS UpdateDate,
  c.update_user AS UpdateUser,
  '' AS UpdateProcess{client}
FROM cards c
JOIN users u ON c.client_id = u.id
WHERE upper(c.card_type) LIKE '%{word}%'
"""

DEBIT_CARD_EXTRACT_SQL = _CARD_EXTRACT_SQL.replace("{process}", "DebitCardExtract").replace("{word}", "DEBIT")
CREDIT_CARD_EXTRACT_SQL = _CARD_EXTRACT_SQL.replace("{process}", "CreditCardExtract").replace("{word}", "CREDIT")

CREDIT_LIMITS_SQL = f"""
SELECT client_id,
       sum(CASE WHEN replace(credit_limit, '$', '') RLIKE '{MONEY_SQL_PATTERN}'
                THEN CAST(replace(credit_limit, '$', '') AS DOUBLE) END) AS total_credit_limit
FROM cards
GROUP BY client_id
"""

USERS_EXTRACT_SQL = f"""
SELECT
  CAST(:as_of AS DATE) AS StartDate,
  CAST(NULL AS DATE) AS EndDate,
  u.id AS UserId,
  u.name AS UserName,
  u.gender AS Gender,
  u.birth_year AS BirthYear,
  u.birth_month AS BirthMonth,
  u.current_age AS CurrentAge,
  u.retirement_age AS RetirementAge,
  u.address AS UserAddress1,
  u.latitude AS UserAddress2,
  u.longitude AS UserAddress3,
  u.per_capita_income AS PerCapitaIncome,
  u.yearly_income AS UserIncome,
  u.total_debt AS UserDebt,
  u.credit_score AS CreditScore,
  agg.total_credit_limit AS TotalCreditLimit,
  u.num_credit_cards AS NumOfCards,
  u.batch_id AS BatchId,
  'A' AS ActiveStatus,
  u.create_date AS CreateDate,
  u.create_user AS CreateUser,
  'UsersExtract' AS CreateProcess,
  u.update_date AS UpdateDate,
  u.update_user AS UpdateUser,
  '' AS UpdateProcess{{client}}
FROM users u
LEFT JOIN ({CREDIT_LIMITS_SQL}) agg ON u.id = agg.client_id
"""
#: The same extract where the credit limits were summed up before, as dataset ``credit_limits``.
USERS_WITH_LIMITS_SQL = USERS_EXTRACT_SQL.replace(f"({CREDIT_LIMITS_SQL})", "credit_limits")

TRANSACTIONS_EXTRACT_SQL = "SELECT *{client} FROM transactions"


# Alias of the table whose client_code a SQL extract carries when asked to
# keep it (for publishing per client).  ``SELECT *`` carries it already.
CLIENT_ALIAS = {
    DEBIT_CARD_EXTRACT_SQL: "c",
    CREDIT_CARD_EXTRACT_SQL: "c",
    USERS_EXTRACT_SQL: "u",
    TRANSACTIONS_EXTRACT_SQL: None,
}


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> None:
    """Register each dataset under its name for the SQL extracts."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql_extract(
    spark: SparkSession,
    sql: str,
    views: dict[str, DataFrame],
    as_of: dt.date | str | None = None,
    keep_client: bool = False,
    extra_columns: list[str] | None = None,
) -> DataFrame:
    """Run one SQL extract over the given silver datasets.

    ``keep_client`` adds the tenant column, ``extra_columns`` further select
    items (such as ``u.load_date AS _load_date``) after the extract columns.
    """
    register_views(spark, views)
    alias = CLIENT_ALIAS.get(sql) if keep_client else None
    items = ([f"{alias}.client_code AS client_code"] if alias else []) + list(extra_columns or [])
    text = sql.replace("{client}", "".join(f",\n  {i}" for i in items))
    if ":as_of" in text:
        return spark.sql(text, args={"as_of": resolve_as_of(as_of)})
    return spark.sql(text)


def credit_limit_by_client(cards: DataFrame) -> DataFrame:
    """Total parsed credit limit of all card rows per owner id (null owners grouped)."""
    return cards.groupBy("client_id").agg(F.sum(money_value("credit_limit")).alias("total_credit_limit"))


def transaction_extract(
    transactions: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    card_type: str,
    process: str,
    keep_client: bool = False,
) -> DataFrame:
    """Transactions on cards of exactly ``card_type``, with card and user details.

    Inner join to the cards of that type on the card id, then a left join to
    users on the transaction's own client id (not the card owner's).  Both joins
    hash the cards and users of a partition and let the transactions pass by, so a
    card or user with a large part of all transactions takes no more memory.
    """
    c = cards.filter(F.col("card_type") == card_type).select(
        F.col("id").alias("_card"),
        F.col("card_brand").alias("CardBrand"),
        F.col("card_type").alias("CardType"),
        F.col("card_number").alias("CardNumber"),
    )
    u = users.select(F.col("id").alias("_user"), F.col("name").alias("UserName"))
    joined = transactions.join(c.hint("shuffle_hash"), F.col("card_id") == F.col("_card"), "inner").join(
        u.hint("shuffle_hash"), F.col("client_id") == F.col("_user"), "left"
    )
    cols = [
        F.col("client_id").alias("UserId"),
        "UserName",
        F.col("id").alias("TransId"),
        F.col("date").alias("TransDate"),
        F.col("card_id").alias("CardId"),
        "CardBrand",
        "CardType",
        "CardNumber",
        F.col("amount").alias("TransAmount"),
        F.col("use_chip").alias("TransType"),
        F.col("merchant_id").alias("MerchantId"),
        F.col("merchant_city").alias("MerchantCity"),
        F.col("merchant_state").alias("MerchantState"),
        F.col("zip").alias("ZipCode"),
        F.col("mcc").alias("MCC"),
        F.col("errors").alias("TransErrors"),
        F.col("batch_id").alias("BatchId"),
        F.col("create_date").alias("CreateDate"),
        F.col("create_user").alias("CreateUser"),
        F.lit(process).alias("CreateProcess"),
        F.col("update_date").alias("UpdateDate"),
        F.col("update_user").alias("UpdateUser"),
        F.lit("").alias("UpdateProcess"),
    ]
    if keep_client:
        cols.append("client_code")
    return joined.select(*cols)


def debit_transactions_extract(transactions: DataFrame, cards: DataFrame, users: DataFrame, keep_client: bool = False) -> DataFrame:
    return transaction_extract(transactions, cards, users, "Debit", "DebitTransactionsExtract", keep_client)


def credit_transactions_extract(transactions: DataFrame, cards: DataFrame, users: DataFrame, keep_client: bool = False) -> DataFrame:
    return transaction_extract(transactions, cards, users, "Credit", "CreditTransactionsExtract", keep_client)


def silver_views(
    cardholders: DataFrame, cards: DataFrame, card_txns: DataFrame, as_of: dt.date | str | None = None
) -> dict[str, DataFrame]:
    """The three delivered tables in silver form, keyed by dataset name."""
    return {
        "users": silver_form(cardholders, "users", as_of),
        "cards": silver_form(cards, "cards", as_of),
        "transactions": silver_form(card_txns, "transactions", as_of),
    }


# DuckDB statements of the same extracts over the delivered tables (views
# cardholders, cards, card_txns), with the audit values inlined for a run
# dated today; the test suite compares them with the Spark extracts.
_AUDIT_DUCKDB = (
    "'{batch}' AS BatchId, current_date AS CreateDate, 'cpprod' AS CreateUser, '{process}' AS CreateProcess, "
    "current_date AS UpdateDate, CAST(NULL AS VARCHAR) AS UpdateUser, '' AS UpdateProcess"
)
_MONEY_DUCKDB = (
    "CASE WHEN regexp_matches(replace({c}, '$', ''), '" + MONEY_SQL_PATTERN + "') "
    "THEN CAST(replace({c}, '$', '') AS DOUBLE) END"
)

_CARD_EXTRACT_DUCKDB = """
SELECT c.client_id AS UserId, u.name AS UserName, c.id AS CardId, c.card_number AS CardNumber,
       c.card_type AS CardType, c.card_brand AS CardBrand, c.expires AS ExpireeDate, c.cvv AS CardCVV,
       c.num_cards_issued AS NumCards, c.credit_limit AS CreditLimit, c.acct_open_date AS OpenDate,
       '' AS CloseDate, c.year_pin_last_changed AS PinChangeYear,
       CASE WHEN c.has_chip = 'YES' THEN 'Y' WHEN c.has_chip = 'NO' THEN 'N' END AS ChipInd,
       CASE WHEN c.card_on_dark_web = 'YES' THEN 'Y' ELSE 'N' END AS DarkWebInd, {audit}
FROM cards c JOIN cardholders u ON c.client_id = u.id
WHERE upper(c.card_type) LIKE '%{word}%'
"""
DEBIT_CARD_EXTRACT_DUCKDB_SQL = _CARD_EXTRACT_DUCKDB.format(
    audit=_AUDIT_DUCKDB.format(batch="cards_data", process="DebitCardExtract"), word="DEBIT"
)
CREDIT_CARD_EXTRACT_DUCKDB_SQL = _CARD_EXTRACT_DUCKDB.format(
    audit=_AUDIT_DUCKDB.format(batch="cards_data", process="CreditCardExtract"), word="CREDIT"
)

CREDIT_LIMIT_BY_CLIENT_DUCKDB_SQL = (
    "SELECT client_id, sum(" + _MONEY_DUCKDB.format(c="credit_limit") + ") AS total_credit_limit FROM cards GROUP BY 1"
)


def users_extract_duckdb_sql(users_where: str = "TRUE") -> str:
    """Users extract over the cardholders rows matching ``users_where``."""
    return f"""
SELECT current_date AS StartDate, CAST(NULL AS DATE) AS EndDate, u.id AS UserId, u.name AS UserName,
       u.gender AS Gender, u.birth_year AS BirthYear, u.birth_month AS BirthMonth, u.current_age AS CurrentAge,
       u.retirement_age AS RetirementAge, u.address AS UserAddress1, u.latitude AS UserAddress2,
       u.longitude AS UserAddress3, u.per_capita_income AS PerCapitaIncome, u.yearly_income AS UserIncome,
       u.total_debt AS UserDebt, u.credit_score AS CreditScore, l.total_credit_limit AS TotalCreditLimit,
       u.num_credit_cards AS NumOfCards, 'users_data' AS BatchId, 'A' AS ActiveStatus, current_date AS CreateDate,
       'cpprod' AS CreateUser, 'UsersExtract' AS CreateProcess, current_date AS UpdateDate,
       CAST(NULL AS VARCHAR) AS UpdateUser, '' AS UpdateProcess
FROM cardholders u LEFT JOIN ({CREDIT_LIMIT_BY_CLIENT_DUCKDB_SQL}) l ON u.id = l.client_id
WHERE {users_where}
"""


USERS_EXTRACT_DUCKDB_SQL = users_extract_duckdb_sql()

TRANSACTIONS_EXTRACT_DUCKDB_SQL = """
SELECT *, 'transactions_data' AS batch_id, current_date AS create_date, 'cpprod' AS create_user,
       current_date AS update_date, CAST(NULL AS VARCHAR) AS update_user
FROM card_txns
"""

_TRANSACTION_EXTRACT_DUCKDB = """
SELECT t.client_id AS UserId, u.name AS UserName, t.id AS TransId, t.date AS TransDate, t.card_id AS CardId,
       c.card_brand AS CardBrand, c.card_type AS CardType, c.card_number AS CardNumber, t.amount AS TransAmount,
       t.use_chip AS TransType, t.merchant_id AS MerchantId, t.merchant_city AS MerchantCity,
       t.merchant_state AS MerchantState, t.zip AS ZipCode, t.mcc AS MCC, t.errors AS TransErrors, {audit}
FROM card_txns t JOIN cards c ON t.card_id = c.id AND c.card_type = '{card_type}'
LEFT JOIN cardholders u ON t.client_id = u.id
"""
DEBIT_TRANSACTIONS_EXTRACT_DUCKDB_SQL = _TRANSACTION_EXTRACT_DUCKDB.format(
    audit=_AUDIT_DUCKDB.format(batch="transactions_data", process="DebitTransactionsExtract"), card_type="Debit"
)
CREDIT_TRANSACTIONS_EXTRACT_DUCKDB_SQL = _TRANSACTION_EXTRACT_DUCKDB.format(
    audit=_AUDIT_DUCKDB.format(batch="transactions_data", process="CreditTransactionsExtract"), card_type="Credit"
)
