"""Delivered transactions against the gold transaction tables they should reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions.money import money_value
from cardmill.operators.analytics import AMOUNT_VALUE_DUCKDB


def gold_transaction_reconciliation(txns: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """Per tenant, load and outcome: delivered rows, their gold rows and the spend of both.

    A transaction gives one gold row for each card row of its type and each row of its
    user.  These are counted per card and per user, so the extracts' joins, which repeat
    a transaction for each match, aren't run.  Rows of one id are added up before they
    meet, so an id that was delivered very often fills no task.
    """
    of_type = lambda name: F.count(F.when(F.col("card_type") == name, 1))
    per_card = cards.groupBy(F.col("id").alias("card_id")).agg(of_type("Debit").alias("debit"), of_type("Credit").alias("credit"))
    per_user = users.groupBy(F.col("id").alias("client_id")).agg(F.count("*").alias("users"))
    found = txns.select("id", "client_code", "load_date", "card_id", "client_id", "amount")
    found = found.join(per_card, "card_id", "left").join(per_user, "client_id", "left")
    times = F.coalesce("users", F.lit(1))
    value = money_value("amount").try_cast("decimal(28,6)")
    gold = {name: (F.col(name) * times).alias(name) for name in ("debit", "credit")}  # null: unknown card
    rows = found.groupBy("id", "client_code", "load_date", *gold.values()).agg(F.count("*").alias("n"), F.sum(value).alias("value"))
    each = F.col("debit") + F.col("credit")
    of_id = F.sum(F.col("n") * each).over(Window.partitionBy("id"))
    outcome = (
        F.when(each.isNull(), "unknown_card").when(each == 0, "other_type").when(F.col("of_id") == 1, "once").otherwise("repeated")
    )
    money = lambda total: F.round(F.sum(total).cast("double"), 2)
    return rows.withColumn("of_id", of_id).groupBy("client_code", "load_date", outcome.alias("outcome")).agg(
        F.sum("n").alias("delivered_rows"),
        F.coalesce(F.sum(F.col("n") * F.col("debit")), F.lit(0)).alias("debit_rows"),
        F.coalesce(F.sum(F.col("n") * F.col("credit")), F.lit(0)).alias("credit_rows"),
        money(F.col("value")).alias("delivered_spend"),
        money(F.when(each > 0, F.col("value") * each.cast("decimal(10,0)"))).alias("gold_spend"),
    )


GOLD_TRANSACTION_RECONCILIATION_DUCKDB_SQL = f"""
WITH t AS (SELECT *, row_number() OVER () AS r, CAST({AMOUNT_VALUE_DUCKDB} AS DECIMAL(28, 6)) AS v FROM card_txns),
g AS (SELECT r, t.id, c.card_type FROM t JOIN cards c ON t.card_id = c.id AND c.card_type IN ('Debit', 'Credit')
      LEFT JOIN cardholders u ON t.client_id = u.id),
n AS (SELECT r, count(*) FILTER (card_type = 'Debit') AS d, count(*) FILTER (card_type = 'Credit') AS c FROM g GROUP BY r),
i AS (SELECT id, count(*) AS n FROM g GROUP BY id)
SELECT client_code, load_date,
       CASE WHEN card_id IS NULL OR card_id NOT IN (SELECT id FROM cards WHERE id IS NOT NULL) THEN 'unknown_card'
            WHEN n.r IS NULL THEN 'other_type' WHEN i.n = 1 THEN 'once' ELSE 'repeated' END AS outcome,
       count(*) AS delivered_rows, CAST(coalesce(sum(d), 0) AS BIGINT) AS debit_rows, CAST(coalesce(sum(c), 0) AS BIGINT) AS credit_rows,
       round(CAST(sum(v) AS DOUBLE), 2) AS delivered_spend, round(CAST(sum(v * (d + c)) AS DOUBLE), 2) AS gold_spend
FROM t LEFT JOIN n ON t.r = n.r LEFT JOIN i ON t.id = i.id
GROUP BY ALL
"""
