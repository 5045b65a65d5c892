"""Merchants of the transaction feed: when they joined, and where cards were stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.chance import chance_of_at_least
from cardmill.operators.fraud import TIME_PATTERN, clock_seconds
from cardmill.session import work_area

#: Chances below this are given as 0.
NO_CHANCE = 1e-12


def merchant_first_seen(txns: DataFrame) -> DataFrame:
    """Day and tenant of each merchant's earliest transaction by its own time; of
    several tenants at that time, the first in text order."""
    timed = txns.where(F.col("merchant_id").isNotNull() & clock_seconds("date").isNotNull())
    first = timed.groupBy("merchant_id").agg(F.min(F.struct("date", "client_code")).alias("first"))
    return first.select("merchant_id", F.substring("first.date", 1, 10).cast("date").alias("first_day"), "first.client_code")


MERCHANT_FIRST_SEEN_DUCKDB_SQL = f"""
SELECT merchant_id, CAST(substr(date, 1, 10) AS DATE) AS first_day, client_code FROM card_txns
WHERE merchant_id IS NOT NULL AND regexp_matches(date, '{TIME_PATTERN}') AND TRY_CAST(date AS TIMESTAMP) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY date, client_code) = 1
"""


def merchant_theft_points(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Merchants with the number of cards that paid there, how many of them were found on
    the dark web, and how likely chance alone would give as many.

    A card counts once per merchant, however often it paid.  The pairs of merchant and
    card are written once below the checkpoint folder; the share of found cards among
    all comes from them, as two numbers.
    """
    found = F.max(F.coalesce(F.col("card_on_dark_web") == "YES", F.lit(False)))
    known = cards.groupBy(F.col("id").alias("card_id")).agg(found.alias("flagged"))
    pairs = txns.where("merchant_id is not null").select("merchant_id", "card_id").distinct().join(known, "card_id")
    spark, path = txns.sparkSession, work_area(txns.sparkSession, "merchant_cards")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)
    hits = F.count(F.when(F.col("flagged"), 1))
    n_cards, n_flagged = pairs.select("card_id", "flagged").distinct().agg(F.count("*"), hits).first()
    merchants = pairs.groupBy("merchant_id").agg(F.count("*").alias("cards"), hits.alias("flagged_cards"))
    chance = chance_of_at_least(F.col("flagged_cards"), F.col("cards"), n_flagged / max(n_cards, 1))
    rated = merchants.withColumn("chance", chance)
    return rated.withColumn("chance", F.when(F.col("chance") < NO_CHANCE, 0.0).otherwise(F.col("chance")))
