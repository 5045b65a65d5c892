"""Features and groupings for fraud review over the transaction feed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions.money import money_value
from cardmill.functions.text import month_of
from cardmill.operators.analytics import AMOUNT_VALUE_DUCKDB
from cardmill.operators.components import connected_components
from cardmill.operators.quality import DEDUPE_TRANSACTIONS_DUCKDB_SQL, dedupe_transactions

HOUR, DAY = 3600, 86400
MONTH_PATTERN = "^(0[1-9]|1[0-2])/[0-9]{4}$"
TIME_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def clock_seconds(name: str) -> Column:
    """Seconds since 1970 of clock time text, whatever the session's time zone; else null."""
    day = F.unix_date(F.substring(name, 1, 10).try_cast("date")).cast("long")
    hour, minute, second = (F.substring(name, at, 2).try_cast("long") for at in (12, 15, 18))
    return F.when(F.col(name).rlike(TIME_PATTERN), day * DAY + hour * HOUR + minute * 60 + second)


def card_velocity_features(txns: DataFrame) -> DataFrame:
    """Per transaction, the uses of its card in the hour and the day before, and the
    day's spend.

    Uses are first added up per card and second.  Each second's total then enters a
    running sum one second later and leaves it after an hour and after a day, which
    costs the same however busy the card is.  The sums run per card and day, each day
    beginning with the uses of the day before, so a card that carries a large part of
    all rows is spread over as many tasks as it has days.
    """
    rows = dedupe_transactions(txns).withColumn("_at", clock_seconds("date")).where("_at is not null")
    value = money_value("amount").try_cast("decimal(28,6)")
    seconds = rows.groupBy("card_id", "_at").agg(F.count("*").alias("n"), F.count(value).alias("n_values"), F.sum(value).alias("value"))
    zero, none = F.lit(0).cast("long"), F.lit(0).cast("decimal(38,6)")
    spend = F.coalesce("value", none)

    def event(after: int, hour: Column, day: Column, values: Column, spent: Column) -> Column:
        at = (F.col("_at") + after).alias("at")
        return F.struct(at, hour.alias("hour"), day.alias("day"), values.alias("n_values"), spent.alias("value"))

    n, n_values = F.col("n"), F.col("n_values")
    events = F.array(
        event(0, zero, zero, zero, none),  # where the sums are read
        event(1, n, n, n_values, spend),
        event(HOUR + 1, -n, zero, zero, none),
        event(DAY + 1, zero, -n, -n_values, -spend),
    )
    own = F.floor(F.col("_at") / DAY)
    spread = seconds.select("card_id", "_at", F.explode(F.array(own, own + 1)).alias("part"), own.alias("own"), events.alias("events"))
    spread = spread.select("card_id", "_at", "part", "own", F.posexplode("events").alias("kind", "e"))
    until = Window.partitionBy("card_id", "part").orderBy("e.at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {name: F.sum(f"e.{name}").over(until) for name in ("hour", "day", "n_values", "value")}
    found = spread.withColumns(totals).where("kind = 0 and part = own").select(
        F.col("card_id").alias("_card"),
        F.col("_at").alias("_second"),
        F.col("hour").alias("txns_1h"),
        F.col("day").alias("txns_24h"),
        F.when(F.col("n_values") > 0, F.round(F.col("value").cast("double"), 2)).alias("spend_24h"),
    )
    same = F.col("card_id").eqNullSafe(F.col("_card")) & (F.col("_at") == F.col("_second"))
    return rows.join(found, same).select("id", "card_id", "date", "txns_1h", "txns_24h", "spend_24h")


CARD_VELOCITY_FEATURES_DUCKDB_SQL = f"""
WITH r AS (SELECT id, card_id, date, {AMOUNT_VALUE_DUCKDB} AS v, epoch(CAST(date AS TIMESTAMP)) AS t
           FROM ({DEDUPE_TRANSACTIONS_DUCKDB_SQL}) WHERE regexp_matches(date, '{TIME_PATTERN}') AND TRY_CAST(date AS TIMESTAMP) IS NOT NULL)
SELECT id, card_id, date,
       count(*) OVER (PARTITION BY card_id ORDER BY t RANGE BETWEEN {HOUR} PRECEDING AND 1 PRECEDING) AS txns_1h,
       count(*) OVER d AS txns_24h, round(sum(v) OVER d, 2) AS spend_24h
FROM r WINDOW d AS (PARTITION BY card_id ORDER BY t RANGE BETWEEN {DAY} PRECEDING AND 1 PRECEDING)
"""

#: Added to card ids, so that no card has the id of a user and users come first.
CARD_NODES = Decimal(10) ** 20


def linked_user_groups(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Users tied together, directly or through others, by the cards they hold or use.

    Users and cards are the nodes of one graph.  A card shared by many users then has
    one link to each, where linking its users with each other would take all pairs.
    """
    card = lambda name: (F.col(name).cast("decimal(38,0)") + F.lit(CARD_NODES)).cast("decimal(38,0)").alias("card")
    user = F.col("client_id").cast("decimal(38,0)").alias("holder")
    touched = txns.select(user, card("card_id")).unionByName(cards.select(user, card("id"))).where("holder is not null").distinct()
    groups = connected_components(touched, "holder", "card").where(F.col("node") < CARD_NODES / 10)
    users = touched.select("holder").distinct()
    found = users.join(groups, F.col("holder") == F.col("node"), "left").select(
        F.col("holder").cast("long").alias("client_id"), F.coalesce("component", "holder").cast("long").alias("group_id")
    )
    sizes = found.groupBy("group_id").agg(F.count("*").alias("group_users"))
    return found.join(sizes, "group_id").select("client_id", "group_id", "group_users")


def card_expiry_exposure(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions made after their card's last month, per tenant and brand.

    Transactions are added up per card and month before they meet the cards.  A card's
    latest delivery with a readable month decides.
    """
    value = money_value("amount").try_cast("decimal(28,6)")
    uses = dedupe_transactions(txns).groupBy("client_code", "card_id", month_of("date").alias("month")).agg(
        F.count("*").alias("n"), F.sum(value).alias("value")
    )
    brand = F.upper(F.trim("card_brand"))
    last_month = F.concat_ws("-", F.substring("expires", 4, 4), F.substring("expires", 1, 2))
    newest = F.struct(
        -F.unix_date("load_date"), -F.replace(last_month, F.lit("-")).cast("int"), brand.isNull(), brand.alias("brand"), last_month.alias("last_month")
    )
    known = cards.where(F.col("expires").rlike(MONTH_PATTERN)).groupBy(F.col("id").alias("card_id")).agg(F.min(newest).alias("card"))
    exposed = uses.join(known, "card_id").where("month > card.last_month")
    return exposed.groupBy("client_code", F.col("card.brand").alias("brand")).agg(
        F.sum("n").alias("txn_rows"), F.countDistinct("card_id").alias("cards"), F.round(F.sum("value").cast("double"), 2).alias("spend")
    )


CARD_EXPIRY_EXPOSURE_DUCKDB_SQL = f"""
WITH k AS (SELECT id, substr(expires, 4) || '-' || substr(expires, 1, 2) AS last_month, upper(trim(card_brand, ' ')) AS brand
           FROM cards WHERE regexp_matches(expires, '{MONTH_PATTERN}')
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC, last_month DESC, brand NULLS LAST) = 1)
SELECT client_code, brand, count(*) AS txn_rows, count(DISTINCT card_id) AS cards,
       round(CAST(sum(CAST({AMOUNT_VALUE_DUCKDB} AS DECIMAL(28, 6))) AS DOUBLE), 2) AS spend
FROM ({DEDUPE_TRANSACTIONS_DUCKDB_SQL}) t JOIN k ON t.card_id = k.id AND substr(t.date, 1, 7) > k.last_month
GROUP BY client_code, brand
"""
