"""Data-quality reports and cleaning steps for the delivered datasets.

Patterns used throughout, chosen so that one hot key (a card or user with a
large share of the rows) never lands whole in one task:

* pre-aggregate per key before any join (partial aggregation collapses a
  hot key to one row per partition);
* keep-the-latest and dedupe are expressed as aggregate + semi join, not as
  a window over the key, so AQE can split a skewed join partition;
* membership tests against another table are anti / semi joins on distinct
  keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions.money import money_value
from cardmill.functions.text import day_of, month_of
from cardmill.operators.analytics import AMOUNT_VALUE_DUCKDB
from cardmill.operators.extracts import credit_limit_by_client

DATASET_OF_TABLE = {"cardholders": "users", "cards": "cards", "card_txns": "transactions"}


def dataset_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per dataset, client and load date of the delivered tables."""
    parts = [
        df.groupBy("client_code", "load_date").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(DATASET_OF_TABLE[name]).alias("dataset"), "client_code", "load_date", "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DATASET_ROW_COUNTS_DUCKDB_SQL = """
SELECT 'users' AS dataset, client_code, load_date, count(*) AS row_count FROM cardholders GROUP BY 2, 3
UNION ALL SELECT 'cards', client_code, load_date, count(*) FROM cards GROUP BY 2, 3
UNION ALL SELECT 'transactions', client_code, load_date, count(*) FROM card_txns GROUP BY 2, 3
"""


def orphan_cards_report(cards: DataFrame, users: DataFrame) -> DataFrame:
    """Card (id, owner) pairs whose owner is null or not a known user."""
    pairs = cards.groupBy("id", "client_id").agg(F.count(F.lit(1)).alias("rows"))
    known = users.select(F.col("id").alias("client_id")).distinct()
    unknown = pairs.filter(F.col("client_id").isNotNull()).join(known, "client_id", "left_anti")
    return (
        pairs.filter(F.col("client_id").isNull())
        .withColumn("reason", F.lit("null_owner"))
        .unionByName(unknown.withColumn("reason", F.lit("unknown_owner")))
        .select("id", "client_id", "reason", "rows")
    )


ORPHAN_CARDS_REPORT_DUCKDB_SQL = """
SELECT id, client_id, CASE WHEN client_id IS NULL THEN 'null_owner' ELSE 'unknown_owner' END AS reason, count(*) AS rows
FROM cards c
WHERE client_id IS NULL OR NOT EXISTS (SELECT 1 FROM cardholders u WHERE u.id = c.client_id)
GROUP BY 1, 2, 3
"""


def orphan_transactions_report(txns: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """Transaction rows per unknown card, unknown user, or null user."""
    by_card = txns.groupBy("card_id").agg(F.count(F.lit(1)).alias("rows"))
    by_user = txns.groupBy("client_id").agg(F.count(F.lit(1)).alias("rows"))
    cards_known = cards.select(F.col("id").alias("card_id")).distinct()
    users_known = users.select(F.col("id").alias("client_id")).distinct()
    unknown_card = by_card.join(cards_known, "card_id", "left_anti").select(
        F.lit("unknown_card").alias("reason"), F.col("card_id").alias("key_value"), "rows"
    )
    unknown_user = (
        by_user.filter(F.col("client_id").isNotNull())
        .join(users_known, "client_id", "left_anti")
        .select(F.lit("unknown_user").alias("reason"), F.col("client_id").alias("key_value"), "rows")
    )
    null_user = by_user.filter(F.col("client_id").isNull()).select(
        F.lit("null_user").alias("reason"), F.col("client_id").alias("key_value"), "rows"
    )
    return unknown_card.unionByName(unknown_user).unionByName(null_user)


ORPHAN_TRANSACTIONS_REPORT_DUCKDB_SQL = """
SELECT 'unknown_card' AS reason, card_id AS key_value, count(*) AS rows FROM card_txns t
WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.id = t.card_id) GROUP BY 2
UNION ALL
SELECT 'unknown_user', client_id, count(*) FROM card_txns t
WHERE client_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cardholders u WHERE u.id = t.client_id) GROUP BY 2
UNION ALL
SELECT 'null_user', NULL, count(*) FROM card_txns WHERE client_id IS NULL HAVING count(*) > 0
"""


def late_transactions_report(txns: DataFrame, load_dates: list) -> DataFrame:
    """Rows delivered after the first load following their own day.

    ``load_dates`` is the sorted list of distinct load dates (one per
    delivery, so its length grows with calendar time, not with data
    volume); it is embedded as a literal array, which turns the range lookup
    "first load after the day" into a per-row expression with no join.
    """
    loads = F.array(*[F.lit(d).cast("date") for d in sorted(load_dates)])
    day = day_of("date")
    expected = F.get(F.filter(loads, lambda d: d > day), F.lit(0))  # null after the last load
    return (
        txns.select("id", "date", "load_date", expected.alias("expected_load"))
        .filter(F.col("load_date") > F.col("expected_load"))
        .withColumn(
            "loads_late",
            F.size(F.filter(loads, lambda d: (d > F.col("expected_load")) & (d <= F.col("load_date")))).cast("int"),
        )
    )


LATE_TRANSACTIONS_REPORT_DUCKDB_SQL = """
WITH l AS (SELECT DISTINCT load_date AS ld FROM card_txns),
t AS (SELECT id, date, load_date, (SELECT min(ld) FROM l WHERE ld > CAST(substr(date, 1, 10) AS DATE)) AS expected_load FROM card_txns)
SELECT id, date, load_date, expected_load,
       CAST((SELECT count(*) FROM l WHERE ld > expected_load AND ld <= load_date) AS INTEGER) AS loads_late
FROM t WHERE load_date > expected_load
"""


def duplicate_delivery_report(txns: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: rows, distinct rows, loads."""
    distinct_rows = txns.groupBy(*txns.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy("id")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("load_date").alias("loads"),
        )
        .filter(F.col("rows") >= 2)
    )


DUPLICATE_DELIVERY_REPORT_DUCKDB_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT card_txns) AS distinct_rows, count(DISTINCT load_date) AS loads
FROM card_txns GROUP BY id HAVING count(*) >= 2
"""


def dedupe_transactions(txns: DataFrame) -> DataFrame:
    """Drop exact repeats and later re-deliveries of a transaction id.

    Per id only the rows of its earliest load stay (all distinct ones).  The
    earliest load is an aggregate (partial per partition); the rows are
    then kept with a semi join on (id, load_date), and the distinct runs on
    the join's id partitioning without a further shuffle.  Idempotent.
    """
    first = txns.groupBy("id").agg(F.min("load_date").alias("load_date"))
    return txns.join(first, ["id", "load_date"], "left_semi").distinct().select(*txns.columns)


DEDUPE_TRANSACTIONS_DUCKDB_SQL = """
SELECT DISTINCT t.* FROM card_txns t
JOIN (SELECT id, min(load_date) AS ld FROM card_txns GROUP BY id) f ON t.id = f.id AND t.load_date = f.ld
"""


def spend_restatements(txns: DataFrame) -> DataFrame:
    """Each tenant's monthly spend as known after every load that brought rows for the
    month, next to what that load added."""
    keys, value = ["client_code", "month", "load_date"], money_value("amount").try_cast("decimal(28,6)")
    rows = dedupe_transactions(txns).withColumn("month", month_of("date"))
    added = rows.groupBy(*keys).agg(F.count("*").alias("new_rows"), F.sum(value).alias("_new"))
    so_far = Window.partitionBy(*keys[:2]).orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    money = lambda total: F.round(total.cast("double"), 2)
    return added.select(
        *keys,
        "new_rows",
        money(F.col("_new")).alias("new_spend"),
        F.sum("new_rows").over(so_far).alias("known_rows"),
        money(F.sum("_new").over(so_far)).alias("known_spend"),
    )


SPEND_RESTATEMENTS_DUCKDB_SQL = f"""
WITH r AS (SELECT client_code, substr(date, 1, 7) AS month, load_date, CAST({AMOUNT_VALUE_DUCKDB} AS DECIMAL(28, 6)) AS v
           FROM ({DEDUPE_TRANSACTIONS_DUCKDB_SQL})),
loads AS (SELECT DISTINCT client_code, month, load_date FROM r)
SELECT l.client_code, l.month, l.load_date,
       count(*) FILTER (r.load_date = l.load_date) AS new_rows, round(CAST(sum(v) FILTER (r.load_date = l.load_date) AS DOUBLE), 2) AS new_spend,
       count(*) AS known_rows, round(CAST(sum(v) AS DOUBLE), 2) AS known_spend
FROM loads l JOIN r ON r.client_code = l.client_code AND r.month = l.month AND r.load_date <= l.load_date
GROUP BY ALL
"""


def transaction_checks(txns: DataFrame, cards: DataFrame) -> DataFrame:
    """Every transaction row with the sorted names of the checks it fails."""
    known = cards.select(F.col("id").alias("_known")).distinct()
    ts_ok = F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & F.try_to_timestamp(
        F.col("date"), F.lit("yyyy-MM-dd HH:mm:ss")
    ).isNotNull()
    checked = txns.join(known, F.col("card_id") == F.col("_known"), "left")
    failures = F.array(
        F.when(money_value("amount").isNull(), F.lit("bad_amount")),
        F.when(F.col("_known").isNull(), F.lit("unknown_card")),
        F.when(F.col("client_id").isNull(), F.lit("null_user")),
        F.when(~F.coalesce(ts_ok, F.lit(False)), F.lit("bad_date")),
    )
    return checked.select(*txns.columns, F.array_sort(F.filter(failures, lambda r: r.isNotNull())).alias("reasons"))


QUARANTINE_BAD_TRANSACTIONS_DUCKDB_SQL = f"""
WITH k AS (SELECT DISTINCT id AS kid FROM cards),
r AS (
  SELECT t.id, list_sort(list_filter([
      CASE WHEN {AMOUNT_VALUE_DUCKDB.replace('amount', 't.amount')} IS NULL THEN 'bad_amount' END,
      CASE WHEN k.kid IS NULL THEN 'unknown_card' END,
      CASE WHEN t.client_id IS NULL THEN 'null_user' END,
      CASE WHEN NOT coalesce(regexp_matches(t.date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                AND try_strptime(t.date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_date' END], lambda x: x IS NOT NULL)) AS reasons
  FROM card_txns t LEFT JOIN k ON t.card_id = k.kid
)
SELECT id, reasons FROM r WHERE len(reasons) > 0
"""


def null_profile_by_column(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and distinct non-null values per table column.

    Each table is unpivoted to (column, value text) pairs and aggregated
    twice: per (column, value) - partial aggregation keeps a column with few
    values cheap - and then per column.  One pass per table, no per-column
    count-distinct expansion.
    """
    out = None
    for name, df in tables.items():
        cols = df.columns
        pairs = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])
            ).alias("p")
        ).select("p.column_name", "p.v")
        per_value = pairs.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        prof = per_value.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("v").alias("distinct_values"),
        )
        prof = prof.select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "distinct_values")
        out = prof if out is None else out.unionByName(prof)
    return out


def duplicate_key_guard(users: DataFrame) -> DataFrame:
    """(load_date, id) with more than one distinct user row in that load."""
    return (
        users.filter(F.col("id").isNotNull())
        .distinct()
        .groupBy("load_date", "id")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("distinct_rows") > 1)
    )


DUPLICATE_KEY_GUARD_DUCKDB_SQL = """
SELECT load_date, id, count(*) AS distinct_rows
FROM (SELECT DISTINCT * FROM cardholders WHERE id IS NOT NULL) GROUP BY 1, 2 HAVING count(*) > 1
"""


def keep_latest_per_key(users: DataFrame, key: str = "id", order: str = "load_date") -> DataFrame:
    """The row of each key's latest load; keys whose latest load holds two or
    more distinct rows are left out (the merge could not pick one).

    Three aggregations, each partial per partition: distinct rows, rows per
    (key, load), and the max (load, count, row) struct per key.
    """
    cols = users.columns
    distinct_rows = users.filter(F.col(key).isNotNull()).distinct()
    per_load = distinct_rows.groupBy(key, order).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct(*cols)).alias("row")
    )
    latest = per_load.groupBy(key).agg(F.max(F.struct(order, "n", "row")).alias("l"))
    return latest.filter(F.col("l.n") == 1).select("l.row.*")


KEEP_LATEST_PER_KEY_DUCKDB_SQL = """
WITH d AS (SELECT DISTINCT * FROM cardholders WHERE id IS NOT NULL),
m AS (SELECT id, max(load_date) AS ld FROM d GROUP BY id),
l AS (SELECT d.* FROM d JOIN m ON d.id = m.id AND d.load_date = m.ld)
SELECT * FROM l WHERE id IN (SELECT id FROM l GROUP BY id HAVING count(*) = 1)
"""


def credit_utilization_by_user(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Debt against total card credit limit per user (latest delivery)."""
    latest = keep_latest_per_key(users).select("id", "total_debt")
    limits = credit_limit_by_client(cards).withColumnRenamed("client_id", "id")
    joined = latest.join(limits, "id", "left")
    util = F.when(
        F.col("total_debt").isNotNull() & F.col("total_credit_limit").isNotNull() & (F.col("total_credit_limit") != 0),
        F.col("total_debt") / F.col("total_credit_limit"),
    )
    return joined.select("id", "total_debt", "total_credit_limit", util.alias("utilization"))


def user_card_count_reconciliation(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Users whose declared card count differs from their delivered cards."""
    declared = keep_latest_per_key(users).select("id", F.col("num_credit_cards").alias("declared"))
    actual = (
        cards.filter(F.col("client_id").isNotNull())
        .groupBy(F.col("client_id").alias("id"))
        .agg(F.countDistinct("id").alias("actual"))
    )
    joined = declared.join(actual, "id", "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
    return joined.filter(F.col("declared").isNull() | (F.col("declared") != F.col("actual"))).select(
        "id", "declared", "actual"
    )


def card_type_mismatch_report(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Cards in the card extracts by substring but not in the transaction
    extracts by exact type, with their transaction rows."""
    up = F.upper("card_type")
    odd = (
        cards.filter((up.contains("DEBIT") | up.contains("CREDIT")) & ~F.col("card_type").isin("Debit", "Credit"))
        .select("id", "card_type")
        .distinct()
        .withColumn("card_class", F.when(up.contains("DEBIT"), "debit").otherwise("credit"))
    )
    per_card = txns.groupBy(F.col("card_id").alias("id")).agg(F.count(F.lit(1)).alias("txn_rows"))
    return odd.join(per_card, "id", "left").select(
        "id", "card_type", "card_class", F.coalesce("txn_rows", F.lit(0)).alias("txn_rows")
    )


CARD_TYPE_MISMATCH_REPORT_DUCKDB_SQL = """
WITH o AS (
  SELECT DISTINCT id, card_type FROM cards
  WHERE (upper(card_type) LIKE '%DEBIT%' OR upper(card_type) LIKE '%CREDIT%') AND card_type NOT IN ('Debit', 'Credit')
)
SELECT o.id, o.card_type, CASE WHEN upper(o.card_type) LIKE '%DEBIT%' THEN 'debit' ELSE 'credit' END AS card_class,
       (SELECT count(*) FROM card_txns t WHERE t.card_id = o.id) AS txn_rows
FROM o
"""


CREDIT_UTILIZATION_BY_USER_DUCKDB_SQL = f"""
WITH l AS ({KEEP_LATEST_PER_KEY_DUCKDB_SQL}),
c AS (SELECT client_id, sum(CASE WHEN regexp_matches(replace(credit_limit, '$', ''), '^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                             THEN CAST(replace(credit_limit, '$', '') AS DOUBLE) END) AS total_credit_limit
      FROM cards GROUP BY 1)
SELECT l.id, l.total_debt, c.total_credit_limit,
       CASE WHEN l.total_debt IS NOT NULL AND c.total_credit_limit IS NOT NULL AND c.total_credit_limit <> 0
            THEN l.total_debt / c.total_credit_limit END AS utilization
FROM l LEFT JOIN c ON l.id = c.client_id
"""

USER_CARD_COUNT_RECONCILIATION_DUCKDB_SQL = f"""
WITH l AS ({KEEP_LATEST_PER_KEY_DUCKDB_SQL}),
a AS (SELECT client_id, count(DISTINCT id) AS actual FROM cards WHERE client_id IS NOT NULL GROUP BY 1)
SELECT l.id, l.num_credit_cards AS declared, coalesce(a.actual, 0) AS actual
FROM l LEFT JOIN a ON l.id = a.client_id
WHERE l.num_credit_cards IS NULL OR l.num_credit_cards <> coalesce(a.actual, 0)
"""


def _null_profile_duckdb(tables: dict[str, list[str]]) -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {t}"
        for t, cols in tables.items()
        for c in cols
    ]
    return "\nUNION ALL ".join(parts)


def _delivered_columns() -> dict[str, list[str]]:
    from cardmill.schemas import DATASET_TABLES, DECLARED_COLUMNS

    return {table: [n for n, _ in DECLARED_COLUMNS[ds]] + ["client_code", "load_date"] for ds, table in DATASET_TABLES.items()}


NULL_PROFILE_BY_COLUMN_DUCKDB_SQL = _null_profile_duckdb(_delivered_columns())
