"""Report jobs over the delivered tables of a data folder."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.jobs.extracts import silver_datasets
from cardmill.operators import analytics as an
from cardmill.operators import drift, fraud, merchants, reconciliation, segments
from cardmill.operators import quality as q
from cardmill.operators.sharing import masked_transactions
from cardmill.plans import erasure
from cardmill.schemas import DATASET_TABLES
from cardmill.session import work_area
from cardmill.sources.storage import path_exists, replace_all
from cardmill.sources.tables import read_table

#: Session setting that holds the secret of shared tokens.
SHARE_SECRET = "spark.cardmill.share.secret"

def _txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_txns")


def monthly_spend_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly spend, rows and refunds per user."""
    return an.monthly_spend_by_user(_txns(spark, base_dir))


def spend_by_merchant_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and spend per merchant state and transaction type."""
    return an.spend_by_merchant_state(_txns(spark, base_dir))


def transaction_errors_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct cards per reported error reason."""
    return an.transaction_errors_breakdown(_txns(spark, base_dir))


def chip_usage_mix_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of chip, swipe and online transactions per card brand."""
    return an.chip_usage_mix_by_brand(_txns(spark, base_dir), read_table(spark, base_dir, "cards"))


def dark_web_card_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity on cards flagged as seen on the dark web."""
    return an.dark_web_card_exposure(_txns(spark, base_dir), read_table(spark, base_dir, "cards"))


def refunds_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refund volume per tenant and month."""
    return an.refunds_by_client(_txns(spark, base_dir))


def top_merchants_by_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten merchants by spend per tenant."""
    return an.top_merchants_by_spend(_txns(spark, base_dir))


def approx_distinct_merchants_per_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct merchants per user."""
    return an.approx_distinct_merchants_per_client(_txns(spark, base_dir))


def approx_amount_quantiles_by_mcc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate amount percentiles per merchant category."""
    return an.approx_amount_quantiles_by_mcc(_txns(spark, base_dir))


def money_text_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed money text of every transaction row."""
    return an.money_text_parse(_txns(spark, base_dir))


def credit_utilization_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Debt against total card credit limit per user."""
    return q.credit_utilization_by_user(read_table(spark, base_dir, "cardholders"), read_table(spark, base_dir, "cards"))


def _delivered(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in ("cardholders", "cards", "card_txns")}


def dataset_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per dataset, client and load date."""
    return q.dataset_row_counts(_delivered(spark, base_dir))


def null_profile_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, nulls and distinct values per table column."""
    return q.null_profile_by_column(_delivered(spark, base_dir))


def orphan_cards_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards whose owner is null or unknown."""
    return q.orphan_cards_report(read_table(spark, base_dir, "cards"), read_table(spark, base_dir, "cardholders"))


def orphan_transactions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions whose card or user is unknown."""
    return q.orphan_transactions_report(
        _txns(spark, base_dir), read_table(spark, base_dir, "cards"), read_table(spark, base_dir, "cardholders")
    )


def late_transactions_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions delivered after the first load following their day."""
    txns = _txns(spark, base_dir)
    loads = [r[0] for r in txns.select("load_date").distinct().orderBy("load_date").collect()]
    return q.late_transactions_report(txns, loads)


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids delivered more than once."""
    return q.duplicate_delivery_report(_txns(spark, base_dir))


def dedupe_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction deliveries without repeats and later re-deliveries."""
    return q.dedupe_transactions(_txns(spark, base_dir))


def quarantine_bad_transactions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split transactions into a clean table and a quarantine with reasons.

    One pass writes both: the checked rows are partitioned by ``status``
    (``clean`` / ``quarantine``), so ``<out>/status=clean`` is the clean
    table and ``<out>/status=quarantine`` the quarantine.  Returns the
    quarantined ids with their reasons, read back from the written table.
    """
    out = out_dir or work_area(spark, "transactions_checked")
    checked = q.transaction_checks(_txns(spark, base_dir), read_table(spark, base_dir, "cards"))
    status = F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    replace_all(checked.withColumn("status", status), out, ["status"])
    quarantine = spark.read.parquet(out).filter(F.col("status") == "quarantine")
    return quarantine.select("id", "reasons")


def user_card_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose declared card count differs from their delivered cards."""
    return q.user_card_count_reconciliation(read_table(spark, base_dir, "cardholders"), read_table(spark, base_dir, "cards"))


def card_type_mismatch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards that pass the card extracts but miss the transaction extracts."""
    return q.card_type_mismatch_report(read_table(spark, base_dir, "cards"), _txns(spark, base_dir))


def keep_latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest delivered row per user."""
    return q.keep_latest_per_key(read_table(spark, base_dir, "cardholders"))


def duplicate_key_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users delivered twice with different values in one load."""
    return q.duplicate_key_guard(read_table(spark, base_dir, "cardholders"))


def spend_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly spend per tenant as known after each load."""
    return q.spend_restatements(_txns(spark, base_dir))


def card_velocity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uses and spend of each transaction's card in the hour and the day before."""
    return fraud.card_velocity_features(_txns(spark, base_dir))


def linked_user_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of users who hold or use the same cards."""
    return fraud.linked_user_groups(_txns(spark, base_dir), read_table(spark, base_dir, "cards"))


def card_expiry_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions on cards past their expiry month, per tenant and brand."""
    return fraud.card_expiry_exposure(_txns(spark, base_dir), read_table(spark, base_dir, "cards"))


def merchant_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each merchant's first transaction day and tenant."""
    return merchants.merchant_first_seen(_txns(spark, base_dir))


def merchant_theft_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants used by more stolen cards than chance explains."""
    return merchants.merchant_theft_points(_txns(spark, base_dir), read_table(spark, base_dir, "cards"))


def delivery_drift_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery, column by column, against the client's earlier ones."""
    return drift.delivery_drift({dataset: read_table(spark, base_dir, table) for dataset, table in DATASET_TABLES.items()})


def gold_transaction_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every delivered transaction in the gold extracts."""
    return reconciliation.gold_transaction_reconciliation(
        _txns(spark, base_dir), read_table(spark, base_dir, "cards"), read_table(spark, base_dir, "cardholders")
    )


def user_payment_segments(spark: SparkSession, base_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Users in ``k`` groups by how they pay.  The segments are saved as
    ``<out>/segments.json``; a run that finds them there places its users by them."""
    out = out_dir or work_area(spark, "payment_segments")
    path, habits = f"{out}/segments.json", segments.payment_habits(_txns(spark, base_dir))
    if not path_exists(spark, path):
        segments.find_segments(habits, k).save(spark, path)
    return segments.Segments.load(spark, path).place(habits)


def masked_transactions_share(spark: SparkSession, base_dir: str, secret: bytes | None = None) -> DataFrame:
    """Debit and credit transactions with tokens for cards and users.  Without
    ``secret``, the session makes one up and keeps it, so its tokens agree."""
    if secret is None:
        kept = spark.conf.get(SHARE_SECRET, None) or secrets.token_hex(32)
        spark.conf.set(SHARE_SECRET, kept)
        secret = kept.encode()
    datasets = silver_datasets(spark, base_dir)
    return masked_transactions(datasets["transactions"], datasets["cards"], datasets["users"], secret)


def erase_departed_users(
    spark: SparkSession, base_dir: str, users: list[int] | None = None, out_dir: str | None = None
) -> DataFrame:
    """All tables written anew without ``users`` (default: those without an active
    version); what was removed for each.  A run on the same ``out_dir`` completes a stopped one."""
    tables = {name: read_table(spark, base_dir, name) for name in erasure.USER_COLUMNS}
    gone = erasure.departed_users(tables["holder_versions"])
    if users is not None:
        gone = spark.createDataFrame([(user,) for user in set(users)], "UserId long")
    return erasure.erase_users(tables, gone, out_dir or work_area(spark, "erased_users"))
