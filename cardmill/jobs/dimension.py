"""Versioned user dimension jobs: merges, fingerprints and dimension reports.

The merge source is the users extract of one delivery (``load_date``) with
the run date ``as_of``; it is made distinct and checkpointed once, so the
duplicate-key check and the merge read the same rows without recomputing
the card aggregation.  A merged dimension is written as a new snapshot
folder and only then published as the current table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.fingerprint import with_fingerprint
from cardmill.jobs.extracts import silver_datasets
from cardmill.operators import dimension as dim
from cardmill.operators import extracts as ex
from cardmill.operators import scd
from cardmill.operators.audit import add_create_columns
from cardmill.plans.late_history import UserHistory
from cardmill.schemas import DIMENSION_COLUMNS, DIMENSION_NAMES, TRACKED_COLUMNS, struct_of
from cardmill.session import work_area
from cardmill.sources.storage import publish_table
from cardmill.sources.tables import read_table

AsOf = dt.date | str | None
DIMENSION_TABLE = "users_dimension"


def users_source(
    spark: SparkSession, base_dir: str, load_date: dt.date | str, as_of: AsOf = None
) -> DataFrame:
    """Users extract rows of one delivery (all cards count toward the limit),
    exact repeats once."""
    v = silver_datasets(spark, base_dir, as_of)
    users = v["users"].filter(F.col("load_date") == F.lit(load_date).cast("date"))
    extract = ex.run_sql_extract(spark, ex.USERS_EXTRACT_SQL, {**v, "users": users}, as_of)
    return scd.distinct_source(extract)


def checked_source(spark: SparkSession, base_dir: str, load_date: dt.date | str, as_of: AsOf = None) -> DataFrame:
    """The merge source, materialised once, after the duplicate-key check."""
    source = users_source(spark, base_dir, load_date, as_of).checkpoint()
    scd.assert_unique_keys(source)
    return source


def empty_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], struct_of(DIMENSION_COLUMNS))


def publish_snapshot(spark: SparkSession, df: DataFrame, root: str, table: str = DIMENSION_TABLE) -> DataFrame:
    """Write a complete new snapshot, then point the table at it."""
    path = f"{root.rstrip('/')}/snapshots/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    publish_table(spark, table, path)
    return spark.read.parquet(path)


def _merge(
    spark: SparkSession,
    base_dir: str,
    load_date: dt.date | str,
    as_of: AsOf,
    spec: scd.ScdSpec,
    out_dir: str | None,
    target: DataFrame | None = None,
) -> DataFrame:
    source = checked_source(spark, base_dir, load_date, as_of)
    if target is None:
        target = read_table(spark, base_dir, "holder_versions")
    merged = scd.apply_scd2(target.select(*DIMENSION_NAMES), source, as_of, spec)
    return publish_snapshot(spark, merged, out_dir or work_area(spark, "users_dimension"))


def scd2_apply(
    spark: SparkSession, base_dir: str, load_date: str = "2024-02-05", as_of: AsOf = None, out_dir: str | None = None
) -> DataFrame:
    """Merge one user delivery into the versioned dimension."""
    return _merge(spark, base_dir, load_date, as_of, scd.DEFAULT_SPEC, out_dir)


def scd2_apply_first_load(
    spark: SparkSession, base_dir: str, load_date: str = "2024-01-05", as_of: AsOf = None, out_dir: str | None = None
) -> DataFrame:
    """Initial load of the dimension from the first user delivery."""
    return _merge(spark, base_dir, load_date, as_of, scd.DEFAULT_SPEC, out_dir, target=empty_dimension(spark))


def scd2_soft_delete(
    spark: SparkSession, base_dir: str, load_date: str = "2024-02-05", as_of: AsOf = None, out_dir: str | None = None
) -> DataFrame:
    """Merge that also closes active versions of users missing from the delivery."""
    return _merge(spark, base_dir, load_date, as_of, scd.ScdSpec(soft_delete=True), out_dir)


def scd2_carry_create_columns(
    spark: SparkSession, base_dir: str, load_date: str = "2024-02-05", as_of: AsOf = None, out_dir: str | None = None
) -> DataFrame:
    """Merge variant tracking 13 attributes; new versions carry create audit."""
    return _merge(spark, base_dir, load_date, as_of, scd.CARRY_SPEC, out_dir)


def scd2_change_classification(
    spark: SparkSession, base_dir: str, load_date: str = "2024-02-05", as_of: AsOf = None
) -> DataFrame:
    """update / insert / unchanged per distinct source user of a delivery."""
    source = checked_source(spark, base_dir, load_date, as_of)
    return scd.classify_changes(read_table(spark, base_dir, "holder_versions"), source)


def set_active_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dimension with every row marked active."""
    return scd.set_active_flag(read_table(spark, base_dir, "holder_versions")).select(*DIMENSION_NAMES)


def _fingerprints(spark: SparkSession, base_dir: str, null_safe: bool) -> DataFrame:
    hv = read_table(spark, base_dir, "holder_versions")
    return with_fingerprint(hv, TRACKED_COLUMNS, null_safe=null_safe).select(
        "UserId", "StartDate", "ActiveStatus", "fingerprint"
    )


def row_fingerprint_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merge's change fingerprint of every dimension version."""
    return _fingerprints(spark, base_dir, null_safe=False)


def null_safe_fingerprint_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collision-free fingerprint of every dimension version."""
    return _fingerprints(spark, base_dir, null_safe=True)


def dimension_active_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one active version of each user."""
    return dim.active_snapshot(read_table(spark, base_dir, "holder_versions"))


def dimension_as_of(spark: SparkSession, base_dir: str, day: str = "2022-06-30") -> DataFrame:
    """Each user's version valid on ``day``."""
    return dim.as_of_view(read_table(spark, base_dir, "holder_versions"), day)


def dimension_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users breaking one-active, no-overlap or date/status rules."""
    return dim.integrity_check(read_table(spark, base_dir, "holder_versions"))


def user_attribute_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracked attributes changed between consecutive versions."""
    return dim.attribute_changes(read_table(spark, base_dir, "holder_versions"))


def transactions_with_user_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions enriched with the user version valid on their day."""
    return dim.transactions_with_version(read_table(spark, base_dir, "card_txns"), read_table(spark, base_dir, "holder_versions"))


def scd_inspect_ids(spark: SparkSession, base_dir: str, chosen: int = 2222) -> DataFrame:
    """Dimension rows of the 22 smallest user ids and of ``chosen``."""
    return dim.inspect_ids(read_table(spark, base_dir, "holder_versions"), 22, chosen)


def scd1_upsert(
    spark: SparkSession, base_dir: str, load_date: str = "2024-02-05", as_of: AsOf = None
) -> DataFrame:
    """Upsert a later user delivery into the first delivery's silver rows."""
    users = read_table(spark, base_dir, "cardholders")
    first = F.lit("2024-01-05").cast("date")
    target = (
        users.filter(F.col("load_date") == first)
        .transform(add_create_columns("2024-01-05"))
        .withColumns({"update_date": F.lit(None).cast("date"), "update_user": F.lit(None).cast("string")})
    )
    source = users.filter(F.col("load_date") == F.lit(load_date).cast("date")).distinct().checkpoint()
    scd.assert_unique_keys(source, key="id")
    return scd.scd1_upsert(target, source, as_of)


def scd_trial_change_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial change set: 11 smallest users changed, 9 unchanged, one re-keyed.

    Only the 21 smallest ids are taken (a fixed-size pick, so the ranking
    runs on at most 21 rows); the re-key target is one above the largest id.
    """
    users = read_table(spark, base_dir, "cardholders")
    first = users.filter(F.col("load_date") == F.lit("2024-01-05").cast("date")).distinct()
    ids = first.select("id").filter(F.col("id").isNotNull()).distinct().orderBy("id").limit(21)
    taken = first.join(F.broadcast(ids), "id", "left_semi").checkpoint()
    scd.assert_unique_keys(taken, key="id")
    max_id = users.agg(F.max("id")).first()[0]
    ranked = taken.withColumn("_r", F.row_number().over(Window.orderBy("id")))
    changed = F.col("_r") <= 11
    return ranked.withColumns(
        {
            "yearly_income": F.when(changed, F.lit(100000.0)).otherwise(F.col("yearly_income")),
            "total_debt": F.when(changed, F.lit(100000.0)).otherwise(F.col("total_debt")),
            "id": F.when(F.col("_r") == 21, F.lit(max_id + 1).cast("bigint")).otherwise(F.col("id")),
        }
    ).drop("_r")


def user_dimension_history_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions per user and the days between them."""
    return dim.history_depth(read_table(spark, base_dir, "holder_versions"))


def user_history_late_loads(
    spark: SparkSession, base_dir: str, loads: list[dt.date] | None = None, out_dir: str | None = None
) -> DataFrame:
    """User versions over all loads, merged one at a time in the order ``loads`` (default:
    the latest first).  A run on an earlier ``out_dir`` goes on from its history."""
    users = read_table(spark, base_dir, "cardholders")
    if loads is None:
        loads = sorted((day for (day,) in users.select("load_date").distinct().collect()), reverse=True)
    history = UserHistory(spark, out_dir or work_area(spark, "user_history"))
    for day in loads:
        history.merge(day, users.where(F.col("load_date") == F.lit(day)))
    return history.versions()
