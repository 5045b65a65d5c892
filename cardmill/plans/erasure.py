"""Erasing users from every table and raw file, with a receipt of what was removed.

The ids are written first, then each table without their rows.  A table whose write was
completed isn't written again, so a stopped run is finished by running it once more.  The
given tables aren't touched; whoever runs the job puts the new ones in their place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.schemas import ACTIVE
from cardmill.sources.landing import with_user
from cardmill.sources.storage import path_exists, read_text, write_text

#: Per table, the column that holds the user (raw lines: found in their cells) and the
#: receipt's column.
USER_COLUMNS = {
    "holder_versions": ("UserId", "versions"),
    "cardholders": ("id", "user_rows"),
    "cards": ("client_id", "card_rows"),
    "card_txns": ("client_id", "txn_rows"),
    "landing_lines": (None, "file_lines"),
}


class NotErasedError(RuntimeError):
    """A written table still holds a user that should be gone."""


def departed_users(dimension: DataFrame) -> DataFrame:
    """UserId of users without an active version."""
    active = F.max(F.coalesce(F.col("ActiveStatus") == ACTIVE, F.lit(False)))
    return dimension.where("UserId is not null").groupBy("UserId").agg(active.alias("active")).where("not active").select("UserId")


def _with_user(table: str, rows: DataFrame) -> DataFrame:
    column, _ = USER_COLUMNS[table]
    return with_user(rows, "_user") if column is None else rows.withColumn("_user", F.col(column))


def written_table(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """A table of the erasure in ``out`` (``users``: the erased ids), once it is complete."""
    note = f"{out.rstrip('/')}/{name}.location"
    return spark.read.parquet(read_text(spark, note)) if path_exists(spark, note) else None


def _write_once(rows: DataFrame, out: str, name: str) -> DataFrame:
    spark, root = rows.sparkSession, out.rstrip("/")
    if (known := written_table(spark, out, name)) is not None:
        return known
    folder = f"{root}/{name}/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    write_text(spark, f"{root}/{name}.location", folder)
    return spark.read.parquet(folder)


def erase_users(tables: dict[str, DataFrame], users: DataFrame, out: str) -> DataFrame:
    """Writes each table without the rows of ``users`` (column UserId) below ``out`` and
    returns the number of rows removed per user and table.  Rows without a user stay.
    ``out`` belongs to one erasure: other users than those it began with are refused."""
    users = users.select("UserId").distinct()
    gone = _write_once(users, out, "users")
    if not (users.exceptAll(gone).isEmpty() and gone.exceptAll(users).isEmpty()):
        raise ValueError(f"{out} holds the erasure of other users")
    ids, receipt = gone.withColumnRenamed("UserId", "_user"), gone
    for table, rows in tables.items():
        found = _with_user(table, rows)
        left = _write_once(found.join(ids, "_user", "left_anti").select(*rows.columns), out, table)
        if not _with_user(table, left).join(ids, "_user", "left_semi").isEmpty():
            raise NotErasedError(f"{table} below {out} still holds erased users")
        removed = found.join(ids, "_user", "left_semi").groupBy(F.col("_user").alias("UserId")).agg(F.count("*").alias(USER_COLUMNS[table][1]))
        receipt = receipt.join(removed, "UserId", "left")
    return receipt.fillna(0, [USER_COLUMNS[table][1] for table in tables])
