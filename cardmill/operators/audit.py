"""Silver audit columns and other per-dataset silver transforms.

Transforms are factories returning a DataFrame -> DataFrame function, so a
list of them per dataset can be applied in order with ``DataFrame.transform``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.schemas import AUDIT_USER

Transform = Callable[[DataFrame], DataFrame]


def as_of_column(as_of: dt.date | str | None) -> Column:
    """The run date as a date literal; today's date when not given."""
    if as_of is None:
        as_of = dt.date.today()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return dt.date.today()
    return dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of


def batch_id(dataset: str) -> str:
    """Batch id of a dataset's rows: the dataset name and '_data'."""
    return f"{dataset}_data"


def add_audit_columns(batch: str, as_of: dt.date | str | None = None) -> Transform:
    """Silver audit: batch id, create/update date (the run date) and users."""
    day = as_of_column(as_of)

    def apply(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "batch_id": F.lit(batch),
                "create_date": day,
                "create_user": F.lit(AUDIT_USER),
                "update_date": day,
                "update_user": F.lit(None).cast("string"),
            }
        )

    return apply


def add_create_columns(as_of: dt.date | str | None = None) -> Transform:
    """Legacy silver audit: only create_date and create_user."""
    day = as_of_column(as_of)

    def apply(df: DataFrame) -> DataFrame:
        return df.withColumns({"create_date": day, "create_user": F.lit(AUDIT_USER)})

    return apply


def standardize_user_columns() -> Transform:
    """Silver cleanup of user deliveries: trimmed single-spaced text,
    capitalised names, gender in one spelling.  Values stay otherwise as
    delivered (accented letters are kept)."""

    def squeeze(c: str) -> Column:
        return F.regexp_replace(F.trim(F.col(c)), r"\s+", " ")

    def apply(df: DataFrame) -> DataFrame:
        gender = F.lower(F.trim("gender"))
        return df.withColumns(
            {
                "name": F.initcap(squeeze("name")),
                "address": squeeze("address"),
                "gender": F.when(gender == "female", "Female").when(gender == "male", "Male").otherwise(F.col("gender")),
            }
        )

    return apply


def apply_transforms(df: DataFrame, transforms: Iterable[Transform]) -> DataFrame:
    """Apply silver transforms in order."""
    return reduce(lambda acc, t: acc.transform(t), transforms, df)


def silver_form(df: DataFrame, dataset: str, as_of: dt.date | str | None = None) -> DataFrame:
    """A delivered dataset with its silver audit columns."""
    return df.transform(add_audit_columns(batch_id(dataset), as_of))


# DuckDB statements of the audit transforms for a run dated today.
AUDIT_COLUMNS_DUCKDB_SQL = """
SELECT *, 'cards_data' AS batch_id, current_date AS create_date, 'cpprod' AS create_user,
       current_date AS update_date, CAST(NULL AS VARCHAR) AS update_user
FROM cards
"""
AUDIT_COLUMNS_LEGACY_DUCKDB_SQL = "SELECT *, current_date AS create_date, 'cpprod' AS create_user FROM cardholders"
