"""Slowly changing dimensions without a MERGE-capable table format.

Type 2 (versioning) merge plan
------------------------------
The merge reads the target once and the source once and shuffles once.
Active target rows with a key and source rows with a key are tagged with
their side, unioned, and grouped by key with window aggregates (a co-group):

* ``src_fp``  - the source row's fingerprint for the key (source keys are
  unique, checked beforehand),
* ``n_target`` - active target rows of the key,
* ``n_diff``  - active target rows whose fingerprint differs from the source.

Then each row maps to at most one output row in a single projection: a
target row is kept or closed, a source row becomes a first version
(``n_target == 0``), a new version (``n_diff > 0``) or is dropped
(unchanged).  Closed history, rows with a null key and null-key source rows
bypass the shuffle entirely.  A key with several active rows closes each one
that differs and still gets exactly one new version.

Type 1 (upsert) is a full outer join on the key, projected once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmill.functions.fingerprint import row_fingerprint
from cardmill.operators.audit import as_of_column
from cardmill.schemas import (
    ACTIVE,
    AUDIT_USER,
    CARRY_TRACKED_COLUMNS,
    DIMENSION_KEY,
    DIMENSION_NAMES,
    INACTIVE,
    TRACKED_COLUMNS,
)


class DuplicateKeyError(ValueError):
    """The merge source holds two different rows for one key."""

    def __init__(self, keys: list):
        self.keys = keys
        super().__init__(f"merge source has several distinct rows for keys: {', '.join(map(str, keys))}")


#: In a specification, the day of the merge.
MERGE_DAY = object()

_VERSION = {"StartDate": MERGE_DAY, "EndDate": None, "ActiveStatus": ACTIVE}
_CREATED = {"CreateDate": MERGE_DAY, "CreateUser": AUDIT_USER, "CreateProcess": None}
_NOT_CREATED = dict.fromkeys(_CREATED)
_UPDATED = {"UpdateDate": MERGE_DAY, "UpdateUser": AUDIT_USER, "UpdateProcess": None}
_NOT_UPDATED = dict.fromkeys(_UPDATED)


@dataclass(frozen=True)
class ScdSpec:
    """How a Type 2 merge matches, compares and writes the rows of a table.

    ``first``, ``changed`` and ``closed`` give the columns that the merge sets in a
    key's first version, in the new version of a changed key and in a version that it
    closes; all others keep their value.  ``MERGE_DAY`` stands for the merge's day.
    """

    keys: tuple[str, ...] = (DIMENSION_KEY,)
    tracked: tuple[str, ...] = tuple(TRACKED_COLUMNS)
    first: Mapping[str, object] = field(default_factory=lambda: {**_VERSION, **_CREATED, **_NOT_UPDATED})
    changed: Mapping[str, object] = field(default_factory=lambda: {**_VERSION, **_NOT_CREATED, **_UPDATED})
    closed: Mapping[str, object] = field(default_factory=lambda: {"ActiveStatus": INACTIVE, "EndDate": MERGE_DAY})
    status: str = "ActiveStatus"
    active: str = ACTIVE
    #: Whether active versions without a source row close.
    soft_delete: bool = False

    def is_active(self) -> Column:
        return F.coalesce(F.col(self.status) == self.active, F.lit(False))

    def has_key(self) -> Column:
        return reduce(Column.__and__, (F.col(k).isNotNull() for k in self.keys))


DEFAULT_SPEC = ScdSpec()
#: New versions take CreateDate and CreateUser from the source and lose three columns.
CARRY_SPEC = ScdSpec(
    tracked=tuple(CARRY_TRACKED_COLUMNS),
    changed={
        **_VERSION,
        "CreateProcess": None,
        **_UPDATED,
        **dict.fromkeys(("UserName", "TotalCreditLimit", "BatchId")),
    },
)


def distinct_source(source: DataFrame) -> DataFrame:
    """The source in dimension layout with exact repeated rows once."""
    return source.select(*DIMENSION_NAMES).distinct()


def duplicate_keys(source: DataFrame, keys: Sequence[str] = (DIMENSION_KEY,)) -> DataFrame:
    """Keys with more than one distinct row in ``source`` (already distinct)."""
    return (
        source.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def assert_unique_keys(source: DataFrame, key: str = DIMENSION_KEY) -> None:
    """Stop with an error naming every key that has several distinct rows."""
    found = sorted(r[key] for r in duplicate_keys(source, [key]).select(key).collect())
    if found:
        raise DuplicateKeyError(found)


def drop_duplicate_keys(source: DataFrame, keys: Sequence[str] = (DIMENSION_KEY,)) -> tuple[DataFrame, DataFrame]:
    """(source without the ambiguous keys, the ambiguous keys)."""
    dups = duplicate_keys(source, keys)
    return source.join(dups.select(*keys), list(keys), "left_anti").select(*source.columns), dups


def in_layout(source: DataFrame, layout: T.StructType) -> DataFrame:
    """The columns of ``layout``; those that the source lacks are null."""
    have = set(source.columns)
    return source.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in layout])


def _cogroup(target: DataFrame, source: DataFrame, spec: ScdSpec) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(co-grouped keyed rows, other target rows, null-key source rows)."""
    matchable = spec.is_active() & spec.has_key()
    src = in_layout(source, target.schema)
    t_match, t_other = target.filter(matchable), target.filter(~matchable)
    s_keyed, s_null = src.filter(spec.has_key()), src.filter(~spec.has_key())

    tracked = list(spec.tracked)
    both = t_match.withColumns({"_side": F.lit("T"), "_fp": row_fingerprint(t_match, tracked)}).unionByName(
        s_keyed.withColumns({"_side": F.lit("S"), "_fp": row_fingerprint(s_keyed, tracked)})
    )
    per_key = Window.partitionBy(*spec.keys)
    is_t = F.col("_side") == "T"
    grouped = both.withColumns(
        {
            "_src_fp": F.max(F.when(~is_t, F.col("_fp"))).over(per_key),
            "_n_target": F.count(F.when(is_t, 1)).over(per_key),
        }
    ).withColumn("_n_diff", F.count(F.when(is_t & (F.col("_fp") != F.col("_src_fp")), 1)).over(per_key))
    return grouped, t_other, s_null


def set_columns(row: DataFrame, values: Mapping[str, object], day: Column) -> dict[str, Column]:
    """The columns a specification sets, in the types of ``row``."""
    return {n: (day if v is MERGE_DAY else F.lit(v)).cast(row.schema[n].dataType) for n, v in values.items()}


def apply_scd2(
    target: DataFrame,
    source: DataFrame,
    as_of: dt.date | str | None = None,
    spec: ScdSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The whole table after merging ``source`` (distinct, unique keys).

    Changed active versions close; each changed key gets one new version, each
    unmatched source row a first version; unchanged and target-only keys stay.
    With ``spec.soft_delete`` active versions whose key is null or absent from the
    source close too.  Applying the same source again changes nothing.  Given the
    active versions alone, the result is these and the versions that close now.
    """
    day, columns = as_of_column(as_of), target.columns
    grouped, t_other, s_null = _cogroup(target, source, spec)
    is_t = F.col("_side") == "T"
    closes = is_t & F.col("_src_fp").isNotNull() & (F.col("_fp") != F.col("_src_fp"))
    if spec.soft_delete:
        closes = closes | (is_t & F.col("_src_fp").isNull())
    first = ~is_t & (F.col("_n_target") == 0)
    new = ~is_t & (F.col("_n_target") > 0) & (F.col("_n_diff") > 0)
    firsts, changes, closed = (set_columns(target, values, day) for values in (spec.first, spec.changed, spec.closed))

    def pick(name: str) -> Column:
        value = F.col(name)
        for applies, values in ((closes, closed), (first, firsts), (new, changes)):
            if name in values:
                value = F.when(applies, values[name]).otherwise(value)
        return value.alias(name)

    merged = grouped.filter(is_t | first | new).select(*[pick(n) for n in columns])
    if spec.soft_delete:
        closing = spec.is_active() & ~spec.has_key()
        t_other = t_other.withColumns({n: F.when(closing, v).otherwise(F.col(n)) for n, v in closed.items()})
    return merged.unionByName(t_other).unionByName(s_null.withColumns(firsts))


def split_ambiguous(rows: DataFrame, load: str, spec: ScdSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """(distinct rows of keys that have one in their load, the other keys per load)."""
    per_load = Window.partitionBy(load, *spec.keys)
    counted = rows.distinct().withColumn("_rows", F.count("*").over(per_load))
    ambiguous = spec.has_key() & (F.col("_rows") > 1)
    left_out = counted.filter(ambiguous).groupBy(load, *spec.keys).agg(F.first("_rows").alias("rows"))
    return counted.filter(~ambiguous).drop("_rows"), left_out


def build_versions(rows: DataFrame, load: str, layout: T.StructType, spec: ScdSpec = DEFAULT_SPEC) -> DataFrame:
    """The table that merging every load of ``rows`` in order would give, from nothing.

    Each load (a date in column ``load``) holds distinct rows with unique keys.  Since
    only rows that differ from the key's last one start a version, one pass over the
    keys finds all of them, where a merge per load would shuffle the table each time.
    ``spec.soft_delete`` is not covered.
    """
    plain = in_layout(rows, layout).columns
    source = rows.select(*[c for c in plain if c in rows.columns], F.col(load).alias("_load"))
    in_order = Window.partitionBy(*spec.keys).orderBy("_load")
    keyed = source.filter(spec.has_key()).withColumn("_fp", row_fingerprint(source, list(spec.tracked)))
    keyed = keyed.withColumn("_before", F.lag("_fp").over(in_order)).filter("_before is null or _fp != _before")
    found = keyed.withColumn("_closes", F.lead("_load").over(in_order)).drop("_fp")
    lone = source.filter(~spec.has_key()).withColumns({"_before": F.lit(None).cast("string"), "_closes": F.lit(None).cast("date")})
    found = found.unionByName(lone)
    typed = in_layout(found, T.StructType([*layout, *(found.schema[c] for c in ("_load", "_before", "_closes"))]))
    is_first, closes = F.col("_before").isNull(), F.col("_closes").isNotNull()
    firsts, changes = (set_columns(typed, values, F.col("_load")) for values in (spec.first, spec.changed))
    closed = set_columns(typed, spec.closed, F.col("_closes"))

    def pick(name: str) -> Column:
        value = F.col(name)
        for applies, values in ((is_first, firsts), (~is_first, changes), (closes, closed)):
            if name in values:
                value = F.when(applies, values[name]).otherwise(value)
        return value.alias(name)

    return typed.select(*[pick(f.name) for f in layout])


def classify_changes(target: DataFrame, source: DataFrame, spec: ScdSpec = DEFAULT_SPEC) -> DataFrame:
    """Per distinct source row: 'update' (changed), 'insert' (no active
    version) or 'unchanged'."""
    grouped, _, s_null = _cogroup(target, source, spec)
    action = (
        F.when(F.col("_n_target") == 0, F.lit("insert"))
        .when(F.col("_n_diff") > 0, F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    keyed = grouped.filter(F.col("_side") == "S").select(*spec.keys, action.alias("action"))
    return keyed.unionByName(s_null.select(*spec.keys, F.lit("insert").alias("action")))


def set_active_flag(dimension: DataFrame) -> DataFrame:
    """Every row marked active (initialising a dimension before its first merge)."""
    return dimension.withColumn("ActiveStatus", F.lit(ACTIVE)).select(*dimension.columns)


def scd1_upsert(
    target: DataFrame,
    source: DataFrame,
    as_of: dt.date | str | None = None,
    key: str = "id",
    updated: tuple[str, ...] = ("yearly_income", "total_debt"),
    not_inserted: tuple[str, ...] = ("name",),
) -> DataFrame:
    """Type 1 upsert: matched target rows take ``updated`` columns and update
    audit; unmatched source rows (null keys included) are inserted with
    ``not_inserted`` columns null and create and update audit set."""
    day = as_of_column(as_of)
    src = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns]).withColumn("_s", F.lit(True))
    tgt = target.withColumn("_t", F.lit(True))
    joined = tgt.join(src, F.col(key) == F.col(f"_s_{key}"), "full_outer")
    matched = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    inserted = F.col("_t").isNull()
    cols = []
    for c in target.columns:
        if c in ("create_date", "create_user", "update_date", "update_user"):
            continue
        src_value = _null_like(target, c) if c in not_inserted else F.col(f"_s_{c}")
        value = F.when(inserted, src_value)
        if c in updated:
            value = value.when(matched, F.col(f"_s_{c}"))
        cols.append(value.otherwise(F.col(c)).alias(c))
    cols += [
        F.when(inserted, day).otherwise(F.col("create_date")).alias("create_date"),
        F.when(inserted, F.lit(AUDIT_USER)).otherwise(F.col("create_user")).alias("create_user"),
        F.when(inserted | matched, day).otherwise(F.col("update_date")).alias("update_date"),
        F.when(inserted | matched, F.lit(AUDIT_USER)).otherwise(F.col("update_user")).alias("update_user"),
    ]
    return joined.select(*cols)


def _null_like(df: DataFrame, name: str) -> Column:
    return F.lit(None).cast(df.schema[name].dataType)


# DuckDB statements of the merges, written the direct way (correlated EXISTS
# per row) as an independent check of the co-group plan above.  The source
# is the users extract of cardholders delivered on ``load_date`` dated today.
def _fp_duckdb(alias: str, tracked) -> str:
    return "md5(concat_ws('||', " + ", ".join(f"CAST({alias}.{c} AS VARCHAR)" for c in tracked) + "))"


def scd2_duckdb_sql(
    load_date: str = "2024-02-05",
    spec: ScdSpec = DEFAULT_SPEC,
    empty_target: bool = False,
    classify: bool = False,
) -> str:
    from cardmill.operators.extracts import users_extract_duckdb_sql

    source = users_extract_duckdb_sql(f"u.load_date = DATE '{load_date}'")
    target = "SELECT * FROM holder_versions" + (" WHERE FALSE" if empty_target else "")
    ctes = f"""
WITH s AS (SELECT *, {_fp_duckdb('z', spec.tracked)} AS h FROM (SELECT DISTINCT * FROM ({source})) z),
t AS (SELECT *, {_fp_duckdb('y', spec.tracked)} AS h FROM ({target}) y)"""
    matched = "EXISTS (SELECT 1 FROM t WHERE t.UserId = s.UserId AND t.ActiveStatus = 'A')"
    changed = "EXISTS (SELECT 1 FROM t WHERE t.UserId = s.UserId AND t.ActiveStatus = 'A' AND t.h <> s.h)"
    if classify:
        return ctes + f"""
SELECT UserId, CASE WHEN NOT {matched} THEN 'insert' WHEN {changed} THEN 'update' ELSE 'unchanged' END AS action FROM s"""
    closes = "(t.ActiveStatus = 'A' AND EXISTS (SELECT 1 FROM s WHERE s.UserId = t.UserId AND s.h <> t.h))"
    if spec.soft_delete:
        closes = f"({closes} OR (t.ActiveStatus = 'A' AND NOT EXISTS (SELECT 1 FROM s WHERE s.UserId = t.UserId)))"

    def cols(values: dict[str, str], alias: str) -> str:
        return ", ".join(f"{values.get(n, f'{alias}.{n}')} AS {n}" for n in DIMENSION_NAMES)

    kept = cols(
        {
            "ActiveStatus": f"CASE WHEN {closes} THEN 'D' ELSE t.ActiveStatus END",
            "EndDate": f"CASE WHEN {closes} THEN current_date ELSE t.EndDate END",
        },
        "t",
    )
    new_values = {
        "StartDate": "current_date",
        "EndDate": "CAST(NULL AS DATE)",
        "ActiveStatus": "'A'",
        "CreateDate": "s.CreateDate" if "CreateDate" not in spec.changed else "CAST(NULL AS DATE)",
        "CreateUser": "s.CreateUser" if "CreateUser" not in spec.changed else "CAST(NULL AS VARCHAR)",
        "CreateProcess": "CAST(NULL AS VARCHAR)",
        "UpdateDate": "current_date",
        "UpdateUser": "'cpprod'",
        "UpdateProcess": "CAST(NULL AS VARCHAR)",
    }
    for n in set(spec.changed) - set(new_values):
        new_values[n] = f"CAST(NULL AS {'DOUBLE' if n == 'TotalCreditLimit' else 'VARCHAR'})"
    first_values = {
        "StartDate": "current_date",
        "EndDate": "CAST(NULL AS DATE)",
        "ActiveStatus": "'A'",
        "CreateDate": "current_date",
        "CreateUser": "'cpprod'",
        "CreateProcess": "CAST(NULL AS VARCHAR)",
        "UpdateDate": "CAST(NULL AS DATE)",
        "UpdateUser": "CAST(NULL AS VARCHAR)",
        "UpdateProcess": "CAST(NULL AS VARCHAR)",
    }
    return ctes + f"""
SELECT {kept} FROM t
UNION ALL SELECT {cols(new_values, 's')} FROM s WHERE {changed}
UNION ALL SELECT {cols(first_values, 's')} FROM s WHERE NOT {matched}"""


SCD2_APPLY_DUCKDB_SQL = scd2_duckdb_sql()
SCD2_APPLY_FIRST_LOAD_DUCKDB_SQL = scd2_duckdb_sql("2024-01-05", empty_target=True)
SCD2_SOFT_DELETE_DUCKDB_SQL = scd2_duckdb_sql(spec=ScdSpec(soft_delete=True))
SCD2_CARRY_CREATE_COLUMNS_DUCKDB_SQL = scd2_duckdb_sql(spec=CARRY_SPEC)
SCD2_CHANGE_CLASSIFICATION_DUCKDB_SQL = scd2_duckdb_sql(classify=True)

_USER_COLUMNS = [
    "id", "name", "current_age", "retirement_age", "birth_year", "birth_month", "gender", "address", "latitude",
    "longitude", "per_capita_income", "yearly_income", "total_debt", "credit_score", "num_credit_cards",
    "client_code", "load_date",
]


def scd1_upsert_duckdb_sql(load_date: str = "2024-02-05") -> str:
    updated = ("yearly_income", "total_debt")
    kept = ", ".join(
        f"CASE WHEN s.id IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" if c in updated else f"t.{c}" for c in _USER_COLUMNS
    )
    inserted = ", ".join("CAST(NULL AS VARCHAR) AS name" if c == "name" else f"s.{c}" for c in _USER_COLUMNS)
    return f"""
WITH t AS (SELECT * FROM cardholders WHERE load_date = DATE '2024-01-05'),
s AS (SELECT DISTINCT * FROM cardholders WHERE load_date = DATE '{load_date}')
SELECT {kept}, DATE '2024-01-05' AS create_date, 'cpprod' AS create_user,
       CASE WHEN s.id IS NOT NULL THEN current_date END AS update_date,
       CASE WHEN s.id IS NOT NULL THEN 'cpprod' END AS update_user
FROM t LEFT JOIN s ON t.id = s.id
UNION ALL
SELECT {inserted}, current_date, 'cpprod', current_date, 'cpprod'
FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.id = s.id)
"""


SCD1_UPSERT_DUCKDB_SQL = scd1_upsert_duckdb_sql()

SCD_TRIAL_CHANGE_SET_DUCKDB_SQL = """
WITH f AS (SELECT DISTINCT * FROM cardholders WHERE load_date = DATE '2024-01-05'),
ids AS (SELECT id, row_number() OVER (ORDER BY id) AS r FROM (SELECT DISTINCT id FROM f WHERE id IS NOT NULL ORDER BY id LIMIT 21)),
mx AS (SELECT max(id) AS m FROM cardholders)
SELECT CASE WHEN ids.r = 21 THEN mx.m + 1 ELSE f.id END AS id, f.name, f.current_age, f.retirement_age, f.birth_year,
       f.birth_month, f.gender, f.address, f.latitude, f.longitude, f.per_capita_income,
       CASE WHEN ids.r <= 11 THEN 100000.0 ELSE f.yearly_income END AS yearly_income,
       CASE WHEN ids.r <= 11 THEN 100000.0 ELSE f.total_debt END AS total_debt,
       f.credit_score, f.num_credit_cards, f.client_code, f.load_date
FROM f JOIN ids ON f.id = ids.id, mx
"""
