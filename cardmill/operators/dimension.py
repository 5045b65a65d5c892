"""Reports over the versioned user dimension.

A version is valid on day D when StartDate <= D and (EndDate is null or
D < EndDate): validity intervals are half-open, [StartDate, EndDate).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.functions.text import day_of
from cardmill.schemas import ACTIVE, DIMENSION_KEY, DIMENSION_NAMES, INACTIVE, TRACKED_COLUMNS


def valid_on(day: Column) -> Column:
    return (F.col("StartDate") <= day) & (F.col("EndDate").isNull() | (day < F.col("EndDate")))


def _single_per_key(rows: DataFrame) -> DataFrame:
    """Keys with exactly one row among ``rows``: that row.

    One aggregation: the count and the max row struct per key (partial per
    partition), keeping the struct only where the count is one.
    """
    packed = rows.filter(F.col(DIMENSION_KEY).isNotNull()).groupBy(DIMENSION_KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct(*DIMENSION_NAMES)).alias("_row")
    )
    return packed.filter(F.col("_n") == 1).select("_row.*")


def active_snapshot(dimension: DataFrame) -> DataFrame:
    """The one active version of each key (keys with several or none left out)."""
    return _single_per_key(dimension.filter(F.col("ActiveStatus") == ACTIVE))


DIMENSION_ACTIVE_SNAPSHOT_DUCKDB_SQL = f"""
SELECT {", ".join(DIMENSION_NAMES)} FROM holder_versions
WHERE ActiveStatus = 'A' AND UserId IN (
  SELECT UserId FROM holder_versions WHERE ActiveStatus = 'A' AND UserId IS NOT NULL GROUP BY UserId HAVING count(*) = 1)
"""


def as_of_view(dimension: DataFrame, day: dt.date | str) -> DataFrame:
    """Each key's version valid on ``day`` (keys with none or several left out)."""
    d = F.lit(day).cast("date")
    return _single_per_key(dimension.filter(valid_on(d)))


def dimension_as_of_duckdb_sql(day: str = "2022-06-30") -> str:
    valid = f"StartDate <= DATE '{day}' AND (EndDate IS NULL OR DATE '{day}' < EndDate)"
    return f"""
SELECT {", ".join(DIMENSION_NAMES)} FROM holder_versions
WHERE {valid} AND UserId IN (
  SELECT UserId FROM holder_versions WHERE {valid} AND UserId IS NOT NULL GROUP BY UserId HAVING count(*) = 1)
"""


def integrity_check(dimension: DataFrame) -> DataFrame:
    """Keys breaking the dimension rules, with the counts that break them.

    ``overlapping_pairs`` counts unordered pairs of versions whose intervals
    intersect without forming the pairs: each version becomes a start event
    and (when closed) an end event; sweeping the events of a key in time
    order, with ends before starts at the same instant, every start meets
    exactly the versions still open, so the sum of open versions seen at
    starts is the pair count.  Empty intervals (EndDate <= StartDate)
    intersect nothing and are left out of the sweep.
    """
    key = DIMENSION_KEY
    stats = dimension.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("ActiveStatus") == ACTIVE, 1)).alias("active_rows"),
        F.count(
            F.when(
                ((F.col("ActiveStatus") == ACTIVE) & F.col("EndDate").isNotNull())
                | ((F.col("ActiveStatus") == INACTIVE) & F.col("EndDate").isNull())
                | (F.col("EndDate") < F.col("StartDate")),
                1,
            )
        ).alias("inconsistent_rows"),
    )
    spans = dimension.filter(F.col("EndDate").isNull() | (F.col("EndDate") > F.col("StartDate")))
    events = spans.select(
        key,
        F.explode(
            F.array(
                F.struct(F.col("StartDate").alias("t"), F.lit(1).alias("kind")),
                F.when(F.col("EndDate").isNotNull(), F.struct(F.col("EndDate").alias("t"), F.lit(0).alias("kind"))),
            )
        ).alias("e"),
    ).filter(F.col("e").isNotNull())
    sweep = Window.partitionBy(key).orderBy("e.t", "e.kind").rowsBetween(Window.unboundedPreceding, -1)
    delta = F.when(F.col("e.kind") == 1, 1).otherwise(-1)
    opened = events.withColumn("_open", F.coalesce(F.sum(delta).over(sweep), F.lit(0)))
    overlaps = opened.filter(F.col("e.kind") == 1).groupBy(key).agg(F.sum("_open").cast("bigint").alias("overlapping_pairs"))
    # Keys join null-safely so that the null-key group keeps its overlap count.
    report = stats.join(
        overlaps.withColumnRenamed(key, "_k"), stats[key].eqNullSafe(F.col("_k")), "left"
    ).drop("_k").withColumn("overlapping_pairs", F.coalesce("overlapping_pairs", F.lit(0).cast("bigint")))
    return report.filter(
        (F.col("active_rows") != 1) | (F.col("overlapping_pairs") > 0) | (F.col("inconsistent_rows") > 0)
    ).select(key, "versions", "active_rows", "overlapping_pairs", "inconsistent_rows")


DIMENSION_INTEGRITY_CHECK_DUCKDB_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, * FROM holder_versions),
o AS (
  SELECT a.UserId, count(*) AS overlapping_pairs FROM r a JOIN r b
    ON a.UserId IS NOT DISTINCT FROM b.UserId AND a.rid < b.rid
   AND a.StartDate < coalesce(b.EndDate, DATE '9999-12-31') AND b.StartDate < coalesce(a.EndDate, DATE '9999-12-31')
   AND (a.EndDate IS NULL OR a.EndDate > a.StartDate) AND (b.EndDate IS NULL OR b.EndDate > b.StartDate)
  GROUP BY a.UserId
),
s AS (
  SELECT UserId, count(*) AS versions, count(*) FILTER (WHERE ActiveStatus = 'A') AS active_rows,
         count(*) FILTER (WHERE (ActiveStatus = 'A' AND EndDate IS NOT NULL) OR (ActiveStatus = 'D' AND EndDate IS NULL)
                          OR EndDate < StartDate) AS inconsistent_rows
  FROM holder_versions GROUP BY UserId
)
SELECT s.UserId, versions, active_rows, coalesce(o.overlapping_pairs, 0) AS overlapping_pairs, inconsistent_rows
FROM s LEFT JOIN o ON s.UserId IS NOT DISTINCT FROM o.UserId
WHERE active_rows <> 1 OR coalesce(o.overlapping_pairs, 0) > 0 OR inconsistent_rows > 0
"""


def attribute_changes(dimension: DataFrame, tracked: list[str] | None = None) -> DataFrame:
    """Per version after a key's first: sorted names of tracked columns that
    differ from the previous version (null vs value differs, null = null).
    Keys with repeated StartDates are left out."""
    tracked = tracked or TRACKED_COLUMNS
    key = DIMENSION_KEY
    ordered = Window.partitionBy(key).orderBy("StartDate")
    whole = Window.partitionBy(key)
    rows = dimension.filter(F.col(key).isNotNull()).select(key, "StartDate", *tracked)
    with_prev = rows.withColumns({f"_p_{c}": F.lag(c).over(ordered) for c in tracked}).withColumns(
        {"_prev_start": F.lag("StartDate").over(ordered), "_rn": F.row_number().over(ordered)}
    )
    flagged = with_prev.withColumn(
        "_repeat", F.max(F.coalesce(F.col("_prev_start") == F.col("StartDate"), F.lit(False))).over(whole)
    )
    changed = F.array_sort(
        F.filter(
            F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in tracked]),
            lambda x: x.isNotNull(),
        )
    )
    return flagged.filter(~F.col("_repeat") & (F.col("_rn") > 1)).select(
        key, "StartDate", changed.alias("changed_columns")
    )


def transactions_with_version(txns: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each transaction with the user version valid on its day (left join:
    a transaction without one keeps null version columns)."""
    versions = dimension.select(
        F.col(DIMENSION_KEY).alias("_uid"),
        "StartDate",
        "EndDate",
        "UserIncome",
        "CreditScore",
        "ActiveStatus",
    )
    t = txns.select("id", "client_id", "date").withColumn("_day", day_of("date"))
    cond = (F.col("client_id") == F.col("_uid")) & (F.col("StartDate") <= F.col("_day")) & (
        F.col("EndDate").isNull() | (F.col("_day") < F.col("EndDate"))
    )
    return t.join(versions, cond, "left").select(
        "id", "client_id", "date", "StartDate", "UserIncome", "CreditScore", "ActiveStatus"
    )


TRANSACTIONS_WITH_USER_VERSION_DUCKDB_SQL = """
SELECT t.id, t.client_id, t.date, v.StartDate, v.UserIncome, v.CreditScore, v.ActiveStatus
FROM card_txns t LEFT JOIN holder_versions v
  ON t.client_id = v.UserId AND v.StartDate <= CAST(substr(t.date, 1, 10) AS DATE)
 AND (v.EndDate IS NULL OR CAST(substr(t.date, 1, 10) AS DATE) < v.EndDate)
"""


def inspect_ids(dimension: DataFrame, first: int = 22, chosen: int = 2222) -> DataFrame:
    """Rows of the ``first`` smallest keys and of key ``chosen``, ordered by
    key then StartDate.  The key list is bounded by ``first`` + 1, so it is
    broadcast to the filter."""
    keys = (
        dimension.select(DIMENSION_KEY)
        .filter(F.col(DIMENSION_KEY).isNotNull())
        .distinct()
        .orderBy(DIMENSION_KEY)
        .limit(first)
    )
    wanted = F.broadcast(keys.unionByName(dimension.sparkSession.range(1).select(F.lit(chosen).cast("bigint").alias(DIMENSION_KEY))).distinct())
    return (
        dimension.join(wanted, DIMENSION_KEY, "left_semi")
        .select(*DIMENSION_NAMES)
        .orderBy(DIMENSION_KEY, "StartDate")
    )


def scd_inspect_ids_duckdb_sql(first: int = 22, chosen: int = 2222) -> str:
    return f"""
SELECT {", ".join(DIMENSION_NAMES)} FROM holder_versions
WHERE UserId IN (SELECT DISTINCT UserId FROM holder_versions WHERE UserId IS NOT NULL ORDER BY UserId LIMIT {first})
   OR UserId = {chosen}
ORDER BY UserId, StartDate
"""


SET_ACTIVE_FLAG_DUCKDB_SQL = "SELECT " + ", ".join(
    "'A' AS ActiveStatus" if n == "ActiveStatus" else n for n in DIMENSION_NAMES
) + " FROM holder_versions"

ROW_FINGERPRINT_DUCKDB_SQL = (
    "SELECT UserId, StartDate, ActiveStatus, md5(concat_ws('||', "
    + ", ".join(f"CAST({c} AS VARCHAR)" for c in TRACKED_COLUMNS)
    + ")) AS fingerprint FROM holder_versions"
)

NULL_SAFE_FINGERPRINT_DUCKDB_SQL = (
    "SELECT UserId, StartDate, ActiveStatus, md5(concat_ws('|', "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN '~' ELSE CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' || CAST({c} AS VARCHAR) END"
        for c in TRACKED_COLUMNS
    )
    + ")) AS fingerprint FROM holder_versions"
)

USER_ATTRIBUTE_CHANGES_DUCKDB_SQL = f"""
WITH k AS (SELECT UserId FROM holder_versions WHERE UserId IS NOT NULL GROUP BY UserId
           HAVING count(*) = count(DISTINCT StartDate) AND count(StartDate) = count(*)),
r AS (SELECT v.*, row_number() OVER (PARTITION BY v.UserId ORDER BY v.StartDate) AS rn,
             {", ".join(f"lag({c}) OVER (PARTITION BY v.UserId ORDER BY v.StartDate) AS p_{c}" for c in TRACKED_COLUMNS)}
      FROM holder_versions v JOIN k ON v.UserId = k.UserId)
SELECT UserId, StartDate, list_sort(list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in TRACKED_COLUMNS)}], lambda x: x IS NOT NULL)) AS changed_columns
FROM r WHERE rn > 1
"""


def history_depth(dimension: DataFrame) -> DataFrame:
    """Versions per user and the days from each one's start to the next one's.  Repeated
    rows count once; rows without a user are left out."""
    starts = dimension.where("UserId is not null").distinct().groupBy("UserId").agg(F.sort_array(F.collect_list("StartDate")).alias("starts"))
    later = F.slice("starts", F.lit(2), F.size("starts"))
    days = F.transform(later, lambda start, i: F.datediff(start, F.get("starts", i)))
    return starts.select("UserId", F.size("starts").cast("long").alias("versions"), days.alias("days_between"))


USER_DIMENSION_HISTORY_DEPTH_DUCKDB_SQL = """
WITH v AS (SELECT DISTINCT * FROM holder_versions WHERE UserId IS NOT NULL),
g AS (SELECT UserId, StartDate, StartDate - lag(StartDate) OVER (PARTITION BY UserId ORDER BY StartDate) AS days FROM v)
SELECT UserId, count(*) AS versions, coalesce(list(CAST(days AS INTEGER) ORDER BY StartDate, days) FILTER (days IS NOT NULL), []) AS days_between
FROM g GROUP BY UserId
"""
