"""Replay deliveries, in load order, into versioned dimensions.

Users are merged load by load into an existing dimension; cards, whose dimension
starts empty, get all their versions in one pass.

Each load is merged into the state that the load before it left, and committed
before the next one starts.  States are named by a digest of all rows that led to
them, the starting dimension included, so a replay resumes at the first load that
was not committed or whose past has changed.  Keys with several distinct rows in
one load are left out of that load (and reported) instead of stopping the
replay.  The users extract of every delivery is computed and written once,
so the card aggregation is not repeated per load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.fingerprint import chained, content, content_by_load
from cardmill.operators import extracts as ex
from cardmill.operators import scd
from cardmill.schemas import (
    CARD_DIMENSION_COLUMNS,
    CARD_DIMENSION_KEYS,
    CARDS_COLUMNS,
    DECLARED_COLUMNS,
    DIMENSION_COLUMNS,
    DIMENSION_NAMES,
    struct_of,
)
from cardmill.sources.history import History
from cardmill.sources.storage import is_complete


def all_users_extract(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """Users extract of every delivery, with its load date as ``_load_date``."""
    return ex.run_sql_extract(
        spark, ex.USERS_EXTRACT_SQL, views, as_of="1970-01-01", extra_columns=["u.load_date AS _load_date"]
    )


def load_source(extract: DataFrame, load_date: dt.date) -> DataFrame:
    """The merge source of one delivery: its extract rows dated ``load_date``."""
    day = F.lit(load_date).cast("date")
    return scd.distinct_source(
        extract.filter(F.col("_load_date") == day).withColumns(
            {"StartDate": day, "CreateDate": day, "UpdateDate": day}
        )
    )


def replay_loads(
    spark: SparkSession,
    views: dict[str, DataFrame],
    start: DataFrame,
    root: str,
    after: dt.date | str = "2024-01-05",
) -> tuple[DataFrame, DataFrame]:
    """Final dimension and the per-load report of left-out keys."""
    root = root.rstrip("/")
    after_day = dt.date.fromisoformat(after) if isinstance(after, str) else after
    loads = sorted(
        r[0]
        for r in views["users"].select("load_date").distinct().filter(F.col("load_date") > F.lit(after_day)).collect()
    )
    delivered = lambda name: content_by_load(views[name], ["client_code", *(c for c, _ in DECLARED_COLUMNS[name])])
    users, cards = delivered("users"), sorted(map(str, delivered("cards").items()))
    extract_path = f"{root}/users_extract/of={chained('', *cards, *sorted(map(str, users.items())))}"
    if not is_complete(spark, extract_path):
        all_users_extract(spark, views).write.mode("overwrite").parquet(extract_path)
    extract = spark.read.parquet(extract_path)
    start = start.select(*DIMENSION_NAMES)
    # Every load's credit sums come from all cards.
    name = chained("", content(start), *cards)
    history = History(spark, f"{root}/dimension", struct_of(DIMENSION_COLUMNS))
    states = [history.start(name, start)]
    for load_date in loads:
        name = chained(name, load_date, users[load_date])
        states.append(history.merge(name, states[-1], load_source(extract, load_date), load_date))
    return history.read(states[-1]), history.left_out(states)


def _card_spec() -> scd.ScdSpec:
    users = scd.DEFAULT_SPEC
    columns = {name for name, _ in CARD_DIMENSION_COLUMNS}
    return scd.ScdSpec(
        keys=tuple(CARD_DIMENSION_KEYS),
        tracked=tuple(name for name, _ in CARDS_COLUMNS if name not in CARD_DIMENSION_KEYS),
        first={name: value for name, value in users.first.items() if name in columns},
        changed={name: value for name, value in users.changed.items() if name in columns},
    )


CARD_SPEC = _card_spec()


def card_versions(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(versioned card dimension over all loads, keys left out as ambiguous per load)."""
    rows = cards.select("client_code", *(name for name, _ in CARDS_COLUMNS), "load_date")
    clean, left_out = scd.split_ambiguous(rows, "load_date", CARD_SPEC)
    return scd.build_versions(clean, "load_date", struct_of(CARD_DIMENSION_COLUMNS), CARD_SPEC), left_out


def card_dimension_duckdb_sql() -> str:
    """The versions of each card, found by comparing each load with the one before."""
    tracked = [name for name, _ in CARDS_COLUMNS if name != "id"]
    text = ", ".join(f"CAST({name} AS VARCHAR)" for name in tracked)
    return f"""
WITH d AS (SELECT DISTINCT client_code, id, {", ".join(tracked)}, load_date FROM cards),
one AS (SELECT *, concat_ws('||', {text}) AS t FROM d
        WHERE (client_code, id, load_date) IN (SELECT (client_code, id, load_date) FROM d GROUP BY client_code, id, load_date HAVING count(*) = 1)),
b AS (SELECT *, lag(t) OVER (PARTITION BY client_code, id ORDER BY load_date) AS before FROM one),
v AS (SELECT *, lead(load_date) OVER (PARTITION BY client_code, id ORDER BY load_date) AS until
      FROM b WHERE before IS NULL OR before <> t)
SELECT client_code, id, {", ".join(tracked)}, load_date AS StartDate, until AS EndDate,
       CASE WHEN until IS NULL THEN 'A' ELSE 'D' END AS ActiveStatus,
       CASE WHEN before IS NULL THEN load_date END AS CreateDate, CASE WHEN before IS NULL THEN 'cpprod' END AS CreateUser,
       CASE WHEN before IS NOT NULL THEN load_date END AS UpdateDate, CASE WHEN before IS NOT NULL THEN 'cpprod' END AS UpdateUser
FROM v
"""


CARD_DIMENSION_REPLAY_DUCKDB_SQL = card_dimension_duckdb_sql()
