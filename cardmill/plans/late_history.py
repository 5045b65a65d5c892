"""User history that stays right when deliveries arrive late or out of order.

Stored is what was delivered, not the versions: one row per client, user and distinct
content, with the dates of all loads that brought it.  A load adds its date to known
rows or brings new ones, so the order of the merges can't matter, and one that comes
late finds its place by its date.  Versions are read off the dates.

A merge reads the stored rows and its own load, writes the rows anew and then one small
commit file that names them.  Readers see the history of the newest commit, so a merge
that stops leaves the one before it in place.  One merge runs at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmill.functions.fingerprint import row_fingerprint
from cardmill.operators import scd
from cardmill.schemas import ACTIVE, INACTIVE, USERS_COLUMNS, struct_of
from cardmill.sources.storage import path_exists, write_text

KEYS = ["client_code", "id"]
TRACKED = [name for name, _ in USERS_COLUMNS if name != "id"]
SPEC = scd.ScdSpec(keys=tuple(KEYS), tracked=tuple(TRACKED))
CONTENT = struct_of([("client_code", "string"), *USERS_COLUMNS])
STORED = T.StructType([*CONTENT, T.StructField("loads", T.ArrayType(T.DateType()))])
LEFT_OUT = T.StructType([*(CONTENT[k] for k in KEYS), T.StructField("rows", T.LongType()), T.StructField("load_date", T.DateType())])


class UserHistory:
    """The history below ``root``, empty at first."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.state = {"number": 0, "rows": None, "left_out": {}}
        if path_exists(spark, f"{self.root}/commits"):
            commits = spark.read.option("pathGlobFilter", "*.json").text(f"{self.root}/commits", wholetext=True).collect()
            self.state = max((self.state, *(json.loads(text) for (text,) in commits)), key=lambda state: state["number"])

    def _stored(self) -> DataFrame:
        rows = self.state["rows"]
        return self.spark.read.schema(STORED).parquet(rows) if rows else self.spark.createDataFrame([], STORED)

    def merge(self, load_date: dt.date, delivery: DataFrame) -> None:
        """Take in the users of one load.  Rows without a client or id are passed over;
        keys with several different rows are left out and listed.  A load that was merged
        before is replaced, so merging it again changes nothing and a corrected one counts."""
        day = F.lit(load_date)
        rows = delivery.select(*CONTENT.names, day.alias("load_date")).where(SPEC.has_key())
        clean, ambiguous = scd.split_ambiguous(rows, "load_date", SPEC)
        run = uuid.uuid4().hex
        left_out, folder = f"{self.root}/left_out/{run}", f"{self.root}/rows/{run}"
        ambiguous.select(*LEFT_OUT.names).write.parquet(left_out)
        before = self._stored().withColumn("loads", F.array_remove("loads", day)).where(F.size("loads") > 0)
        both = before.unionByName(clean.select(*CONTENT.names, F.array("load_date").alias("loads")))
        merged = both.groupBy(*CONTENT.names).agg(F.sort_array(F.flatten(F.collect_list("loads"))).alias("loads"))
        merged.write.parquet(folder)
        number = self.state["number"] + 1
        state = {"number": number, "rows": folder, "left_out": {**self.state["left_out"], str(load_date): left_out}}
        write_text(self.spark, f"{self.root}/commits/{number:08d}.json", json.dumps(state))
        self.state = state

    def left_out(self) -> DataFrame:
        """Keys left out of each merged load, with their number of different rows."""
        paths = list(self.state["left_out"].values())
        return self.spark.read.schema(LEFT_OUT).parquet(*paths) if paths else self.spark.createDataFrame([], LEFT_OUT)

    def versions(self) -> DataFrame:
        """One row per version: neighbouring loads of a user whose tracked values agree,
        with the values of the first."""
        stored = self._stored()
        rows = stored.withColumn("_print", row_fingerprint(stored, TRACKED)).withColumn("_load", F.explode("loads"))
        in_order = Window.partitionBy(*KEYS).orderBy("_load")
        numbered = rows.withColumns(
            {
                "_before": F.lag("_print").over(in_order),
                "_nth": F.row_number().over(in_order),
                "_all": F.count("*").over(Window.partitionBy(*KEYS)),
            }
        )
        starts = numbered.where("_before is null or _before <> _print")
        ends = F.lead("_load").over(in_order)
        return starts.select(
            *CONTENT.names,
            (F.coalesce(F.lead("_nth").over(in_order), F.col("_all") + 1) - F.col("_nth")).cast("long").alias("loads"),
            F.col("_load").alias("StartDate"),
            ends.alias("EndDate"),
            F.when(ends.isNull(), ACTIVE).otherwise(INACTIVE).alias("ActiveStatus"),
        )


def _versions_duckdb_sql() -> str:
    values = ", ".join(TRACKED)
    text = ", ".join(f"CAST({name} AS VARCHAR)" for name in TRACKED)
    return f"""
WITH d AS (SELECT DISTINCT client_code, id, {values}, load_date FROM cardholders),
one AS (SELECT *, concat_ws('||', {text}) AS t FROM d QUALIFY count(*) OVER (PARTITION BY client_code, id, load_date) = 1),
b AS (SELECT *, lag(t) OVER (PARTITION BY client_code, id ORDER BY load_date) AS before FROM one),
v AS (SELECT *, lead(load_date) OVER (PARTITION BY client_code, id ORDER BY load_date) AS until FROM b WHERE before IS NULL OR before <> t)
SELECT client_code, id, {values},
       (SELECT count(*) FROM one o WHERE o.client_code = v.client_code AND o.id = v.id AND o.load_date >= v.load_date
                                     AND (until IS NULL OR o.load_date < until)) AS loads,
       load_date AS StartDate, until AS EndDate, CASE WHEN until IS NULL THEN 'A' ELSE 'D' END AS ActiveStatus
FROM v
"""


USER_HISTORY_LATE_LOADS_DUCKDB_SQL = _versions_duckdb_sql()
