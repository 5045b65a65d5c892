"""Deliveries compared, column by column, with all that the client sent before.

The feed is read once and reduced to the number of rows per delivery, column and value;
all else works on these counts, which lie in a table below the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmill.functions.money import money_value
from cardmill.operators.analytics import AMOUNT_VALUE_DUCKDB
from cardmill.schemas import DATASET_TABLES, DECLARED_COLUMNS
from cardmill.session import work_area

#: Columns that name someone or something, or a time: new values are no news there.
NOT_COMPARED = ["id", "client_id", "card_id", "card_number", "merchant_id", "name", "address", "date", "expires", "acct_open_date"]
MONEY_COLUMNS = ["amount", "credit_limit"]
SERIES = ["client_code", "dataset", "column_name"]
#: Parts into which the numbers of a column are cut, so that no task has them all.
BLOCKS = 64


def _value_counts(dataset: str, rows: DataFrame) -> DataFrame:
    def cell(name: str) -> Column:
        is_text = isinstance(rows.schema[name].dataType, T.StringType) and name not in MONEY_COLUMNS
        number = money_value(name) if name in MONEY_COLUMNS else F.lit(None) if is_text else F.col(name)
        text = F.col(name) if is_text else F.lit(None)
        return F.struct(F.lit(name).alias("column_name"), number.cast("double").alias("number"), text.cast("string").alias("text"))

    compared = [name for name, _ in DECLARED_COLUMNS[dataset] if name not in NOT_COMPARED]
    cells = rows.select("client_code", F.lit(dataset).alias("dataset"), "load_date", F.inline(F.array(*map(cell, compared))))
    return cells.groupBy(*SERIES, "load_date", "number", "text").agg(F.count("*").alias("n"))


def _text_shift(texts: DataFrame) -> DataFrame:
    """Half the summed difference of shares.  Texts that a delivery lacks add their
    earlier share, which is what the texts it has leave over."""
    now, earlier = F.col("filled").cast("double"), F.col("earlier_filled").cast("double")
    sums = texts.groupBy(*SERIES, "load_date", "filled", "earlier_filled").agg(
        F.sum(F.abs(F.col("n") * earlier - F.col("seen") * now)).alias("apart"), F.sum("seen").alias("shared")
    )
    shift = (F.col("apart") + now * (earlier - F.col("shared"))) / (2 * now * earlier)
    return sums.select(*SERIES, "load_date", shift.alias("shift"))


def _number_shift(numbers: DataFrame, totals: DataFrame) -> DataFrame:
    """The greatest difference of the shares up to any number.

    Every number counts in the delivery that has it and, as an earlier one, in each
    later delivery.  The differences are summed up in order within blocks of near
    numbers; a block's highest and lowest sum, moved by the blocks before it, suffice.
    """
    days = totals.groupBy("client_code", "dataset").agg(F.collect_set("load_date").alias("days"))
    marks = [i / BLOCKS for i in range(1, BLOCKS)]
    borders = numbers.groupBy(*SERIES).agg(F.percentile_approx("number", marks, 1000).alias("borders"))
    block = F.size(F.filter("borders", lambda border: border < F.col("number")))
    counts_for = F.filter("days", lambda day: (day >= F.col("load_date")) & (F.col("next_load").isNull() | (day < F.col("next_load"))))
    spread = numbers.join(days, ["client_code", "dataset"]).join(borders, SERIES).select(
        *SERIES, "number", block.alias("block"), "n", "seen", F.col("load_date").alias("from"), F.explode(counts_for).alias("load_date")
    )
    is_own = F.col("load_date") == F.col("from")
    now, earlier = F.col("filled").cast("double"), F.col("earlier_filled").cast("double")
    step = F.when(is_own, F.col("n") * earlier - F.col("seen") * now).otherwise(-(F.col("seen") + F.col("n")) * now)
    known = totals.where("filled > 0 and earlier_filled > 0").select(*SERIES, "load_date", "filled", "earlier_filled")
    delivery = [*SERIES, "load_date"]
    up_to = Window.partitionBy(*delivery, "block").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = spread.join(known, delivery).select(*delivery, "filled", "earlier_filled", "block", "number", step.alias("step"))
    # The joins leave all numbers of a client's table together, which would do for the window.
    sums = steps.repartition(*delivery, "block").withColumn("sum", F.sum("step").over(up_to))
    blocks = sums.groupBy(*delivery, "filled", "earlier_filled", "block").agg(
        F.max("sum").alias("high"), F.min("sum").alias("low"), F.sum("step").alias("total")
    )
    before = Window.partitionBy(*delivery).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    moved = F.coalesce(F.sum("total").over(before), F.lit(0.0))
    farthest = blocks.withColumn("far", F.greatest(F.abs(moved + F.col("high")), F.abs(moved + F.col("low"))))
    return farthest.groupBy(*delivery).agg(F.max(F.col("far") / (now * earlier)).alias("shift"))


def delivery_drift(tables: dict[str, DataFrame]) -> DataFrame:
    """Per delivery and column, the share of nulls and how far the values have moved.

    ``tables`` holds the deliveries by dataset name.  ``shift`` lies between 0 (spread as
    before) and 1 (nothing in common); it is null without values now or earlier.
    """
    spark = next(iter(tables.values())).sparkSession
    path = work_area(spark, "value_counts")
    for dataset, rows in tables.items():
        _value_counts(dataset, rows).write.mode("append").parquet(path)
    counts = spark.read.parquet(path)
    has_value = F.coalesce("text", F.col("number").cast("string")).isNotNull()
    before = Window.partitionBy(*SERIES).orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy(*SERIES, "load_date").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(has_value, F.col("n")).otherwise(0)).alias("filled")
    )
    totals = totals.withColumns({"earlier_rows": F.sum("row_count").over(before), "earlier_filled": F.sum("filled").over(before)})

    per_value = Window.partitionBy(*SERIES, "number", "text").orderBy("load_date")
    seen = F.coalesce(F.sum("n").over(per_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = counts.where(has_value).withColumns({"seen": seen, "next_load": F.lead("load_date").over(per_value)})
    both_filled = totals.where("filled > 0 and earlier_filled > 0").select(*SERIES, "load_date", "filled", "earlier_filled")
    texts = values.where("text is not null").join(both_filled, [*SERIES, "load_date"])
    shifts = _text_shift(texts).unionByName(_number_shift(values.where("number is not null").drop("text"), totals))
    return totals.join(shifts, [*SERIES, "load_date"], "left").select(
        "client_code",
        "dataset",
        "load_date",
        "column_name",
        "row_count",
        ((F.col("row_count") - F.col("filled")) / F.col("row_count")).alias("null_share"),
        ((F.col("earlier_rows") - F.col("earlier_filled")) / F.col("earlier_rows")).alias("earlier_null_share"),
        "shift",
    )


def _drift_duckdb_sql() -> str:
    """Every delivery beside all rows before it, value by value."""
    text_columns = {name for columns in DECLARED_COLUMNS.values() for name, kind in columns if kind == "string"} - set(MONEY_COLUMNS)
    parts = []
    for dataset, table in DATASET_TABLES.items():
        for name, _ in DECLARED_COLUMNS[dataset]:
            if name in NOT_COMPARED:
                continue
            number = AMOUNT_VALUE_DUCKDB.replace("amount", name) if name in MONEY_COLUMNS else "NULL" if name in text_columns else name
            text = name if name in text_columns else "NULL"
            parts.append(
                f"SELECT client_code, '{dataset}' AS dataset, load_date, '{name}' AS column_name, "
                f"CAST({number} AS DOUBLE) AS x, CAST({text} AS VARCHAR) AS t FROM {table}"
            )
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH r AS (SELECT client_code, dataset, load_date, column_name, x, t, count(*) AS n FROM ({union}) GROUP BY ALL),
d AS (SELECT DISTINCT client_code, dataset, load_date AS day FROM r),
p AS (SELECT d.day, r.client_code, r.dataset, r.column_name, x, t, coalesce(sum(n) FILTER (r.load_date = d.day), 0) AS a,
             coalesce(sum(n) FILTER (r.load_date < d.day), 0) AS b
      FROM r JOIN d ON r.client_code = d.client_code AND r.dataset = d.dataset AND r.load_date <= d.day GROUP BY ALL),
s AS (SELECT *, sum(a) FILTER (x IS NOT NULL OR t IS NOT NULL) OVER w AS an, sum(b) FILTER (x IS NOT NULL OR t IS NOT NULL) OVER w AS bn,
             sum(a) OVER (w ORDER BY x) AS ax, sum(b) OVER (w ORDER BY x) AS bx
      FROM p WINDOW w AS (PARTITION BY client_code, dataset, column_name, day))
SELECT client_code, dataset, day AS load_date, column_name, CAST(sum(a) AS BIGINT) AS row_count,
       (sum(a) - coalesce(max(an), 0)) / sum(a) AS null_share,
       CASE WHEN sum(b) > 0 THEN (sum(b) - coalesce(max(bn), 0)) / sum(b) END AS earlier_null_share,
       CASE WHEN max(an) > 0 AND max(bn) > 0 THEN
         CASE WHEN count(x) > 0 THEN max(abs(ax * bn - bx * an) / (an * bn)) FILTER (x IS NOT NULL)
              ELSE sum(abs(a * bn - b * an) / (an * bn)) FILTER (t IS NOT NULL) / 2 END END AS shift
FROM s GROUP BY client_code, dataset, day, column_name
"""


DELIVERY_DRIFT_CHECK_DUCKDB_SQL = _drift_duckdb_sql()
