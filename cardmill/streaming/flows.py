"""Structured Streaming versions of the ingest, silver, gold and dimension jobs.

Every flow takes a streaming DataFrame (files arriving in a landing folder,
read with ``read_arrivals``) plus a sink folder and a checkpoint folder, and
runs to completion with an ``availableNow`` trigger.  Progress lives in the
checkpoint, so running a flow again with the same folders resumes where it
stopped: file sinks commit each batch with the checkpoint, and foreachBatch
writes are keyed by batch id (overwrite of that batch's partition), so a
batch replayed after a failure replaces its own output instead of adding a
copy.

A load may arrive as any number of files, over several batches.  What depends on
whole loads therefore goes by ``load_date``, never by batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmill.functions.fingerprint import with_fingerprint
from cardmill.functions.money import money_value
from cardmill.functions.text import day_of
from cardmill.operators import extracts as ex
from cardmill.operators import scd
from cardmill.operators.audit import add_audit_columns, batch_id, silver_form
from cardmill.plans.ingest import bronze_counts, write_bronze
from cardmill.schemas import DIMENSION_NAMES
from cardmill.sources.landing import FILE_KEY, LANE_KEY
from cardmill.sources.storage import path_exists


def read_arrivals(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving below ``folder`` (one level of sub-folders), in
    arrival order, at most ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/*")
    )


def _run(writer) -> list[dict]:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return [p for p in query.recentProgress]


def _arrived(spark: SparkSession, batch: DataFrame, folder: str, batch_no: int) -> DataFrame:
    """Keeps the batch below ``folder``; all rows up to this batch, with their batch."""
    batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_no}")
    schema = T.StructType([*batch.schema.fields, T.StructField("batch", T.LongType())])
    return spark.read.schema(schema).parquet(folder).filter(F.col("batch") <= batch_no)


def _written(rows: DataFrame, folder: str) -> DataFrame:
    """``rows``, computed once and read back from ``folder``."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def silver_append(stream: DataFrame, sink: str, checkpoint: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Transactions with silver audit columns, appended as deliveries arrive."""
    audited = stream.transform(add_audit_columns(batch_id("transactions"), as_of))
    _run(audited.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint))
    return stream.sparkSession.read.schema(audited.schema).parquet(sink)


def debit_transactions_gold(
    stream: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    sink: str,
    checkpoint: str,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Debit transaction extract of arriving transactions (cards and users
    static), appended to the gold table."""
    txns = silver_form(stream, "transactions", as_of)
    extract = ex.debit_transactions_extract(txns, silver_form(cards, "cards", as_of), silver_form(users, "users", as_of))
    _run(extract.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint))
    return stream.sparkSession.read.schema(extract.schema).parquet(sink)


def dedupe_transactions(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Pass a transaction row when its id was not seen in an earlier load; within
    a load exact repeats pass once and distinct rows of an id all pass.

    Rows passed are noted in ``<sink>/_seen`` per batch, so they survive restarts;
    a replayed batch compares only with earlier batches.
    """
    out_path = f"{sink.rstrip('/')}/rows"
    seen_path = f"{sink.rstrip('/')}/_seen"

    def process(batch: DataFrame, batch_no: int) -> None:
        spark = batch.sparkSession
        rows = with_fingerprint(batch.distinct(), batch.columns, "_row", null_safe=True)
        loads, seen = rows.select("id", "load_date"), None
        if path_exists(spark, seen_path):
            seen = spark.read.schema("id long, load_date date, _row string, batch long").parquet(seen_path)
            # Only what was seen of the batch's own ids matters; the rest is passed over once.
            ids = batch.select(F.col("id").alias("_id")).distinct()
            seen = seen.filter(F.col("batch") < batch_no).join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_semi").persist()
            rows = rows.join(seen.select("_row"), "_row", "left_anti")
            loads = loads.unionByName(seen.select("id", "load_date"))
        first = loads.groupBy(F.col("id").alias("_id")).agg(F.min("load_date").alias("_first"))
        rows = rows.join(first, (F.col("id") == F.col("_id")) & (F.col("_first") < F.col("load_date")), "left_anti")
        target = f"{out_path}/batch={batch_no}"
        rows.select(*batch.columns).write.mode("overwrite").parquet(target)
        if seen is not None:
            seen.unpersist()
        passed = with_fingerprint(spark.read.schema(batch.schema).parquet(target), batch.columns, "_row", null_safe=True)
        passed.select(F.col("id").cast("long"), "load_date", "_row").write.mode("overwrite").parquet(f"{seen_path}/batch={batch_no}")

    _run(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    spark = stream.sparkSession
    return spark.read.schema(T.StructType(stream.schema.fields + [T.StructField("batch", T.LongType())])).parquet(
        out_path
    ).drop("batch")


def daily_spend_by_client(
    stream: DataFrame, sink: str, checkpoint: str, late_after_days: int = 35
) -> tuple[DataFrame, DataFrame]:
    """Event-time daily spend per tenant, dropping late rows.

    The watermark before a load is the greatest day of all earlier loads
    minus ``late_after_days``; rows of the load with an older day are
    dropped.  (Spark's own late-row filter for stateful operators goes by
    batch, so the rule is applied here.)  Each batch writes, keyed by its
    batch id, its per (tenant, day) partial aggregates and its statistics per
    load (greatest day, rows, dropped rows); the greatest days of committed
    batches give the next watermark, so a restart resumes with the same
    watermark.  The result is the sum of the partial aggregates.  Returns
    (result, dropped per batch).
    """
    root = sink.rstrip("/")
    partials, stats = f"{root}/partials", f"{root}/batches"
    stats_schema = "load_date date, max_day date, rows bigint, dropped_rows bigint, batch bigint"

    def process(batch: DataFrame, batch_no: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(
            "client_code", "load_date", day_of("date").alias("day"), money_value("amount").alias("amount_value")
        ).persist()
        days = rows.groupBy("load_date").agg(F.max("day").alias("max_day"))
        own = {r["load_date"] for r in days.collect()}
        if path_exists(spark, stats):
            earlier = spark.read.schema(stats_schema).parquet(stats).filter(F.col("batch") < batch_no)
            days = days.unionByName(earlier.select("load_date", "max_day"))
        known = [(r["load_date"], r["max_day"]) for r in days.collect() if r["load_date"] and r["max_day"]]
        late = F.lit(False)
        for load in own - {None}:
            before = [day for other, day in known if other < load]
            if before:
                mark = max(before) - dt.timedelta(days=late_after_days)
                late = late | F.coalesce((F.col("load_date") == F.lit(load)) & (F.col("day") < F.lit(mark)), F.lit(False))
        rows.filter(~late).groupBy("client_code", "day").agg(
            F.count(F.lit(1)).alias("txn_rows"), F.sum("amount_value").alias("spend")
        ).write.mode("overwrite").parquet(f"{partials}/batch={batch_no}")
        rows.groupBy("load_date").agg(
            F.max("day").alias("max_day"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(late, 1)).alias("dropped_rows"),
        ).write.mode("overwrite").parquet(f"{stats}/batch={batch_no}")
        rows.unpersist()

    _run(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    spark = stream.sparkSession
    partial_schema = "client_code string, day date, txn_rows bigint, spend double, batch bigint"
    result = spark.read.schema(partial_schema).parquet(partials).groupBy("client_code", "day").agg(
        F.sum("txn_rows").alias("txn_rows"), F.sum("spend").alias("spend")
    )
    dropped = spark.read.schema(stats_schema).parquet(stats).groupBy("batch").agg(
        F.sum("rows").alias("rows"), F.sum("dropped_rows").alias("dropped_rows")
    )
    return result, dropped


def bronze_ingest(stream: DataFrame, bronze_root: str, checkpoint: str) -> DataFrame:
    """Landing lines as they arrive -> typed bronze per lane and dataset.
    A lane is written from all its lines that have arrived so far, which are kept
    in ``<bronze_root>/_arrived``."""

    def process(batch: DataFrame, batch_no: int) -> None:
        lines = _arrived(batch.sparkSession, batch, f"{bronze_root.rstrip('/')}/_arrived", batch_no)
        touched = lines.filter(F.col("batch") == batch_no).select(*LANE_KEY).distinct()
        # Lines of other loads are left out before the join, which would shuffle them all.
        loads = [r[0] for r in touched.select("load_date").distinct().collect()]
        lines = lines.filter(F.col("load_date").isin(loads))
        lines = lines.join(touched, LANE_KEY, "left_semi").drop("batch").persist()
        write_bronze(lines, lines.select(*FILE_KEY).distinct(), bronze_root)
        lines.unpersist()

    _run(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    spark = stream.sparkSession
    return bronze_counts(spark, bronze_root).select("tax_year", "client_code", "load_date", "dataset", "row_count")


def scd2_apply(
    stream: DataFrame,
    cards: DataFrame,
    start: DataFrame,
    root: str,
    checkpoint: str,
) -> DataFrame:
    """Merge each arriving user delivery into the dimension, as-of its load
    date; keys with several distinct rows in a load are left out of that load
    and written to ``<root>/left_out``.

    Each load has a snapshot, made from the one before it (or ``start``) and all
    rows of the load that have arrived.  A batch makes the snapshots anew from
    its first load on.  The credit limits of ``cards`` are summed up once for all
    loads.  Returns the latest snapshot.
    """
    root = root.rstrip("/")
    snapshots = f"{root}/snapshots"
    outer = stream.sparkSession
    limits = _written(ex.run_sql_extract(outer, ex.CREDIT_LIMITS_SQL, {"cards": cards}), f"{root}/credit_limits")

    def snapshot(load_date: dt.date) -> str:
        return f"{snapshots}/load_date={load_date}"

    def process(batch: DataFrame, batch_no: int) -> None:
        # Work on the kept rows in the job's own session (the batch belongs to
        # the stream's session, which does not see views registered by the job).
        users = _arrived(outer, batch, f"{root}/deliveries", batch_no)
        dated = users.filter(F.col("load_date").isNotNull())
        arrived = dict(dated.groupBy("load_date").agg(F.max("batch")).collect())
        loads = sorted(arrived)
        first = min((load for load, last in arrived.items() if last == batch_no), default=None)
        for i, load_date in enumerate(loads):
            if first is None or load_date < first:
                continue
            previous = outer.read.parquet(snapshot(loads[i - 1])) if i else start.select(*DIMENSION_NAMES)
            delivery = users.filter(F.col("load_date") == F.lit(load_date)).drop("batch")
            views = {"users": silver_form(delivery, "users", load_date), "credit_limits": limits}
            source = scd.distinct_source(ex.run_sql_extract(outer, ex.USERS_WITH_LIMITS_SQL, views, load_date))
            source = _written(source, f"{root}/sources/load_date={load_date}")
            clean, dups = scd.drop_duplicate_keys(source)
            dups.write.mode("overwrite").parquet(f"{root}/left_out/load_date={load_date}")
            scd.apply_scd2(previous, clean, load_date).write.mode("overwrite").parquet(snapshot(load_date))

    _run(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    if not path_exists(outer, f"{root}/deliveries"):
        return start.select(*DIMENSION_NAMES)
    last = outer.read.schema(stream.schema).parquet(f"{root}/deliveries").agg(F.max("load_date")).first()[0]
    return start.select(*DIMENSION_NAMES) if last is None else outer.read.parquet(snapshot(last))
