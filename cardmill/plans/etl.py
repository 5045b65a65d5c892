"""The whole chain: requests -> bronze -> silver -> gold, in load order.

Bronze and silver take every requested lane in one job per dataset (lanes
are partitions).  Gold runs per load date, oldest first, because the user
dimension must see the deliveries in order: each load's silver rows are
extracted (current batch only), written, and published - card tables
overwritten per tenant, transaction tables appended, users merged into the
dimension with the load date as the version date.

Each published load is noted below ``finished``, with the tables it wrote and a
digest of the silver rows of this and all earlier loads.  A restart continues
after the last load whose digest still holds: when a tenant delivers late for an
earlier date, that load and all later ones are published again, each replacing
its own rows, also where a tenant's new delivery has none.  A load without rows of a
dataset is published with what it has, and a warning names the dataset.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmill.functions.fingerprint import chained, content_by_load
from cardmill.plans import gold
from cardmill.plans.ingest import ingest_bronze, load_silver, read_silver
from cardmill.schemas import DECLARED_COLUMNS
from cardmill.sources.landing import LANE_KEY
from cardmill.sources.storage import is_complete, path_exists

log = logging.getLogger(__name__)

NOTE = "table string, mode string, path string, schema string, state string"


def run_etl(
    spark: SparkSession,
    lines: DataFrame,
    requests: DataFrame,
    dimension: DataFrame,
    root: str,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Run every requested lane through all layers; rows per gold table."""
    root = root.rstrip("/")
    report = ingest_bronze(spark, lines, requests, f"{root}/bronze")
    loaded = report.filter(F.col("status") == "loaded").select(*LANE_KEY, "dataset")
    loaded = loaded.cache()
    load_silver(spark, f"{root}/bronze", loaded, f"{root}/silver", as_of)
    loads = {r[0] for r in loaded.select("load_date").distinct().collect()}
    contents = {}
    for dataset, columns in DECLARED_COLUMNS.items():
        if path_exists(spark, f"{root}/silver/{dataset}"):
            rows = read_silver(spark, f"{root}/silver", dataset)
            contents[dataset] = content_by_load(rows, ["tax_year", "client_code", *(name for name, _ in columns)])
            loads |= set(contents[dataset])
    latest: dict[str, tuple] = {}
    state, changed = "", False
    for load_date in sorted(loads):
        state = chained(state, load_date, *(contents.get(d, {}).get(load_date) for d in DECLARED_COLUMNS))
        note = f"{root}/finished/load_date={load_date}"
        noted = spark.read.schema(NOTE).parquet(note).collect() if is_complete(spark, note) else []  # one row per gold table
        changed = changed or not noted or noted[0]["state"] != state
        if not changed:
            for table, mode, path, schema, _ in noted:
                where = gold.Written(path, T.StructType.fromJson(json.loads(schema)))
                latest[table] = (table, mode, where)
                if mode == "scd2":
                    dimension = gold.read_written(spark, where)
            continue
        missing = [dataset for dataset in DECLARED_COLUMNS if load_date not in contents.get(dataset, {})]
        if missing:
            log.warning("load %s has no rows of %s; what depends on them stays empty", load_date, ", ".join(missing))
        views = {
            dataset: read_silver(spark, f"{root}/silver", dataset).filter(F.col("load_date") == F.lit(load_date))
            for dataset in DECLARED_COLUMNS
        }
        if noted:  # no longer finished, should this run stop before the load is published
            spark.createDataFrame([], NOTE).write.mode("overwrite").parquet(note)
        paths = gold.run_extracts(spark, views, f"{root}/extracts_by_load/load_date={load_date}", as_of)
        written = gold.publish_extracts(
            spark,
            paths,
            f"{root}/gold",
            dimension,
            as_of=load_date,
            skip_duplicate_keys=True,
            keep_other_tenants=True,
            replace_load=load_date,
            tenants=loaded.filter(F.col("load_date") == F.lit(load_date)).select("client_code").distinct(),
        )
        for table, mode, where in written:
            latest[table] = (table, mode, where)
            if mode == "scd2":
                dimension = gold.read_written(spark, where)
        done = [(table, mode, where.path, where.schema.json(), state) for table, mode, where in written]
        spark.createDataFrame(done, NOTE).write.mode("overwrite").parquet(note)
    loaded.unpersist()
    return gold.gold_counts(spark, list(latest.values()))
