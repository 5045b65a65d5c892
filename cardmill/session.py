"""Spark session defaults and the shared work area.

Every job that writes storage puts its files below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) unless the caller passes an
explicit output path.  Only when the session has no such folder (a local
test session) is one created, in the system temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins at run time (broadcast
# only when the measured side is small, skewed partitions split), and
# coalesces the shuffle partitions after each exchange.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A dimension merge over an unmaterialised earlier merge unions branches
    # of wide CASE projections; inferring constraints across them grows
    # without bound and exhausts the heap before planning ends.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(
    app_name: str = "cardmill",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="cardmill-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_area(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
