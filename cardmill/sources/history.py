"""A versioned table on plain storage whose closed rows are written once.

Active and closed rows lie apart.  A merge reads the active rows alone and writes
them anew with the rows that it closes; earlier closed rows stay where they are.  A
small commit file then names all folders of the new state.  It appears at once, under
its final name, so readers see the state before or after a merge and never one between,
however a run stops.

States are named by a digest of everything that led to them.  A state that is known
already isn't built again, and a run with other input never takes it for its own.
Folders of earlier states are kept; they are the table's restore points.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmill.operators import scd
from cardmill.sources.storage import path_exists, read_text, write_text


@dataclass(frozen=True)
class State:
    """Where the rows of one state lie."""

    active: str
    closed: tuple[str, ...]
    left_out: str | None


class History:
    """States of one table below ``root``, merged by ``spec``; ``layout`` has its columns."""

    def __init__(self, spark: SparkSession, root: str, layout: T.StructType, spec: scd.ScdSpec = scd.DEFAULT_SPEC) -> None:
        self.spark, self.root, self.layout, self.spec = spark, root.rstrip("/"), layout, spec

    def _commit_path(self, name: str) -> str:
        return f"{self.root}/commits/{name}.json"

    def find(self, name: str) -> State | None:
        """The state of that name, if its merge was completed."""
        path = self._commit_path(name)
        if not path_exists(self.spark, path):
            return None
        found = json.loads(read_text(self.spark, path))
        return State(found["active"], tuple(found["closed"]), found["left_out"])

    def _write(self, name: str, rows: DataFrame, closed: tuple[str, ...], left_out: str | None) -> State:
        folder = f"{self.root}/rows/{uuid.uuid4().hex}"
        rows.withColumn("is_active", self.spec.is_active()).write.partitionBy("is_active").parquet(folder)
        state = State(f"{folder}/is_active=true", (*closed, f"{folder}/is_active=false"), left_out)
        write_text(self.spark, self._commit_path(name), json.dumps(state.__dict__))
        return state

    def start(self, name: str, rows: DataFrame) -> State:
        """The first state: ``rows`` as they are."""
        return self.find(name) or self._write(name, scd.in_layout(rows, self.layout), (), None)

    def merge(self, name: str, before: State, source: DataFrame, as_of: dt.date) -> State:
        """The state after merging ``source`` into ``before``.  Keys with several distinct
        rows are left out and listed in the state's ``left_out`` table."""
        if (known := self.find(name)) is not None:
            return known
        left_out = f"{self.root}/left_out/{uuid.uuid4().hex}"
        clean, ambiguous = scd.drop_duplicate_keys(source.distinct(), self.spec.keys)
        ambiguous.withColumn("load_date", F.lit(as_of)).write.parquet(left_out)
        return self._write(name, scd.apply_scd2(self._rows([before.active]), clean, as_of, self.spec), before.closed, left_out)

    def _rows(self, folders: list[str]) -> DataFrame:
        there = [f for f in folders if path_exists(self.spark, f)]  # a folder without rows isn't written
        if not there:
            return self.spark.createDataFrame([], self.layout)
        return self.spark.read.schema(self.layout).parquet(*there)

    def read(self, state: State) -> DataFrame:
        """All versions of a state."""
        return self._rows([state.active, *state.closed])

    def left_out(self, states: list[State]) -> DataFrame:
        """Keys left out by the merges that gave ``states``: keys, rows and load_date."""
        keys = T.StructType([f for f in self.layout if f.name in self.spec.keys])
        schema = T.StructType([*keys, T.StructField("rows", T.LongType()), T.StructField("load_date", T.DateType())])
        paths = [s.left_out for s in states if s.left_out]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
