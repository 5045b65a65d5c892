"""Shards of near equal bytes by histogram sort.

Every document has a key, and each shard holds one range of keys.  The keys that
divide the shards are found before any text moves: all tasks count the exact
bytes below a set of candidate keys, the candidates close in on the wanted byte
totals, and the counting is repeated until every divider is near enough.  Then
the documents are exchanged once and sorted.

The upper half of a key is a hash of the text, the lower half one of the id.
Equal texts are neighbours and stay in one shard, unless keeping them together
would make shards unequal: then a divider goes through the group, at an id.

Defined results: a null text counts as one byte, as an empty one does; repeated
rows each have a slot; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.session import work_area
from cardmill.sources.tables import read_table

GROUP_BITS = 31
#: Candidates counted in one round, at least four for each divider still open.
CANDIDATES = 1 << 14
#: Share of a shard's (or of an inner part's) bytes by which a divider may be off.
SHARD_TOLERANCE, PART_TOLERANCE = 0.001, 0.1


def shard_key(text: Column, doc_id: Column) -> Column:
    """63 bits: 32 of the text's hash, then 31 of the id's."""
    return F.shiftleft(F.xxhash64(text).bitwiseAND(0xFFFFFFFF), GROUP_BITS).bitwiseOR(
        F.xxhash64(doc_id).bitwiseAND((1 << GROUP_BITS) - 1)
    )


@dataclass
class Bound:
    """A key with the exact bytes and rows below it."""

    key: int
    size: int
    rows: int


def _below(measured: DataFrame, candidates: list[int]) -> list[Bound]:
    """Counts for all candidate keys, in one pass over the rows."""
    keys = np.array(candidates, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(keys, batch.column("key").to_numpy(), side="right")
            size += np.bincount(at, batch.column("size").to_numpy(), len(size))
            rows += np.bincount(at, minlength=len(rows))
        at = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(size[at].astype(np.int64)), pa.array(rows[at])], ["at", "size", "n"])

    size, rows = np.zeros(len(keys) + 1, np.int64), np.zeros(len(keys) + 1, np.int64)
    counted = measured.mapInArrow(count, "at long, size long, n long").groupBy("at").agg(F.sum("size"), F.sum("n"))
    for at, s, n in counted.collect():  # one row per candidate at most
        size[at], rows[at] = s, n
    return [Bound(*b) for b in zip(candidates, np.cumsum(size).tolist(), np.cumsum(rows).tolist())]


def _candidates(low: int, high: int, n: int) -> list[int]:
    """Keys spread between two others, on borders of groups as long as these are apart."""
    keys = [low + (high - low) * i // (n + 1) for i in range(1, n + 1)]
    if high - low > 2 << GROUP_BITS:
        keys = [k >> GROUP_BITS << GROUP_BITS for k in keys]
    return [k for k in keys if low < k < high]


def find_dividers(measured: DataFrame, parts: int, per_shard: int) -> list[Bound]:
    """The keys (as bounds) that divide rows of ``key`` and ``size`` into ``parts``
    of near equal size; every ``per_shard``-th of them more exactly than the others."""
    size, rows = measured.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    wanted = [size * i / parts for i in range(1, parts)]
    allowed = [
        SHARD_TOLERANCE * size * per_shard / parts if i % per_shard == 0 else PART_TOLERANCE * size / parts
        for i in range(1, parts)
    ]
    low, high = [Bound(0, 0, 0)] * len(wanted), [Bound(1 << 63, size, rows)] * len(wanted)
    best = lambda i: min(low[i], high[i], key=lambda b: abs(b.size - wanted[i]))
    while True:
        open_ = [
            i
            for i in range(len(wanted))
            if abs(best(i).size - wanted[i]) > allowed[i] and high[i].rows - low[i].rows > 1 and high[i].key - low[i].key > 1
        ]
        if not open_:
            break
        each = max(4, CANDIDATES // len(open_))
        spans = {(low[i].key, high[i].key) for i in open_}
        keys = sorted({k for a, b in spans for k in _candidates(a, b, min(each * len(open_) // len(spans), 1 << 10))})
        found = _below(measured, keys)
        sizes = [b.size for b in found]
        for i in open_:
            at = int(np.searchsorted(sizes, wanted[i], side="right"))
            if at and found[at - 1].key > low[i].key:
                low[i] = found[at - 1]
            if at < len(found) and found[at].key < high[i].key:
                high[i] = found[at]
    return [Bound(0, 0, 0), *(best(i) for i in range(len(wanted)))]


def _part_of(keys: np.ndarray) -> Callable[[Column], Column]:
    @F.pandas_udf("int")
    def part(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(keys, key.to_numpy(), side="right") - 1)

    return part


def shard(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with size (bytes of the text and one), shard and slot, a gapless
    number within the shard; columns of these names in ``docs`` are replaced.

    Each shard is exchanged and sorted in several parts, about as many in all as
    the session has shuffle partitions."""
    spark = docs.sparkSession
    per_shard = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    keyed = docs.drop("size", "shard", "slot").withColumns({"size": size, "_key": shard_key(F.col("text"), F.col("doc_id"))})
    path = work_area(spark, "shard-sizes")
    keyed.select(F.col("_key").alias("key"), "size").write.parquet(path)
    dividers = find_dividers(spark.read.parquet(path), shards * per_shard, per_shard)
    before = [b.rows - dividers[i - i % per_shard].rows for i, b in enumerate(dividers)]
    base = spark.createDataFrame(list(enumerate(before)), "_part int, _base long")  # one row per part
    nth = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sorted_once = (
        keyed.withColumn("_part", _part_of(np.array([b.key for b in dividers], np.int64))("_key"))
        .repartitionById(len(dividers), "_part")
        .sortWithinPartitions("_key", "doc_id")
        .withColumn("_nth", nth)
    )
    placed = sorted_once.join(F.broadcast(base), "_part")
    return placed.withColumns(
        {"shard": F.floor(F.col("_part") / per_shard).cast("int"), "slot": F.col("_base") + F.col("_nth")}
    ).drop("_part", "_key", "_nth", "_base")


def shard_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, with size and checksum of its text."""
    placed = shard(read_table(spark, base_dir, "documents"))
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
