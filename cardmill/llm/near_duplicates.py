"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document is the set of its distinct shingles (runs of ``shingle`` words, A to
Z in lower case).  One hash function orders all shingles; the ``keep`` smallest
of a set are its sketch.

1. Equal sets are merged first, so any number of copies counts as one document.
2. The smallest ``index`` values of each sketch go into inverted lists, rarest
   values first and only as many as two documents at the required similarity
   must share one of.  Common passages therefore fill no lists.
3. In each list every document is compared with its most typical one, the head.
   The union of two sketches estimates the similarity and drops clear misses;
   the whole sets decide the rest.
4. Documents that this leaves outside the main component of a head's lists are
   compared with all documents of those lists, in blocks of bounded size.
   Links inside a component are not spelled out.

Two documents at the limit share fewer than ``need`` of ``index`` values with a
probability below one in a million.

Defined results: a text without words is linked with nothing; one with fewer
words than a shingle is a set of one; rows with the same id are one document,
linked through any of them; a row without id is linked with nothing and kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm.words import mix, pieces, split_words, windows
from cardmill.operators.components import connected_components
from cardmill.session import work_area
from cardmill.sources.tables import read_table

#: Shingles in a block of documents, and columns compared at once.
BLOCK = 1 << 18
COLUMNS = 1024


@dataclass(frozen=True)
class Near:
    """What counts as near: ``percent`` of the union of two shingle sets."""

    shingle: int = 5
    percent: int = 80
    keep: int = 64
    index: int = 16
    need: int = 4
    slack: int = 30


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, as positive 64-bit values."""
    words = split_words(batch.column("text"), lower=True)
    whole, inside = windows(words, size)
    short = {k: windows(words, k)[0] for k in range(1, size)}
    for first, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        n = stop - first
        if n >= size:
            yield np.unique(whole[first : stop - size + 1] >> np.uint64(1))
        else:
            yield (mix(short[n][first : first + 1] + np.uint64(n)) if n else whole[:0]) >> np.uint64(1)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int64)))


def _sketcher(near: Near) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = list(shingle_sets(batch, near.shingle))
            digest = lambda salt: pa.array(
                np.array([mix(s + np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.array([len(s) for s in sets], np.int64)),
                    digest(1),
                    digest(1 << 63),
                    _lists([s[: near.keep] for s in sets]),
                ],
                ["doc_id", "n", "d1", "d2", "sketch"],
            )

    return run


def _whole_sets(near: Near) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = _lists(list(shingle_sets(batch, near.shingle)))
            columns = [batch.column("doc_id"), batch.column("is_head"), sets]
            yield pa.RecordBatch.from_arrays(columns, ["id", "is_head", "shingles"])

    return run


def _postings(sets: DataFrame, near: Near) -> DataFrame:
    """value, id, n, typical: the inverted lists.  ``typical`` is how often a
    document's values occur in others: of many edited copies, the unedited text
    has most in common with the rest."""
    values = sets.select("id", "n", F.explode(F.slice("sketch", 1, near.index)).alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    held = F.least(F.col("n"), F.lit(near.index))
    need = F.least(F.lit(near.need), F.ceil(held * near.percent / 100))
    # Values no other document has come first in the order and take up places.
    places = held - need + 1 - (held - F.size("common"))
    return (
        values.join(shared, "value")
        .groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("common"), F.sum("df").alias("typical"))
        .where(places > 0)
        .select("id", "n", "typical", F.explode(F.slice("common", F.lit(1), places.cast("int"))).alias("v"))
        .select(F.col("v")["value"].alias("value"), "id", "n", "typical")
    )


def _similar_size(n: str, m: str, near: Near) -> Column:
    return (F.col(n) * 100 >= F.col(m) * near.percent) & (F.col(m) * 100 >= F.col(n) * near.percent)


def _with_sets(pairs: DataFrame, whole: DataFrame, column: str) -> DataFrame:
    """Adds the ``column`` of both documents of each pair, as s_head and s_id."""
    side = lambda of, name: of.select(F.col("id").alias(name), F.col(column).alias(f"s_{name}"))
    return pairs.join(side(whole.where("is_head"), "head"), "head").join(side(whole, "id"), "id")


def _likely(pairs: DataFrame, whole: DataFrame, near: Near) -> DataFrame:
    """The pairs (head, id) that may be near by the smallest values of their union."""
    both = F.array_intersect("s_head", "s_id")
    union = F.slice(F.sort_array(F.array_union("s_head", "s_id")), 1, near.keep)
    likely = F.size(F.array_intersect(union, both)) * 100 >= F.size(union) * (near.percent - near.slack)
    similar = pairs.where(_similar_size("n_head", "n", near))
    return _with_sets(similar, whole, "sketch").where(likely).select("head", "id")


def _confirmed(pairs: DataFrame, whole: DataFrame, near: Near) -> DataFrame:
    """The pairs whose full shingle sets are near, as links (a, b)."""
    shared = F.size(F.array_intersect("s_head", "s_id"))
    near_enough = 100 * shared >= near.percent * (F.size("s_head") + F.size("s_id") - shared)
    return _with_sets(pairs, whole, "shingles").where(near_enough).select(F.col("head").alias("a"), F.col("id").alias("b"))


def _overlaps(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Sizes of the intersections of all sets of one side with all of the other."""

    def entries(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = t.column("shingles").combine_chunks()
        return sets.flatten().to_numpy(), np.repeat(np.arange(len(t)), sets.value_lengths().to_numpy())

    (lv, lr), (rv, rr) = entries(left), entries(right)
    shared = np.intersect1d(lv, rv)
    out = np.zeros((len(left), len(right)), np.float32)

    def column(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(shared, values)
        hit = np.flatnonzero(shared[np.minimum(at, len(shared) - 1)] == values) if len(shared) else at[:0]
        order = hit[np.argsort(at[hit], kind="stable")]
        return at[order], rows[order]

    (lc, lr), (rc, rr) = column(lv, lr), column(rv, rr)
    for low in range(0, len(shared), COLUMNS):
        dense = []
        for c, r, n in ((lc, lr, len(left)), (rc, rr, len(right))):
            i, j = np.searchsorted(c, [low, low + COLUMNS])
            part = np.zeros((n, COLUMNS), np.float32)
            part[r[i:j], c[i:j] - low] = 1
            dense.append(part)
        out += dense[0] @ dense[1].T
    return out


def _compare_blocks(near: Near) -> Callable[[pa.Table], pa.Table]:
    """Links between the two blocks of a group, without those inside a component."""

    def run(group: pa.Table) -> pa.Table:
        left, right = (group.filter(pc.equal(group.column("side"), s)) for s in (0, 1))
        shared = _overlaps(left, right)
        of = lambda t, c: t.column(c).to_numpy()
        union = of(left, "n")[:, None] + of(right, "n")[None, :] - shared
        apart = of(left, "part")[:, None] != of(right, "part")[None, :]
        i, j = np.nonzero((100 * shared >= near.percent * union) & apart)
        return pa.table({"a": of(left, "id")[i], "b": of(right, "id")[j]})

    return run


def _links_between_parts(members: DataFrame, whole: DataFrame, near: Near) -> DataFrame:
    """Links between members of one head that are in different components.

    ``members`` has head, id and part.  Members outside the head's largest part
    meet all members, block by block; a block holds about BLOCK shingles.  Only
    links leave a task, never the pairs compared.
    """
    weight = F.greatest("n", F.lit(64))
    sized = members.join(whole.select("id", F.size("shingles").cast("long").alias("n")), "id")
    parts = sized.groupBy("head", "part").agg(F.count("*").alias("docs"), F.sum(weight).alias("w"))
    heads = (
        parts.groupBy("head")
        .agg(F.max_by("part", F.struct("docs", "part")).alias("main"), F.sum("w").alias("all"), F.max_by("w", F.struct("docs", "part")).alias("main_w"))
        .where(F.col("all") > F.col("main_w"))
        .select(
            "head",
            "main",
            F.ceil((F.col("all") - F.col("main_w")) / BLOCK).cast("int").alias("lefts"),
            F.ceil(F.col("all") / BLOCK).cast("int").alias("rights"),
        )
    )
    # As a table its size is known: members stay in place while it is small enough to
    # broadcast, and the members of a busy head don't meet in one task.
    spark, path = members.sparkSession, work_area(members.sparkSession, "near-heads")
    heads.write.parquet(path)
    rows = sized.join(spark.read.parquet(path), "head").withColumn("hash", F.xxhash64("id"))
    block = lambda n: F.pmod("hash", F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = rows.where("part <> main").select("head", "id", "part", "n", F.lit(0).alias("side"), block("lefts").alias("i"), every("rights").alias("j"))
    right = rows.select("head", "id", "part", "n", F.lit(1).alias("side"), every("lefts").alias("i"), block("rights").alias("j"))
    filled = left.unionByName(right).join(whole.select("id", "shingles"), "id")
    return filled.groupBy("head", "i", "j").applyInArrow(_compare_blocks(near), "a long, b long")


def near_duplicates(docs: DataFrame, near: Near = Near()) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest id reachable) and kept, per row."""
    spark = docs.sparkSession
    table = work_area(spark, "near")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _sketcher(near), "doc_id long, n long, d1 long, d2 long, sketch array<long>"
    ).write.parquet(f"{table}/sketches")
    rows = spark.read.parquet(f"{table}/sketches")
    same = rows.where("n > 0 and doc_id is not null").groupBy("d1", "d2", "n").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")
    )
    same.write.parquet(f"{table}/same")
    same = spark.read.parquet(f"{table}/same")
    _postings(same, near).write.parquet(f"{table}/postings")
    lists = spark.read.parquet(f"{table}/postings")
    head = lists.groupBy("value").agg(F.max_by(F.struct("id", "n"), F.struct("typical", -F.col("id"))).alias("h"))
    lists.join(head, "value").where(F.col("h.id") != F.col("id")).select(
        F.col("h.id").alias("head"), F.col("h.n").alias("n_head"), "id", "n"
    ).distinct().write.parquet(f"{table}/members")
    members = spark.read.parquet(f"{table}/members")

    role = lambda c: F.struct(F.col(c).alias("doc_id"), F.lit(c == "head").alias("is_head"))
    roles = members.select(F.inline(F.array(role("head"), role("id"))))
    # As a table its size is known: the texts stay in place while it is small enough to broadcast.
    roles.groupBy("doc_id").agg(F.max("is_head").alias("is_head")).write.parquet(f"{table}/roles")
    docs.select(F.col("doc_id").cast("long"), "text").join(spark.read.parquet(f"{table}/roles"), "doc_id").mapInArrow(
        _whole_sets(near), "id long, is_head boolean, shingles array<long>"
    ).withColumn("sketch", F.slice("shingles", 1, near.keep)).write.parquet(f"{table}/whole")
    whole = spark.read.parquet(f"{table}/whole")

    _likely(members, whole, near).write.parquet(f"{table}/likely")
    _confirmed(spark.read.parquet(f"{table}/likely"), whole, near).write.parquet(f"{table}/links/round=1")
    labels = connected_components(spark.read.parquet(f"{table}/links")).withColumnRenamed("node", "id")
    everyone = members.select("head", "id").unionByName(members.select("head", F.col("head").alias("id")).distinct())
    placed = everyone.join(labels, "id", "left").select("head", "id", F.coalesce("component", "id").alias("part"))
    _links_between_parts(placed, whole, near).write.parquet(f"{table}/links/round=2")
    labels = connected_components(spark.read.parquet(f"{table}/links"))

    copies = same.where("copies > 1").select("d1", "d2", "n", "id")
    component = F.coalesce("component", "id", "doc_id")
    return (
        rows.drop("sketch")
        .join(copies, ["d1", "d2", "n"], "left")
        .withColumn("node", F.when(F.col("doc_id").isNotNull(), F.coalesce("id", "doc_id")))
        .join(labels, "node", "left")
        .select(
            "doc_id",
            F.col("n").alias("n_shingles"),
            F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
            F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def keep_one_of_each(docs: DataFrame, near: Near = Near()) -> DataFrame:
    """The rows of ``docs`` without those near to a document with a smaller id."""
    dropped = near_duplicates(docs, near).where("not kept").select(F.col("doc_id").alias("_id"))
    return docs.join(dropped, docs["doc_id"] == dropped["_id"], "left_anti")


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class of every document, by four-word shingles."""
    return near_duplicates(read_table(spark, base_dir, "documents"), Near(shingle=4))
