"""Hard negatives for embeddings: rows of another label that score nearly as high as
an anchor's own positives.

Anchors are clustered by direction.  For each cluster, the rows of an Arrow batch are
sorted once by how high a row could score with any of its anchors: the row's length
times the cosine of its angle to the centre, less the widest angle of a member.
Every anchor walks this shared list and leaves it as soon as no row further down can
reach its answer.  Scores are inner products of integers, each component times 256
and rounded down, so that results do not depend on the order of additions.

The anchors are sent to the tasks in blocks of bounded size; each block is compared
with all rows.  First the positives are found, then the negatives, whose scores must
lie between two shares of a positive's.

Defined results: rows without vec_id, label or vector, or with a component that is
null or not finite, take no part.  Missing last components count as zero.  Rows that
repeat a vec_id take places of their own; of anchors that do, the one with the lowest
label (then vector) counts.  Equal scores go by the smaller vec_id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.best_lists import NONE, BestLists
from cardmill.session import work_area

SCALE = 256
#: Anchors that are sent to the tasks at once, about.
BLOCK_ANCHORS = 8192
FOUND = "anchor_id long, nth int, positive_id long, positive_score long, score long, vec_id long"

Batches = Iterator[pa.RecordBatch]


class Rows:
    """Rows that take part: ids, labels, integer vectors, their lengths and directions."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, width: int | None = None) -> None:
        table = pa.Table.from_batches([batch]) if isinstance(batch, pa.RecordBatch) else batch
        table = table.select(["vec_id", "label", "embedding"]).drop_null().combine_chunks()
        lists = [chunk for chunk in table.column("embedding").chunks if len(chunk)]
        flat = [(chunk.flatten().to_numpy(zero_copy_only=False).astype(np.float64), chunk.value_lengths().to_numpy()) for chunk in lists]
        values, sizes = (np.concatenate(parts) for parts in zip(*flat)) if flat else (np.zeros(0), np.zeros(0, np.int64))
        row = np.repeat(np.arange(len(sizes)), sizes)
        column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        use = np.ones(len(sizes), bool)
        use[row[~np.isfinite(values)]] = False
        width = width or int(sizes.max(initial=1))
        inside = use[row] & (column < width)
        vectors = np.zeros((len(sizes), width))
        vectors[row[inside], column[inside]] = np.floor(SCALE * values[inside])
        self.vector = vectors[use]
        self.id, self.label = (table.column(c).to_numpy().astype(np.int64)[use] for c in ("vec_id", "label"))
        self.length = np.sqrt((self.vector**2).sum(axis=1))
        self.direction = self.vector / np.maximum(self.length, 1)[:, None]


class Anchors(Rows):
    """A block of anchors, clustered by direction."""

    def __init__(self, table: pa.Table, rounds: int = 8) -> None:
        super().__init__(table)
        count = int(np.sqrt(len(self.id))) + 1
        centre = self.direction[np.arange(count) * len(self.id) // count] if len(self.id) else self.direction
        for _ in range(rounds if len(self.id) else 0):
            nearest = (self.direction @ centre.T).argmax(axis=1)
            total = np.zeros_like(centre)
            np.add.at(total, nearest, self.direction)
            size = np.sqrt((total**2).sum(axis=1))[:, None]
            centre = np.where(size > 0, total / np.maximum(size, 1e-9), centre)
        self.centre = centre
        angle = np.arccos(np.clip(self.direction @ centre.T, -1, 1))
        self.members = [np.flatnonzero(angle.argmin(axis=1) == c) for c in range(len(centre))] if len(self.id) else []
        self.spread = [angle[m, c].max(initial=0) for c, m in enumerate(self.members)]


def inner_products(anchors: np.ndarray, rows: np.ndarray, largest: float) -> np.ndarray:
    """Exact scores; ``largest`` is a bound of them, which decides the kind of number."""
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return (anchors.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def walk(anchors: Anchors, rows: Rows, needed: Callable[[], np.ndarray], take: Callable[..., None]) -> None:
    """Hands ``take`` the scores of anchors and rows, cluster by cluster along its
    list, without anchors that no row from there on can give the score ``needed``."""
    angle = np.arccos(np.clip(rows.direction @ anchors.centre.T, -1, 1))
    for c, members in enumerate(anchors.members):
        bound = rows.length * np.cos(np.maximum(angle[:, c] - anchors.spread[c], 0))
        order, at, step = np.argsort(-bound), 0, 256
        while at < len(order):
            part = order[at : at + step]
            length = anchors.length[members]
            # The slack covers rounding errors of angles and lengths.
            reach = length * bound[part[0]] + 1e-6 * length * rows.length[order[at:]].max() + 1
            members = members[reach >= needed()[members]]
            if not len(members):
                break
            largest = anchors.length[members].max() * rows.length[part].max() + 1
            take(members, part, inner_products(anchors.vector[members], rows.vector[part], largest))
            at, step = at + step, min(2 * step, 4096)


def _positives(shared, size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        anchors: Anchors = shared.value
        best = BestLists(len(anchors.id), size)
        for batch in batches:
            rows = Rows(batch, anchors.vector.shape[1])

            def take(members: np.ndarray, part: np.ndarray, scores: np.ndarray) -> None:
                fits = (rows.label[part] == anchors.label[members, None]) & (rows.id[part] != anchors.id[members, None])
                i, j = np.nonzero(fits & (scores >= best.last[members, None]))
                best.add(members[i], scores[i, j], rows.id[part[j]])

            walk(anchors, rows, lambda: best.last, take)
        i, j = np.nonzero(best.score != NONE)
        yield pa.RecordBatch.from_pydict({"anchor_id": anchors.id[i], "score": best.score[i, j], "vec_id": best.id[i, j]})

    return run


def _negatives(shared, size: int, low: int, high: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        anchors, nth, positive_id, positive = shared.value  # the last three by anchor and place of the positive
        places = positive.shape[1]
        missing = positive == NONE
        least = np.where(missing, 0, -(-low * positive // 100))
        most = np.where(missing, -1, high * positive // 100)
        best = BestLists(positive.size, size)
        # A band without scores needs nothing.
        floors = lambda: np.where(least > most, np.iinfo(np.int64).max, np.maximum(least, best.last.reshape(positive.shape)))
        for batch in batches:
            rows = Rows(batch, anchors.vector.shape[1])

            def take(members: np.ndarray, part: np.ndarray, scores: np.ndarray) -> None:
                scores = np.where(rows.label[part] == anchors.label[members, None], NONE, scores)
                floor = floors()[members]
                for place in range(places):
                    i, j = np.nonzero((scores >= floor[:, place, None]) & (scores <= most[members, place, None]))
                    best.add(members[i] * places + place, scores[i, j], rows.id[part[j]])

            walk(anchors, rows, lambda: floors().min(axis=1), take)
        i, j = np.nonzero(best.score != NONE)
        found = [anchors.id[i // places], nth.ravel()[i], positive_id.ravel()[i], positive.ravel()[i], best.score[i, j], best.id[i, j]]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in found], names=[c.split()[0] for c in FOUND.split(", ")])

    return run


def _with_positives(anchors: Anchors, found: pa.Table, size: int) -> tuple[Anchors, np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(anchors.id)
    anchor_id, nth, row_id, score = (found.column(c).to_numpy() for c in ("anchor_id", "nth", "vec_id", "score"))
    at = order[np.searchsorted(anchors.id, anchor_id, sorter=order)], nth - 1
    ids, scores = np.zeros((len(anchors.id), size), np.int64), np.full((len(anchors.id), size), NONE)
    ids[at], scores[at] = row_id, score
    return anchors, np.tile(np.arange(1, size + 1, dtype=np.int32), (len(anchors.id), 1)), ids, scores


def _best(found: DataFrame, keys: list[str], size: int, rank: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= size)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels with ``low`` to ``high`` percent of the
    positive's score.  Both tables have vec_id, label and embedding."""
    spark, columns = rows.sparkSession, ["vec_id", "label", "embedding"]
    rows, table = rows.select(*columns), work_area(spark, "hard_negatives")
    first = anchors.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a"))
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    first.select("vec_id", "a.label", "a.embedding", block).write.parquet(f"{table}/anchors")
    for b in range(blocks):
        members = Anchors(spark.read.parquet(f"{table}/anchors").where(F.col("block") == b).select(*columns).toArrow())
        shared = spark.sparkContext.broadcast(members)
        found = rows.mapInArrow(_positives(shared, positives), "anchor_id long, score long, vec_id long")
        best = _best(found, ["anchor_id"], positives, "nth").toArrow()  # a few rows for each anchor of the block
        shared = spark.sparkContext.broadcast(_with_positives(members, best, positives))
        found = rows.mapInArrow(_negatives(shared, negatives, low, high), FOUND)
        _best(found, ["anchor_id", "nth"], negatives, "rank").write.parquet(f"{table}/found/block={b}")
    return spark.read.parquet(f"{table}/found").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
