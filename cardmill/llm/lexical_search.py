"""Ranked lexical search: the documents that score highest for each of a set of texts.

A document is a sparse vector over the terms that the searched texts use; its score
is the inner product with the weights of a text's terms.  Tasks put their documents
in ball trees.  A ball's centre and radius bound the score of everything in it, so
each search opens the most promising ball first and stops when no ball left can hold
a better document.  Bounds are rounded up, and leaves are scored in whole numbers, so
the answer is exact.

How scores come about, all in 64-bit integers rounded down: N documents have a term,
L terms in all.  A term in df documents weighs floor(1000 ln((2N + 2) / (2 df + 1))).
In a document of n terms that has it tf times it counts 10^9 tf / (1000 tf + 8 m),
with m = 25 + 75 n N / L.  Terms that a searched text repeats count again.

Terms are runs of letters and digits; every character beyond ASCII is a letter.  Only
A to Z are lower-cased.  They are compared by 64-bit hashes.

Defined results: a null or empty text has no terms, finds nothing and is not found.
Repeated rows of either table are searched and found on their own.  Of equal scores
the smaller doc_id comes first, documents without one last.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.llm.best_lists import NONE, BestLists
from cardmill.llm.words import pieces, split_words
from cardmill.session import work_area
from cardmill.sources.tables import read_table

#: Searched texts that are sent to the tasks at once, about.
BLOCK_TEXTS = 1024
LEAF_DOCUMENTS = 64
#: Vector entries of one tree, at most (or one document).
TREE_ENTRIES = 1 << 21
NO_ID = np.iinfo(np.int64).max
BORDER = np.ones(256, dtype=bool)
BORDER[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False

Batches = Iterator[pa.RecordBatch]


class Vectors(NamedTuple):
    """Sparse vectors: those of row r have the entries from first[r] to first[r + 1]."""

    term: np.ndarray
    count: np.ndarray
    first: np.ndarray

    def rows(self, chosen: np.ndarray) -> Vectors:
        size = np.diff(self.first)[chosen]
        first = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(first[-1]) + np.repeat(self.first[chosen] - first[:-1], size)
        return Vectors(self.term[at], self.count[at], first)

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of each row, none of them empty, with a dense vector."""
        return np.add.reduceat(dense[self.term] * self.count, self.first[:-1])


def count_terms(texts: pa.Array, terms: np.ndarray) -> tuple[Vectors, np.ndarray]:
    """How often each text has each of ``terms`` (sorted hashes), and its number of terms."""
    words = split_words(texts, lower=True, blank=BORDER)
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    place = np.minimum(np.searchsorted(terms, words.hash), max(len(terms) - 1, 0))
    known = terms[place] == words.hash if len(terms) else np.zeros(len(place), bool)
    entry, count = np.unique(row[known] * max(len(terms), 1) + place[known], return_counts=True)
    row, term = np.divmod(entry, max(len(terms), 1))
    return Vectors(term, count, np.searchsorted(row, np.arange(len(texts) + 1))), np.diff(words.first)


def _count(shared) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            found, size = count_terms(batch.column("text"), shared.value)
            lists = [pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(v, pa.int32())) for v in (found.term, found.count)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), *lists], ["doc_id", "n", "terms", "counts"])

    return run


class BallTree:
    """Documents in balls, each split into two that lie apart.  Coordinates are
    a document's entries times ``scale``, one factor per term."""

    def __init__(self, documents: Vectors, scale: np.ndarray) -> None:
        scaled = documents._replace(count=documents.count * scale[documents.term])
        square = scaled._replace(count=scaled.count**2).dot(np.ones(len(scale)))
        order = np.arange(len(square))
        self.spans: list[tuple[int, int]] = []  # the places in ``order`` of each ball's documents
        self.parts: list[tuple[int, ...]] = []
        centres, radii = [], []

        def grow(start: int, end: int) -> int:
            chosen = order[start:end]
            inside, lengths = scaled.rows(chosen), square[chosen]

            def distances(point: np.ndarray) -> np.ndarray:
                """Squares, rounded up by more than cancellation can take from them."""
                return np.maximum(lengths - 2 * inside.dot(point) + point @ point, 0) + 1e-9 * (lengths + point @ point)

            def document(row: int) -> np.ndarray:
                point, at = np.zeros(len(scale)), slice(inside.first[row], inside.first[row + 1])
                point[inside.term[at]] = inside.count[at]
                return point

            centre = (np.bincount(inside.term, inside.count, len(scale)) / len(chosen)).astype(np.float32)
            apart, node = distances(centre.astype(np.float64)), len(self.spans)
            self.spans.append((start, end))
            self.parts.append(())
            centres.append(centre)
            radii.append(apart.max() ** 0.5)
            if end - start > LEAF_DOCUMENTS:
                from_one = distances(document(int(apart.argmax())))
                nearer = from_one - distances(document(int(from_one.argmax())))
                order[start:end] = chosen[np.argsort(nearer)]
                # Neither part gets less than an eighth, so that copies of one text are divided too.
                least = (end - start) // 8
                middle = start + min(max(int((nearer < 0).sum()), least), end - start - least)
                self.parts[node] = (grow(start, middle), grow(middle, end))
            return node

        grow(0, len(square))
        self.order, self.centres, self.radii, self.scale = order, np.array(centres), np.array(radii), scale
        self.documents = documents.rows(order)

    def search(self, terms: np.ndarray, weights: np.ndarray, needed: Callable[[], int], take: Callable[..., None]) -> None:
        """Hands ``take`` the documents and scores of leaves, the most promising first,
        until no ball left can hold a score of at least ``needed``."""
        scaled = weights / self.scale[terms]
        bounds = (self.centres[:, terms] @ scaled + self.radii * np.sqrt(scaled @ scaled)) * (1 + 1e-9) + 1
        dense = np.zeros(len(self.scale), np.int64)
        dense[terms] = weights
        agenda = [(-bounds[0], 0)]
        while agenda and -agenda[0][0] >= needed():
            _, node = heapq.heappop(agenda)
            for part in self.parts[node]:
                heapq.heappush(agenda, (-bounds[part], part))
            if not self.parts[node]:
                start, end = self.spans[node]
                first = self.documents.first[start : end + 1]
                entries = slice(first[0], first[-1])
                leaf = Vectors(self.documents.term[entries], self.documents.count[entries], first - first[0])
                take(self.order[start:end], leaf.dot(dense))


class Search(NamedTuple):
    """A block of searched texts, with what is known of all documents' terms."""

    number: np.ndarray
    texts: Vectors
    weight: np.ndarray
    documents: int
    terms: int

    def values(self, count: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What a term counts that a document of ``size`` terms has ``count`` times."""
        return 1_000_000_000 * count // (1000 * count + 8 * (25 + 75 * size * self.documents // self.terms))


def _vectors(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray, Vectors]]:
    """doc_id, number of terms and counts of documents, in lots that fit in memory."""
    for batch in batches:
        terms, counts = batch.column("terms"), batch.column("counts")
        first = terms.offsets.to_numpy().astype(np.int64)
        row = 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(first, first[row] + TREE_ENTRIES, "right")) - 1)
            at = slice(first[row], first[stop])
            vectors = Vectors(*(v.values.to_numpy()[at].astype(np.int64) for v in (terms, counts)), first[row : stop + 1] - first[row])
            yield *(batch.column(c).slice(row, stop - row).fill_null(NO_ID).to_numpy() for c in ("doc_id", "n")), vectors
            row = stop


def _search(shared, size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        search: Search = shared.value
        best = BestLists(len(search.number), size)
        for doc_id, n, found in _vectors(batches):
            tree = BallTree(found._replace(count=search.values(found.count, np.repeat(n, np.diff(found.first)))), np.sqrt(search.weight))
            for i in range(len(search.number)):
                at = slice(search.texts.first[i], search.texts.first[i + 1])
                terms = search.texts.term[at]

                def take(rows: np.ndarray, scores: np.ndarray) -> None:
                    good = scores >= max(best.last[i], 1)
                    best.add(np.full(good.sum(), i), scores[good], doc_id[rows[good]])

                tree.search(terms, search.texts.count[at] * search.weight[terms], lambda: max(best.last[i], 1), take)
        i, j = np.nonzero(best.score != NONE)
        yield pa.RecordBatch.from_pydict({"number": search.number[i], "doc_id": best.id[i, j], "score": best.score[i, j]})

    return run


def ranked_search(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``size`` best documents with a score
    above 0 for each row of ``items`` (item_id, text)."""
    spark, table = docs.sparkSession, work_area(docs.sparkSession, "lexical_search")
    items.select("item_id", "text").withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{table}/items")
    items = spark.read.parquet(f"{table}/items")
    blocks = -(-items.count() // BLOCK_TEXTS) or 1
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == b).select("number", "text").toArrow().combine_chunks()
        number, texts = block.column("number").to_numpy(), pa.concat_arrays([*block.column("text").chunks, pa.array([], pa.string())])
        terms = np.unique(split_words(texts, lower=True, blank=BORDER).hash)
        shared = spark.sparkContext.broadcast(terms)
        counted = "doc_id long, n long, terms array<int>, counts array<int>"
        docs.mapInArrow(_count(shared), counted).where("n > 0").write.parquet(f"{table}/vectors/{b}")
        vectors = spark.read.parquet(f"{table}/vectors/{b}")
        total = vectors.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
        frequency = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row per searched term
        df = np.zeros(len(terms))
        df[frequency.column("term").to_numpy()] = frequency.column("count").to_numpy()
        weight = np.floor(1000 * np.log((2 * total["documents"] + 2) / (2 * df + 1))).astype(np.int64)
        search = Search(number, count_terms(texts, terms)[0], weight, total["documents"], total["terms"])
        found = vectors.where(F.size("terms") > 0).mapInArrow(_search(spark.sparkContext.broadcast(search), size), "number long, doc_id long, score long")
        order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
        best.write.parquet(f"{table}/found/{b}")
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id")
    found = spark.read.parquet(*(f"{table}/found/{b}" for b in range(blocks)))
    return found.join(items.select("number", "item_id"), "number").select("item_id", "rank", doc_id, "score")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
