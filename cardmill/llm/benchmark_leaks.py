"""Documents that contain benchmark items, word for word or paraphrased.

1. Documents become sequences of term numbers.  The terms are the words of the
   benchmark; other words cannot speak for an item and keep only their place.
2. All documents' passages, weighted by TF-IDF, are the rows of a matrix.  A
   randomised singular value decomposition gives each term a vector: one pass
   adds up random projections of the passages per term, which are made
   orthonormal; a second one measures how the passages spread along them.
3. Windows of words are the sums of their terms' vectors, scaled so that no
   direction outweighs another.  Those with a high cosine to an item are candidates.
4. A candidate is a leak if its longest common subsequence with the item covers
   most of the item's words, or fewer but also the item's answer: its last
   sentence.

What is added up over tasks has one row per term and ``rank`` columns, so its size
follows the benchmark, never the documents.  A large benchmark goes in blocks.

Defined results: null or blank texts leak nothing and items without a word are
never found; a repeated row leaks as often as it occurs; a null id is kept as it is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm.words import BLANK, mix, pieces, split_words, text_bytes
from cardmill.session import work_area
from cardmill.sources.tables import read_table

Batches = Iterator[pa.RecordBatch]
#: Words end at blanks and at ASCII signs.
BREAKS = BLANK | np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])
ITEMS_AT_ONCE = 5_000
#: Terms in one of the blocks in which sums over tasks travel.
TERMS = 256
#: Tasks whose sums are added up first, before the sums of such groups.
TASKS = 1024


@dataclass(frozen=True)
class Search:
    """Sizes in words, shares in percent of an item's words."""

    passage: int = 64
    step: int = 16
    rank: int = 96
    cosine: float = 0.4
    verbatim: int = 70
    paraphrase: int = 60
    answer: int = 50


@dataclass(frozen=True)
class Item:
    """A benchmark item as term numbers; the last ``answer`` of them are its answer."""

    item_id: int
    terms: np.ndarray
    answer: int


def read_items(rows: list) -> tuple[np.ndarray, list[Item]]:
    """The sorted word hashes of a benchmark, and its items."""
    words = split_words(pa.array([r["text"] for r in rows], pa.string()), blank=BREAKS)
    last = pa.array([re.split(r"[.!?]\s+", (r["text"] or "").strip())[-1] for r in rows], pa.string())
    answer = np.diff(split_words(last, blank=BREAKS).first)
    vocabulary, terms = np.unique(words.hash, return_inverse=True)
    spans = zip(rows, words.first[:-1], words.first[1:], answer)
    return vocabulary, [Item(r["item_id"], terms[i:j], int(n)) for r, i, j, n in spans if j > i]


def _to_terms(vocabulary: np.ndarray) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            words = split_words(batch.column("text"), blank=BREAKS)
            at = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
            terms = np.where(vocabulary[at] == words.hash, at, -1).astype("<i4")
            offsets = pa.py_buffer((words.first * 4).astype(np.int32))
            packed = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, offsets, pa.py_buffer(terms)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("doc"), packed], ["doc_id", "doc", "terms"])

    return run


def _stretches(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms of a batch, the stretch of ``size`` words each lies in, and the
    number of the first stretch of each document (and of the end)."""
    data, at = text_bytes(batch.column("terms"))
    terms, at = np.frombuffer(data.tobytes(), "<i4"), at // 4
    first = np.concatenate([[0], np.cumsum(-(-np.diff(at) // size))])
    doc = np.repeat(np.arange(batch.num_rows), np.diff(at))
    return terms, first[doc] + (np.arange(len(terms)) - at[doc]) // size, first


def _sums(terms: np.ndarray, stretch: np.ndarray, vectors: np.ndarray, n: int) -> np.ndarray:
    """The sum of the vectors of each stretch's terms."""
    out = np.zeros((n, vectors.shape[1]), np.float32)
    begin = np.searchsorted(stretch, np.arange(n))
    place = np.arange(len(terms)) - begin[stretch]
    # Term by term for all stretches; a last vector of zeros stands for words without one.
    table = np.full((int(place.max(initial=-1)) + 1, n), len(vectors))
    table[place, stretch] = np.where(terms < 0, len(vectors), terms)
    padded = np.concatenate([vectors, np.zeros((1, vectors.shape[1]), vectors.dtype)])
    for column in table:
        out += padded[column]
    return out


def _added_up(rows: DataFrame, work: Callable[[Batches], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all tasks of the matrix that ``work`` makes of a task's rows."""

    def emit(batches: Batches) -> Batches:
        matrix = work(batches)
        blocks = [(i // TERMS, matrix[i : i + TERMS].tobytes()) for i in range(0, len(matrix), TERMS)]
        used = [b for b in blocks if any(b[1])]
        yield pa.RecordBatch.from_arrays([pa.array([b[0] for b in used], pa.int32()), pa.array([b[1] for b in used], pa.binary())], ["block", "part"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p.as_py(), np.float64) for p in group.column("part"))
        return pa.table({"block": group.column("block")[:1], "part": pa.array([total.tobytes()], pa.binary())})

    schema, out = "block int, part binary", np.zeros(shape)
    parts = rows.mapInArrow(emit, schema).withColumn("tasks", F.floor(F.spark_partition_id() / TASKS))
    sums = parts.groupBy("block", "tasks").applyInArrow(add, schema).groupBy("block").applyInArrow(add, schema)
    for block, part in sums.collect():
        out[block * TERMS : (block + 1) * TERMS] = np.frombuffer(part, np.float64).reshape(-1, shape[1])
    return out


def term_vectors(texts: DataFrame, n_terms: int, rule: Search) -> np.ndarray:
    """A vector per term from the randomised decomposition of all passages."""

    def sketch(batches: Batches) -> np.ndarray:
        out = np.zeros((n_terms, rule.rank + 2))
        for batch in pieces(batches, "terms"):
            terms, stretch, first = _stretches(batch, rule.passage)
            doc = np.repeat(batch.column("doc").to_numpy().view(np.uint64), np.diff(first))
            number = np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))
            seed = doc + mix(number.astype(np.uint64))
            known = terms >= 0
            terms, stretch = terms[known], stretch[known]
            # A random row of +1 and -1 for each passage.  As many sums as fit are taken at
            # once, as the digits of whole numbers to a base that no sum can exceed.
            base = 2.0 ** (int(np.bincount(terms, minlength=1).max()).bit_length() + 1)
            signs = [mix(seed + np.uint64(i)) for i in range(-(-rule.rank // 64))]
            per_number = max(1, int(52 // np.log2(base)))
            for k in range(0, rule.rank, per_number):
                digits = range(k, min(k + per_number, rule.rank))
                bits = [((signs[d // 64] >> np.uint64(d % 64)) & np.uint64(1)).astype(np.float64) * 2 - 1 for d in digits]
                total = np.bincount(terms, sum(b * base**i for i, b in enumerate(bits))[stretch], n_terms)
                for d in digits:
                    rest = np.rint(total / base)
                    out[:, d] += total - rest * base
                    total = rest
            out[:, -2] += np.bincount(np.unique(stretch * n_terms + terms) % n_terms, minlength=n_terms)
            out[0, -1] += first[-1]
        return out

    found = _added_up(texts, sketch, (n_terms, rule.rank + 2))
    weight = np.log((1 + found[0, -1]) / (1 + found[:, -2]))[:, None]  # inverse document frequency
    basis = np.linalg.qr(found[:, : rule.rank] * weight)[0]
    weighted = (basis * weight).astype(np.float32)

    def spread(batches: Batches) -> np.ndarray:
        out = np.zeros((weighted.shape[1], weighted.shape[1]))
        for batch in pieces(batches, "terms"):
            terms, stretch, first = _stretches(batch, rule.passage)
            rows = _sums(terms, stretch, weighted, int(first[-1]))
            out += rows.T @ rows
        return out

    squares, turn = np.linalg.eigh(_added_up(texts, spread, (weighted.shape[1], weighted.shape[1])))
    # As if ten more average passages lay along each direction: without them, one that
    # few passages take would be blown up.
    few = 10 * max(squares.sum(), 1e-9) / max(found[0, -1], 1)
    return (weighted @ (turn / np.sqrt(np.maximum(squares, 0) + few))).astype(np.float32)


def common_words(masks: dict[int, int], words: list[int]) -> int:
    """Bits: a longest common subsequence ends one match further at each zero bit."""
    row = -1
    for word in words:
        hit = row & masks.get(word, 0)
        row = (row + hit) | (row - hit)
    return row


def _lcs(terms: list[int], words: list[int]) -> int:
    masks: dict[int, int] = {}
    for i, term in enumerate(terms):
        masks[term] = masks.get(term, 0) | 1 << i
    return (~common_words(masks, words) & (1 << len(terms)) - 1).bit_count()


def _finder(items: list[Item], vectors: np.ndarray, rule: Search) -> Callable[[Batches], Batches]:
    # Items that need equally wide windows are searched together.
    groups: dict[int, list[Item]] = {}
    for item in items:
        groups.setdefault(-(-len(item.terms) // rule.step) + 1, []).append(item)
    unit = lambda m: m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-12)
    wanted = {w: unit(np.stack([vectors[i.terms].sum(axis=0) for i in group])) for w, group in groups.items()}
    # Which terms each item has; the last column is for words that no item has.
    has = {w: np.zeros((len(group), len(vectors) + 1), bool) for w, group in groups.items()}
    for w, group in groups.items():
        for row, item in zip(has[w], group):
            row[item.terms] = True

    def run(batches: Batches) -> Batches:
        for batch in pieces(batches, "terms"):
            terms, stretch, first = _stretches(batch, rule.step)
            n = int(first[-1])
            begins = np.searchsorted(stretch, np.arange(n + 1))
            doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
            sums = np.concatenate([_sums(terms, stretch, vectors, n), np.zeros((1, vectors.shape[1]), np.float32)])
            window, reached = np.zeros((n, vectors.shape[1]), np.float32), 0
            best: dict[tuple[int, int], tuple] = {}
            for width, group in sorted(groups.items()):
                for reached in range(reached, width):  # windows end with their document
                    at = np.arange(n) + reached
                    window += sums[np.where(at < first[1:][doc], at, n)]
                reached, end = width, np.minimum(np.arange(n) + width, first[1:][doc])
                length = np.maximum(np.sqrt(np.einsum("ij,ij->i", window, window)), 1e-12)
                products = window @ wanted[width].T
                near, which = np.nonzero(products >= rule.cosine * length[:, None])
                cosine = products[near, which] / length[near]
                # No subsequence is longer than the number of the window's words that the item has.
                size = begins[end[near]] - begins[near]
                at = np.repeat(begins[near] - np.cumsum(size) + size, size) + np.arange(size.sum())
                shared = np.add.reduceat(has[width][np.repeat(which, size), terms[at]], np.cumsum(size) - size, dtype=np.int64) if len(at) else size
                lengths = np.array([len(item.terms) for item in group])
                enough = 100 * shared >= min(rule.verbatim, rule.paraphrase) * lengths[which]
                for w, i, cosine in zip(near[enough].tolist(), which[enough].tolist(), cosine[enough].tolist()):
                    item, words = group[i], terms[begins[w] : begins[end[w]]].tolist()
                    share = 100 * _lcs(item.terms.tolist(), words) // len(item.terms)
                    if share < rule.paraphrase:
                        continue
                    answer = 100 * _lcs(item.terms[-item.answer :].tolist(), words) // item.answer if item.answer else 100
                    if share >= rule.verbatim or answer >= rule.answer:
                        start = int(begins[w] - begins[first[doc[w]]])
                        row = (share, answer, cosine, start, start + len(words), item.item_id)
                        best[int(doc[w]), id(item)] = max(row, best.get((int(doc[w]), id(item)), row))
            rows = [(d, *row) for (d, _), row in best.items()]
            d, share, answer, cosine, start, end, item_id = zip(*rows) if rows else [()] * 7
            at = pa.array(d, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(at),
                    batch.column("doc").take(at),
                    pa.array(item_id, pa.int64()),
                    pa.array(start, pa.int64()),
                    pa.array(end, pa.int64()),
                    pa.array(cosine, pa.float64()),
                    pa.array(share, pa.int64()),
                    pa.array(answer, pa.int64()),
                ],
                ["doc_id", "doc", "item_id", "start_word", "end_word", "cosine", "common_percent", "answer_percent"],
            )

    return run


LEAKS = (
    "doc_id long, doc long, item_id long, start_word long, end_word long, cosine double, "
    "common_percent long, answer_percent long"
)


def find_leaks(docs: DataFrame, benchmark: DataFrame, rule: Search = Search()) -> DataFrame:
    """One row per document and benchmark item found in it, with the best window.
    ``doc`` is the 64-bit hash of doc_id and text."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc"), F.lower("text").alias("text"))
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    leaks = spark.createDataFrame([], LEAKS)
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        vocabulary, items = read_items(part.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).collect())
        if not items:
            continue
        path = work_area(spark, "leaks")
        texts.mapInArrow(_to_terms(vocabulary), "doc_id long, doc long, terms binary").write.parquet(f"{path}/terms")
        terms = spark.read.parquet(f"{path}/terms")
        vectors = term_vectors(terms, len(vocabulary), rule)
        terms.mapInArrow(_finder(items, vectors, rule), LEAKS).write.parquet(f"{path}/leaks")
        leaks = leaks.unionByName(spark.read.parquet(f"{path}/leaks"))
    return leaks


def drop_leaks(docs: DataFrame, benchmark: DataFrame, rule: Search = Search()) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, unchanged."""
    leaks = find_leaks(docs, benchmark, rule).select(F.col("doc").alias("_doc")).distinct()
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["_doc"], "left_anti")


def benchmark_leak_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the documents table that contains a benchmark item."""
    docs, benchmark = (read_table(spark, base_dir, t) for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark).drop("doc")
