"""Removal of passages that occur more than once anywhere in the documents.

A window is ``size`` consecutive words.  Every word covered by a window whose
word sequence also starts anywhere else, in the same document or another, is
removed.

Documents cannot all be searched against an index of all documents, so the
windows are dealt to shards by content: the smallest hash among the ``anchor``-
word sequences inside a window decides.  Equal windows thus meet in one shard,
and neighbouring windows mostly share their anchor and travel as one span.

1. Spans whose anchor occurs once and that hold no window twice cannot repeat
   and are left out.
2. The others are reduced to distinct spans, marked if they occur twice.
3. Each shard builds a compressed FM-index of its spans and streams them through
   it: backward search reports the windows that occur again.  Spans of an anchor
   with very many different ones, as a passage quoted everywhere has, would not
   fit one shard.  Their windows are counted by hash instead, which needs no
   task to hold all copies.
4. The reported windows go back to their documents, which drop those words.

Defined results: a null text has no words; repeated rows count as occurrences
of each other; rows equal in id and text are treated alike.  Words are compared
by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm.fm_index import repeated_windows
from cardmill.llm.words import pieces, span_hashes, split_words, windows
from cardmill.session import work_area
from cardmill.sources.tables import read_table

#: Words in a shard's index, and different spans of an anchor that one shard takes.
SHARD_WORDS = 1 << 18
ANCHOR_SPANS = 1 << 11


@dataclass(frozen=True)
class Passage:
    size: int = 35
    anchor: int = 12


Batches = Iterator[pa.RecordBatch]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _spans(rule: Passage) -> Callable[[Batches], Batches]:
    """doc, at, count, anchor, span: runs of windows that share their anchor, and
    whether a window repeats within the run."""

    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            whole, inside = windows(words, rule.size)
            at = np.flatnonzero(inside)
            low, width = windows(words, rule.anchor)[0], 1
            inner = rule.size - rule.anchor + 1
            while width < inner:  # smallest of a growing number of neighbours
                step = min(width, inner - width)
                low, width = np.minimum(low[:-step], low[step:]), width + step
            if not len(at):
                continue
            anchor = low[at]
            new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(at) > 1)])
            text = np.searchsorted(words.first, at, side="right") - 1
            new[1:] |= text[1:] != text[:-1]
            head = np.flatnonzero(new)
            count = np.diff(np.append(head, len(at)))
            order, run_of = np.argsort(whole[at], kind="stable"), np.cumsum(new) - 1
            equal = whole[at][order][1:] == whole[at][order][:-1]
            repeats = np.zeros(len(head), bool)
            repeats[run_of[order[1:]][equal & (run_of[order][1:] == run_of[order][:-1])]] = True
            start = at[head]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc").take(pa.array(text[head])),
                    pa.array((start - words.first[text[head]]).astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                    _signed(anchor[head]),
                    _signed(span_hashes(words.hash, start, start + count + rule.size - 1)),
                    pa.array(repeats),
                ],
                ["doc", "at", "count", "anchor", "span", "repeats"],
            )

    return run


def _fill(rule: Passage, shards: int) -> Callable[[Batches], Batches]:
    """Cuts the wanted spans out of their documents, with the shard of each."""

    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            text, (at, count, anchor, span, twice) = _wanted(batch)
            start, length = words.first[text] + at, count + rule.size - 1
            ends = np.cumsum(length)
            source = np.repeat(start - (ends - length), length) + np.arange(int(ends[-1]) if len(ends) else 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor % shards),
                    pa.array(anchor),
                    pa.array(span),
                    pa.array(twice.astype(bool)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), _signed(words.hash[source])),
                ],
                ["shard", "anchor", "span", "twice", "words"],
            )

    return run


def _wanted(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """For the spans listed with each text: the row of the text, and their fields."""
    wanted = batch.column("spans")
    text = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
    return text, [f.to_numpy(zero_copy_only=False) for f in wanted.flatten().flatten()]


def _window_hashes(rule: Passage) -> Callable[[Batches], Batches]:
    """The wanted spans with the hashes of their windows."""

    def run(batches: Batches) -> Batches:
        for batch in pieces(batches):
            words = split_words(batch.column("text"))
            text, (at, count, anchor, span, twice) = _wanted(batch)
            ends = np.cumsum(count)
            source = np.repeat(words.first[text] + at - (ends - count), count) + np.arange(int(ends[-1]) if len(ends) else 0)
            hashes = _signed(windows(words, rule.size)[0][source])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor),
                    pa.array(span),
                    pa.array(twice.astype(bool)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), hashes),
                ],
                ["anchor", "span", "twice", "windows"],
            )

    return run


def _search(rule: Passage) -> Callable[[pa.Table], pa.Table]:
    """Runs of repeated windows within the spans of one shard."""

    def run(shard: pa.Table) -> pa.Table:
        words = shard.column("words").combine_chunks()
        lengths = words.value_lengths().to_numpy().astype(np.int64)
        twice = shard.column("twice").to_numpy()
        marks = repeated_windows(words.flatten().to_numpy(), lengths, twice, rule.size)
        edges = np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))
        low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        first = np.cumsum(lengths) - lengths
        row = np.searchsorted(first, low, side="right") - 1
        found = shard.select(["anchor", "span"]).take(pa.array(row))
        return found.append_column("low", pa.array((low - first[row]).astype(np.int32))).append_column(
            "high", pa.array((high - first[row] + rule.size - 1).astype(np.int32))
        )

    return run


def _remove(batches: Batches) -> Batches:
    """n_words, n_removed and the kept words joined by one space."""
    for batch in pieces(batches):
        texts, drops = batch.column("text"), batch.column("drop").to_pylist()
        total, gone, kept = [], [], []
        for text, drop in zip(texts, drops):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            left = words
            if drop:
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, [d["low"] for d in drop], 1)
                np.add.at(cover, [d["high"] for d in drop], -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
            gone.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def _counted(spans: DataFrame, rule: Passage) -> DataFrame:
    """anchor, span, low, high of the windows that occur again in ``spans``.  Equal
    windows have the same anchor, so none lies outside the spans of its anchor."""
    each = spans.select("anchor", "span", "twice", F.posexplode("windows").alias("low", "window"))
    again = each.groupBy("window").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice")
    # As a table its size is known, so that Spark can send it to the spans instead of
    # bringing all copies of a busy window together.
    spark, path = spans.sparkSession, work_area(spans.sparkSession, "repeated-windows")
    again.select("window").write.parquet(path)
    return each.join(spark.read.parquet(path), "window", "left_semi").select(
        "anchor", "span", "low", (F.col("low") + rule.size).alias("high")
    )


def find_repeated_passages(docs: DataFrame, rule: Passage = Passage()) -> DataFrame:
    """doc, low, high: ranges of words (end exclusive) covered by repeated
    windows; ``doc`` is the 64-bit hash of doc_id and text."""
    spark, table = docs.sparkSession, work_area(docs.sparkSession, "passages")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc"), "text").where("text is not null")
    spans = texts.mapInArrow(_spans(rule), "doc long, at int, count int, anchor long, span long, repeats boolean")
    shared = spans.groupBy("anchor").agg(F.count("*").alias("n"), F.max("repeats").alias("r")).where("n > 1 or r").select("anchor")
    spans.drop("repeats").join(shared, "anchor").write.parquet(f"{table}/places")
    places = spark.read.parquet(f"{table}/places")

    distinct = places.groupBy("anchor", "span").agg(
        F.min(F.struct("doc", "at", "count")).alias("place"), (F.count("*") > 1).alias("twice")
    )
    distinct.write.parquet(f"{table}/distinct")
    distinct = spark.read.parquet(f"{table}/distinct")
    distinct.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > ANCHOR_SPANS).select("anchor").write.parquet(
        f"{table}/busy"
    )
    busy = spark.read.parquet(f"{table}/busy")

    def with_texts(spans: DataFrame) -> DataFrame:
        span = F.struct("place.at", "place.count", "anchor", "span", "twice")
        by_doc = spans.groupBy(F.col("place.doc").alias("doc")).agg(F.collect_list(span).alias("spans"))
        return texts.join(by_doc, "doc").select("text", "spans")

    words = distinct.agg(F.sum(F.col("place.count") + rule.size)).first()[0] or 0
    filled = with_texts(distinct.join(busy, "anchor", "left_anti")).mapInArrow(
        _fill(rule, words // SHARD_WORDS + 1), "shard long, anchor long, span long, twice boolean, words array<long>"
    )
    filled.groupBy("shard").applyInArrow(_search(rule), "anchor long, span long, low int, high int").write.parquet(
        f"{table}/found"
    )
    if not busy.isEmpty():
        with_texts(distinct.join(busy, "anchor", "left_semi")).mapInArrow(
            _window_hashes(rule), "anchor long, span long, twice boolean, windows array<long>"
        ).write.parquet(f"{table}/windows")
        _counted(spark.read.parquet(f"{table}/windows"), rule).write.mode("append").parquet(f"{table}/found")
    found = spark.read.parquet(f"{table}/found")
    return places.join(found, ["anchor", "span"]).select(
        "doc", (F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high")
    )


def remove_repeated_passages(docs: DataFrame, rule: Passage = Passage()) -> DataFrame:
    """doc_id, n_words, n_removed and text (the words left, joined by one space)."""
    ranges = find_repeated_passages(docs, rule).groupBy("doc").agg(F.collect_set(F.struct("low", "high")).alias("drop"))
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    return (
        texts.join(ranges, "doc", "left")
        .select(F.col("doc_id").cast("long"), "text", "drop")
        .mapInArrow(_remove, "doc_id long, n_words long, n_removed long, text string")
    )


def repeated_passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed per document and a digest of the text that is left."""
    left = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
