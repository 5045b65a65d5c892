"""Packing of tokenised documents into sequences of a fixed capacity.

A document's tokens are cut into whole sequences; what is left of it is a rest
shorter than the capacity.  Rests are packed by *minimum bin slack*: how many
rests there are of each length is a table of at most ``capacity`` numbers, however
many documents there are.  On it, subset sums held as bits tell which lengths
fill a sequence best together with the longest rest that remains; the choice is
traced back and repeated as often as the counts allow.  The outcome is a list of
patterns, each for a range of sequences.  Rests are numbered within their length,
and the number tells a rest its place.

Defined results: a null or empty text has only the closing token; repeated rows
are packed each for itself; an empty table gives no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardmill.llm.words import pieces, split_words
from cardmill.session import work_area
from cardmill.sources.tables import read_table

CAPACITY = 4096
CLOSING_TOKEN = 2
#: Words whose tokens a Python worker keeps before it starts afresh, which bounds its memory.
KNOWN_WORDS = 1 << 20
#: Words given to the tokenizer at once.
LOT = 1 << 9
#: Stands as a word of its own between words, to show where the ids of each end.
MARK = "\x01"


class WordTokens:
    """Token ids of words, each word tokenised once.  For tokenizers that treat
    text between blanks separately and drop the blanks."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        (self.mark,) = self.encode(MARK)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        text = f" {MARK} ".join([*words, ""])
        if text.count(MARK) > len(words):  # a word has the mark in it
            ids = [self.encode(word) for word in words]
            return np.concatenate(ids), np.array([len(i) for i in ids], np.int64)
        ids = self.encode(text)
        marks = ids == self.mark
        return ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        lots = [self.encode_words(words[i : i + LOT]) for i in range(0, len(words), LOT)]
        size = np.concatenate([size for _, size in lots])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in lots)])

    def tokens(self, texts: pa.Array, closing: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``closing``, and where each text begins."""
        words = split_words(texts)
        distinct, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(0, len(self.hashes) - 1))
        new = np.flatnonzero(self.hashes[at] != distinct) if len(self.hashes) else np.arange(len(distinct))
        if len(new):
            data, spans = words.data.tobytes(), zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())
            self.learn(distinct[new], [data[i:j].decode() for i, j in spans])
        at = np.searchsorted(self.hashes, distinct)
        size = self.size[at][which]
        # Each text's closing token counts as one more word.
        n, text = len(texts), np.repeat(np.arange(len(texts)), np.diff(words.first))
        sizes = np.ones(len(size) + n, np.int64)
        place = np.arange(len(size)) + text
        sizes[place] = size
        source = np.full(len(sizes), -1, np.int64)
        source[place] = self.first[at][which]
        ends = np.cumsum(sizes)
        closings = words.first[1:] + np.arange(n)
        index = np.repeat(source - (ends - sizes), sizes) + np.arange(int(ends[-1]) if n else 0)
        last = ends[closings] - 1
        index[last] = 0
        ids = self.ids[index] if len(self.ids) else np.zeros(len(index), np.uint32)
        ids[last] = closing
        return ids, np.concatenate([[0], last + 1])


@cache
def _known_words(definition: str) -> WordTokens:
    """One per Python worker, so that its later tasks know the words of the earlier ones."""
    return WordTokens(definition)


def _cutter(definition: str, capacity: int, closing: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = _known_words(definition), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in pieces(batches):
            ids, first = words.tokens(batch.column("text"), closing)
            total = np.diff(first)
            cuts = -(-total // capacity)
            doc = np.repeat(np.arange(len(total)), cuts)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * capacity
            length = np.minimum(total[doc] - start, capacity)
            # Number the pieces of each length, on from those of earlier batches.
            order = np.argsort(length, kind="stable")
            kinds, begin, count = np.unique(length[order], return_index=True, return_counts=True)
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - np.repeat(begin - seen[kinds], count)
            seen[kinds] += count
            offsets = (np.append(0, np.cumsum(length)) * 4).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(total[doc]),
                    packed,
                    pa.array(np.full(len(doc), task, np.int64)),
                    pa.array(number),
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids", "task", "number"],
            )

    return run


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, closing: int = CLOSING_TOKEN) -> DataFrame:
    """The pieces of all documents: doc_id, start, length, doc_tokens and ids
    (little-endian unsigned 32-bit), with task and number for ``pack``."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    path = work_area(docs.sparkSession, "pieces")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _cutter(definition, capacity, closing),
        "doc_id long, start long, length long, doc_tokens long, ids binary, task long, number long",
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Pattern(NamedTuple):
    """``times`` sequences, each with the given number of rests per length."""

    times: int
    rests: dict[int, int]


def best_fill(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many rests of each length fill ``room`` as far as possible.

    Bit s of ``sums`` says that some choice adds up to s.  Lengths join one after
    the other, in lots of 1, 2, 4, ..., until a choice fills the room exactly."""
    sums, whole, steps = 1, (1 << room + 1) - 1, []
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, lot = min(int(counts[length]), room // length), 1
        while left and not sums >> room:
            lot = min(lot, left)
            steps.append((sums, length, lot))
            sums |= sums << length * lot & whole
            left, lot = left - lot, lot * 2
        if sums >> room:
            break
    at, chosen = sums.bit_length() - 1, {}
    for before, length, lot in reversed(steps):
        if not before >> at & 1:
            at -= length * lot
            chosen[length] = chosen.get(length, 0) + lot
    return chosen


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Patterns that use up ``counts`` (how many rests there are by length)."""
    counts, patterns = counts.copy(), []
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        rests = best_fill(counts, capacity - longest)
        counts[longest] += 1
        rests[longest] = rests.get(longest, 0) + 1
        times = min(int(counts[length]) // n for length, n in rests.items())
        for length, n in rests.items():
            counts[length] -= n * times
        patterns.append(Pattern(times, rests))
    return patterns


class Places(NamedTuple):
    """Ranges of numbers per length, sorted by (length, first number)."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray


def _places(patterns: list[Pattern], capacity: int) -> Places:
    used, sequence, rows = np.zeros(capacity + 1, np.int64), 0, []
    for times, rests in patterns:
        offset = 0
        for length, n in rests.items():
            rows.append((length, int(used[length]), sequence, n, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def _placer(places: Places) -> Callable:
    # Length and number as one key: numbers stay far below 2^50.
    key = lambda length, number: length << 50 | number
    at = key(places.length, places.first)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(at, key(length.to_numpy(), number.to_numpy()), side="right") - 1
        nth, of = number.to_numpy() - places.first[row], places.per_sequence[row]
        offset = places.offset[row] + nth % of * length.to_numpy()
        return pd.DataFrame({"sequence_id": places.sequence[row] + nth // of, "offset": offset})

    return place


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to the pieces of ``cut_documents``, of which
    every column but task and number stays."""
    by_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        counts[length] = n
    place = _placer(_places(plan_sequences(counts, capacity), capacity))
    placed = cut.join(base, ["length", "task"]).withColumn("_at", place("length", F.col("number") + F.col("base")))
    kept = [c for c in cut.columns if c not in ("task", "number")]
    return placed.select(*kept, "_at.sequence_id", "_at.offset")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids."""
    cut = cut_documents(read_table(spark, base_dir, "documents"), default_tokenizer())
    return pack(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
