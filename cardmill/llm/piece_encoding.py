"""Encoding and decoding by the merge-type vocabulary of a SentencePiece model.

A text begins as single characters.  All adjacent pairs that form a piece of the
vocabulary stand in an agenda, ordered by the score of that piece and then by
place; the first is joined, its new neighbours enter the agenda, and so on until
none is left.  Characters outside the vocabulary become one piece per byte.

No piece reaches across certain borders between two characters (as before a blank
or between a letter and a sign; the vocabulary is checked for this), so texts are
cut there and every distinct part is encoded once.  The parts that are new in an
Arrow batch are also given to the sentencepiece library.  Should it ever split one
in another way, its answer counts.

Defined results: a null or empty text has no ids and decodes to an empty text.
Repeated rows and rows without doc_id are encoded like any other.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardmill.llm.words import pieces
from cardmill.sources.tables import read_table

BLANK = "▁"  # stands for a space inside pieces
#: Appended to a model file's content, sets its normalizer_spec.add_dummy_prefix to false.
NO_SPACE_IN_FRONT = b"\x1a\x02\x18\x00"
#: Ways to cut texts, the finer first.  Each border follows from the two characters beside it.
CUTS = (rf"{BLANK}*(?:[\p{{L}}\p{{M}}]+|[^\p{{L}}\p{{M}}{BLANK}]+)|{BLANK}+", rf"{BLANK}*[^{BLANK}]+|{BLANK}+", r"(?s:.+)")
#: Characters of known parts that a Python worker keeps before it starts afresh.
KNOWN_CHARACTERS = 1 << 23


def _runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


class PieceEncoder:
    """Encodes and decodes texts; ``model`` is the content of a model file."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        self.bare = SentencePieceProcessor(model_proto=model + NO_SPACE_IN_FRONT)
        size = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(size)]
        kinds = [(self.library.is_byte(i), self.library.is_control(i) or self.library.is_unknown(i)) for i in range(size)]
        self.bytes = {int(name[3:-1], 16): i for i, (name, kind) in enumerate(zip(names, kinds)) if kind[0]}
        if len(self.bytes) < 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        self.ids = {name: i for i, (name, kind) in enumerate(zip(names, kinds)) if not any(kind)}
        self.order = {name: -self.library.get_score(i) for name, i in self.ids.items()}
        shown = [bytes([int(n[3:-1], 16)]) if byte else b"" if other else n.replace(BLANK, " ").encode() for n, (byte, other) in zip(names, kinds)]
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.shown_length = np.array([len(s) for s in shown])
        self.shown_start = np.cumsum(self.shown_length) - self.shown_length
        whole = (regex.compile(cut) for cut in CUTS)
        self.cut = next(c for c in whole if all(c.fullmatch(n) and len(c.findall(n)) == 1 for n in self.ids)).findall
        self.reset()

    def reset(self) -> None:
        self.known: dict[str, int] = {}
        self.known_characters = 0
        self.known_ids, self.known_start, self.known_length = array("i"), array("q"), array("q")

    def merge(self, part: str) -> list[int]:
        """The ids of a part of a text, by joining pairs in the order of the agenda."""
        order, symbols = self.order, list(part)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(order[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in order]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if j == n or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue  # one of the two was joined with another neighbour
            symbols[i], symbols[j] = pair, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (right := pair + symbols[k]) in order:
                    heapq.heappush(agenda, (order[right], i, right))
            h = before[i]
            if h >= 0 and (left := symbols[h] + pair) in order:
                heapq.heappush(agenda, (order[left], h, left))
        out: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                out.append(self.ids[symbol])
            else:
                out += [self.bytes[b] for b in symbol.encode()]
        return out

    def learn(self, parts: list[str]) -> None:
        """Encodes parts that are not known yet and checks them with the library."""
        for part, checked in zip(parts, self.bare.encode(parts, num_threads=1)):
            ids = self.merge(part)
            self.known[part] = len(self.known_start)
            self.known_start.append(len(self.known_ids))
            self.known_length.append(len(checked))
            self.known_ids.extend(ids if ids == checked else checked)
            self.known_characters += len(part)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where those of each text begin and end."""
        if self.known_characters > KNOWN_CHARACTERS:
            self.reset()
        cut = [self.cut(self.library.normalize(text)) if text else [] for text in texts]
        self.learn([part for part in set().union(*cut) if part not in self.known])
        known = np.fromiter((self.known[part] for parts in cut for part in parts), np.int64)
        start, length = (np.frombuffer(a, np.int64)[known] if len(known) else known for a in (self.known_start, self.known_length))
        ids = np.frombuffer(self.known_ids, np.int32)[_runs(start, length)] if len(known) else np.zeros(0, np.int32)
        at = np.concatenate([[0], np.cumsum(length)])
        return ids, at[np.cumsum([0, *map(len, cut)])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of ids that stand for whole characters, without the space put in front."""
        length = self.shown_length[ids]
        data = self.shown[_runs(self.shown_start[ids], length)]
        at = np.concatenate([[0], np.cumsum(length)])[offsets]
        first = at[:-1][at[:-1] < at[1:]]
        first = first[data[first] == ord(" ")]
        at = at - np.searchsorted(first, at)
        data = np.delete(data, first)
        return pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])


@cache
def load_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _encoder(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model)
        for batch in pieces(batches):
            ids, offsets = encoder.encode(batch.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            decoded = encoder.decode(ids, offsets).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, decoded], ["doc_id", "ids", "decoded"])

    return run


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ids and the text decoded from them, per row.  ``model`` is the path
    of a model file, read here and sent to the tasks."""
    with open(model, "rb") as file:
        content = file.read()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encoder(content), "doc_id long, ids array<int>, decoded string")


def piece_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksum of every document's ids, and the checksum of its decoded
    text, by the model in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(read_table(spark, base_dir, "documents"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
