"""Chat conversations as prefix trees: shared opening turns are written once.

Conversations are sorted by their turns, so those that begin alike are
neighbours.  Walking through them in that order visits the tree of all turns
depth first.  Every turn not shared with the conversation before is appended to
the current sequence as one segment, with

- ``position``: where its text would start if its conversation stood alone,
- ``attends``: the ranges of the sequence that hold its earlier turns,
- ``loss_start`` and ``loss_end``: the text an assistant is to learn.

A sequence holds at most ``sequence_chars`` characters, or one longer
conversation.  A tree that does not fit continues in the next sequence, which
repeats the opening turns it needs, so each sequence can be used on its own.

Markers begin with ``<|``; that string inside a role or text gets a second bar,
which reading takes away again, so no text can pose as a marker.

Defined results: a null role or text is empty; turns go by turn number, nulls
first, then by role and text; repeated rows are turns of their own; rows without
a conversation id form one conversation; an empty table gives no sequences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.session import work_area

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
SEQUENCE_CHARS = 1 << 15

SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
SEGMENT = pa.struct(
    [
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("position", pa.int32()),
        ("loss_start", pa.int32()),
        ("loss_end", pa.int32()),
        ("attends", pa.list_(SPAN)),
        ("ends", pa.int64()),
    ]
)
SEQUENCES = pa.schema([("sequence_id", pa.int64()), ("text", pa.string()), ("segments", pa.list_(SEGMENT))])
SEQUENCES_SQL = (
    "sequence_id long, text string, segments array<struct<start:int,end:int,position:int,loss_start:int,"
    "loss_end:int,attends:array<struct<start:int,end:int>>,ends:bigint>>"
)


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def _paths(turns: DataFrame) -> DataFrame:
    """conv_id, turns in order, path (a hash of each beginning) and thread (the last of them)."""
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    told = turns.select("conv_id", F.struct(F.col("turn").cast("long"), value("role"), value("text")).alias("t"))
    grow = lambda path, t: F.concat(path, F.array(F.xxhash64(F.element_at(path, -1), t["role"], t["text"])))
    path = F.aggregate("turns", F.array(F.lit(0).cast("long")), grow)
    return (
        told.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .withColumn("path", F.slice(path, F.lit(2), F.size("turns")))
        .withColumn("thread", F.element_at("path", -1))
    )


class Segment(NamedTuple):
    """A turn of the current conversation and where the sequence holds it."""

    key: int
    start: int
    end: int


class _Sequence:
    """A sequence being written, and the branch of the tree that it is at."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.segments: list[dict] = []
        self.branch: list[Segment] = []
        self.size = 0

    def shared(self, path: list[int]) -> int:
        """How many opening turns the current branch has in common with ``path``."""
        same = 0
        while same < min(len(path), len(self.branch)) and path[same] == self.branch[same].key:
            same += 1
        return same

    def add(self, path: list[int], turns: list[dict], texts: list[str], thread: int) -> None:
        del self.branch[self.shared(path) :]
        for i in range(len(self.branch), len(path)):
            start, end = self.size, self.size + len(texts[i])
            learn = turns[i]["role"] == "assistant"
            spans: list[dict] = []
            for s in self.branch:
                if spans and spans[-1]["end"] == s.start:
                    spans[-1]["end"] = s.end
                else:
                    spans.append({"start": s.start, "end": s.end})
            self.segments.append(
                {
                    "start": start,
                    "end": end,
                    "position": sum(s["end"] - s["start"] for s in spans),
                    "loss_start": end - len(END) - len(escape(turns[i]["text"])) if learn else None,
                    "loss_end": end - len(END) if learn else None,
                    "attends": spans,
                    "ends": thread if i == len(path) - 1 else None,
                }
            )
            self.parts.append(texts[i])
            self.branch.append(Segment(path[i], start, end))
            self.size = end


def _writer(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, now = TaskContext.get().partitionId() << 40, _Sequence()

        def done() -> pa.RecordBatch:
            row = {"sequence_id": number, "text": "".join(now.parts), "segments": now.segments}
            return pa.RecordBatch.from_pylist([row], schema=SEQUENCES)

        for batch in batches:
            for row in range(batch.num_rows):
                path, turns, thread = (batch.column(c)[row].as_py() for c in ("path", "turns", "thread"))
                texts = [TURN + escape(t["role"]) + TEXT + escape(t["text"]) + END for t in turns]
                if now.size and now.size + sum(map(len, texts[now.shared(path) :])) > limit:
                    yield done()
                    number, now = number + 1, _Sequence()
                now.add(path, turns, texts, thread)
        if now.size:
            yield done()

    return run


def format_conversations(turns: DataFrame, sequence_chars: int = SEQUENCE_CHARS) -> tuple[DataFrame, DataFrame]:
    """The sequences, and for each conv_id the ``thread`` it follows: the segment
    whose ``ends`` has that value is the conversation's last turn."""
    spark, table = turns.sparkSession, work_area(turns.sparkSession, "chats")
    _paths(turns).write.parquet(f"{table}/chats")
    chats = spark.read.parquet(f"{table}/chats")
    # Equal conversations are written once, however many there are.
    first = chats.groupBy("thread").agg(F.min(F.struct("conv_id")).alias("c")).select("thread", "c.conv_id")
    same = chats["conv_id"].eqNullSafe(first["conv_id"]) & (chats["thread"] == first["thread"])
    chats.join(first, same, "left_semi").repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        _writer(sequence_chars), SEQUENCES_SQL
    ).write.parquet(f"{table}/sequences")
    return spark.read.parquet(f"{table}/sequences"), chats.select("conv_id", "thread")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each thread that ends in a sequence, taken from its own ranges of the text."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            learned = {s["start"]: (s["loss_start"], s["loss_end"]) for s in row["segments"]}
            for last in row["segments"]:
                if last["ends"] is None:
                    continue
                turns, loss, size = hashlib.sha256(), [], 0
                n_turns = 0
                for span in [*last["attends"], {"start": last["start"], "end": last["end"]}]:
                    at = span["start"]
                    size += span["end"] - at
                    while at < span["end"]:
                        split = row["text"].index(TEXT, at)
                        end = row["text"].index(END, split)
                        role = row["text"][at + len(TURN) : split]
                        text = row["text"][split + len(TEXT) : end]
                        turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                        low, high = learned[at]
                        if low is not None:
                            loss.append(unescape(row["text"][low:high]))
                        at, n_turns = end + len(END), n_turns + 1
                learn = "".join(loss)
                out.append((last["ends"], n_turns, turns.hexdigest(), len(learn), hashlib.sha256(learn.encode()).hexdigest(), size))
        names = ["thread", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*out)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def read_conversations(sequences: DataFrame, threads: DataFrame) -> DataFrame:
    """Per conv_id what its ranges of the sequences say: number of turns, digest
    of roles and texts, size and digest of the text to learn, characters used."""
    schema = "thread long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return threads.join(sequences.mapInArrow(_read, schema), "thread").drop("thread")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reads every one of them back."""
    return read_conversations(*format_conversations(turns))
