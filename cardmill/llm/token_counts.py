"""Token counts by a byte-level BPE tokenizer compiled to finite-state transducers.

Two machines read a text:

- The *splitter* reads characters and marks where the tokenizer's split pattern
  begins a new piece (a word, a number, signs, blanks).  It has eleven states.
  Many chunks of text run side by side, each from every state at once; the
  resulting maps from state to state compose through a prefix scan, which gives
  every chunk its true first state.  So one long text is as fast as many short ones.
- The *merger* reads the bytes of a piece.  Each of its transitions has the
  change in the number of tokens, so the sum along a piece is its token count.
  It is built from the merge rules, transition by transition as texts need them.

Why the merger is exact: a sequence of tokens is what BPE gives for a text if
and only if that holds for each two neighbours.  The last token of a beginning is
therefore the one that fits the last token of the beginning before it.

Defined results: a null or empty text has no tokens; a special token's string
inside a text is one token, as the tokenizers library counts it by default.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm.words import mix, pieces, span_hashes
from cardmill.sources.tables import read_table

CHUNK = 128
#: States and counted pieces the merger keeps before it starts afresh, which bounds its memory.
MERGER_STATES = 1 << 20
KNOWN_PIECES = 1 << 19

# Classes of characters.  Those from CONTRACTED on are letters: an apostrophe with
# one of s, t, m, d or with re, ve, ll is a piece of its own.
LETTER, NUMBER, SPACE, BLANK, SIGN, QUOTE, STOP = range(7)
CONTRACTED, R_OR_V, E, L = range(7, 11)
CLASSES = 11
# States of the splitter; those of blanks tell whether one or more were read and the kind of the last.
(FRESH, LETTERS, NUMBERS, SIGNS, QUOTED, QUOTED_RV, QUOTED_L) = range(7)
ONE_SPACE, ONE_BLANK, MORE_SPACE, MORE_BLANK = range(7, 11)
STATES = 11
#: Stand-ins for the end of a text and for a special token; no text holds them.
TEXT_END, SPECIAL = "\ud800", "\ud801"
WHITE = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    out = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    everything = "".join(map(chr, range(sys.maxunicode + 1)))
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        out[[ord(c) for c in regex.findall(pattern, everything)]] = kind
    out[WHITE] = BLANK
    for characters, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", CONTRACTED), ("rv", R_OR_V), ("e", E), ("l", L)):
        out[[ord(c) for c in characters]] = kind
    out[[ord(TEXT_END), ord(SPECIAL)]] = STOP
    return out


def _step(state: int, kind: int) -> tuple[int, bool, bool]:
    """Next state, and whether a piece begins at this character and at the one before."""
    begin = {NUMBER: NUMBERS, SPACE: ONE_SPACE, BLANK: ONE_BLANK, SIGN: SIGNS, QUOTE: QUOTED, STOP: FRESH}.get(kind, LETTERS)
    letter, blank, sign = begin == LETTERS, kind in (SPACE, BLANK), kind in (SIGN, QUOTE)
    if state in (QUOTED_RV, QUOTED_L):
        if kind == (E if state == QUOTED_RV else L):
            return FRESH, False, False
        return begin, not letter, True
    if state == QUOTED and kind in (CONTRACTED, R_OR_V, L):
        return {CONTRACTED: FRESH, R_OR_V: QUOTED_RV, L: QUOTED_L}[kind], False, False
    if state in (QUOTED, SIGNS) and sign:
        return SIGNS, False, False
    if (state == LETTERS and letter) or (state == NUMBERS and kind == NUMBER):
        return state, False, False
    if state >= ONE_SPACE and blank:
        return MORE_SPACE if kind == SPACE else MORE_BLANK, False, False
    if state >= ONE_SPACE and kind != STOP:
        # The last of several blanks is a piece, unless it is a space: that joins what follows.
        joins = state in (ONE_SPACE, MORE_SPACE)
        return SIGNS if joins and kind == QUOTE else begin, not joins, state in (MORE_SPACE, MORE_BLANK)
    return begin, True, False


@cache
def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and output (1: a piece begins here, 2: at the character before)
    for state * CLASSES + class."""
    steps = [_step(s, c) for s in range(STATES) for c in range(CLASSES)]
    return np.array([s[0] for s in steps], np.uint8), np.array([s[1] + 2 * s[2] for s in steps], np.uint8)


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin in a sequence of character classes."""
    follow, output = splitter()
    chunks = -(-len(kinds) // CHUNK)
    table = np.full(chunks * CHUNK, STOP, np.uint8)
    table[: len(kinds)] = kinds
    table = np.ascontiguousarray(table.reshape(chunks, CHUNK).T)
    maps = np.tile(np.arange(STATES, dtype=np.uint8)[:, None], (1, chunks))
    for kind in table:
        maps = follow[maps.astype(np.intp) * CLASSES + kind]
    step = 1
    while step < chunks:  # afterwards, each map leads from the first chunk to the end of its own
        maps = np.concatenate([maps[:, :step], np.take_along_axis(maps[:, step:], maps[:, :-step].astype(np.intp), axis=0)], axis=1)
        step *= 2
    state = np.concatenate([[FRESH], maps[FRESH, :-1]]).astype(np.intp)
    out = np.empty(table.shape, np.uint8)
    for i, kind in enumerate(table):
        at = state * CLASSES + kind
        out[i] = output[at]
        state = follow[at].astype(np.intp)
    out = out.T.ravel()
    begins = (out & 1).astype(bool)
    begins[:-1] |= out[1:] >= 2
    return np.flatnonzero(begins[: len(kinds)])


class Merger:
    """The transducer of the merge rules, over the bytes of a piece."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        readable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in readable}
        shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(readable))}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        #: By pair of tokens, the rank of their merge; by token, that rank (-1: one byte) and the pair.
        self.rank = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in enumerate(pairs)}
        self.parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in pairs}
        self.made = {i: self.rank.get(self.parts.get(i, (-1, -1)), -1) for i in vocabulary.values()}
        self.child: dict[tuple[int, int], int] = {}
        self.token_at: list[int] = [-1]
        for token, i in vocabulary.items():
            node = 0
            for b in map(shown.get, token):
                if (node, b) not in self.child:
                    self.child[node, b] = len(self.token_at)
                    self.token_at.append(-1)
                node = self.child[node, b]
            self.token_at[node] = i
        self.inner = {node for node, _ in self.child}
        self.reset()

    def reset(self) -> None:
        # A state lists the open beginnings of a next token: where in the tree of
        # tokens it is, the token before it, and the tokens counted since.
        self.states: list[tuple] = [((0, -1, 0),)]
        self.number = {self.states[0]: 0}
        self.moves: dict[int, int] = {}
        self.known: dict[str, int] = {}

    def fit(self, left: int, right: int) -> bool:
        """Whether two tokens can stand next to each other.

        Undoes the merges beside their border, latest first.  They fit unless the
        rules would have joined the two sides of the border before the next of
        those merges; of equal merges the leftmost comes first."""
        before = len(self.rank)
        while self.rank.get((left, right), before) >= before:
            made_left, made_right = self.made[left], self.made[right]
            if made_left == made_right == -1:
                return True
            if made_left > made_right:
                before, left = made_left, self.parts[left][1]
            else:
                before, right = made_right + 1, self.parts[right][0]
        return False

    def grow(self, state: int, byte: int) -> int:
        """Adds a transition: next state * 1024 + change in the number of tokens + 512."""
        open_, last, change = [], -1, 0
        for node, before, since in self.states[state]:
            node = self.child.get((node, byte), 0)
            if node:
                if node in self.inner:
                    open_.append((node, before, since))
                if last < 0 and self.token_at[node] >= 0 and (before < 0 or self.fit(before, self.token_at[node])):
                    last, change = self.token_at[node], 1 - since
        after = (*((node, before, since + change) for node, before, since in open_), (0, last, 0))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
        move = self.moves[state << 8 | byte] = self.number[after] << 10 | (change + 512)
        return move

    def count(self, piece: str) -> int:
        """The number of tokens of a piece."""
        if piece in self.known:
            return self.known[piece]
        if len(self.states) > MERGER_STATES or len(self.known) > KNOWN_PIECES:
            self.reset()
        moves, state, total = self.moves, 0, 0
        for byte in piece.encode():
            move = moves.get(state << 8 | byte)
            if move is None:
                move = self.grow(state, byte)
            state, total = move >> 10, total + (move & 1023) - 512
        self.known[piece] = total
        return total


@cache
def load_merger(definition: str) -> tuple[Merger, tuple[str, ...]]:
    """The merger of a tokenizer definition (JSON text) and its special strings."""
    tokenizer = json.loads(definition)
    return Merger(tokenizer["model"]["vocab"], tokenizer["model"]["merges"]), tuple(t["content"] for t in tokenizer["added_tokens"])


def count_tokens(texts: list[str | None], definition: str) -> np.ndarray:
    """The number of tokens of each text."""
    merger, specials = load_merger(definition)
    joined = TEXT_END.join([*(t or "" for t in texts), ""])
    for special in specials:
        joined = joined.replace(special, SPECIAL)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64)
    start = piece_starts(character_classes()[codes])
    hashes = span_hashes(mix(codes.astype(np.uint64)), start, np.append(start[1:], len(codes)))
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    ends = np.append(start[1:], len(codes))
    spans = zip(start[first].tolist(), ends[first].tolist())
    stops = {TEXT_END: 0, SPECIAL: 1}
    counts = np.array([stops[p] if (p := joined[i:j]) in stops else merger.count(p) for i, j in spans], np.int64)
    total = np.concatenate([[0], np.cumsum(counts[which])])
    text_ends = np.searchsorted(start, np.flatnonzero(codes == ord(TEXT_END)))
    return np.diff(total[text_ends], prepend=0)


def _counter(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            counts = count_tokens(batch.column("text").to_pylist(), definition)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    return run


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit per row.  ``tokenizer`` is the path
    of a byte-level BPE definition (JSON), read here and sent to the tasks."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return (
        docs.select(F.col("doc_id").cast("long"), "text", n_bytes)
        .mapInArrow(_counter(definition), "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def token_count_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, by the tokenizer in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, base_dir, "documents"), path)
