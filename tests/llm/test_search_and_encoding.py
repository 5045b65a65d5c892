"""Subword encoding, hard negatives and ranked search, each against a plain version."""

from __future__ import annotations

import math
import os
import random
import re
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

sys.path.insert(0, str(Path(__file__).parent))

from cardmill.llm import hard_negatives, lexical_search, piece_encoding
from texts import odd_texts, prose, table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
VECTORS = "vec_id long, label int, embedding array<float>, score string, nth int"


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return piece_encoding.PieceEncoder(file.read())


def mixed_texts(n: int) -> list[str]:
    """Made-up mixtures of letters, signs, blanks, control strings and rare characters."""
    r = random.Random(3)
    parts = [" ", "  ", "the", "ing", "a", "B", "▁", "\n", "\t", "\x00", "é", "́", "日本", "🎉", "1", "2024", ".", "_", "</s>", "<0x41>"]
    return ["".join(r.choice(parts) for _ in range(r.randint(0, 40))) for _ in range(n)]


def test_agenda_joins_pairs_as_the_library_does(encoder):
    for text in [*mixed_texts(400), prose(1, 300), "x" * 5000]:
        assert [i for part in encoder.cut(encoder.library.normalize(text)) for i in encoder.merge(part)] == encoder.library.encode(text)


def test_known_parts_can_be_forgotten(encoder, monkeypatch):
    monkeypatch.setattr(piece_encoding, "KNOWN_CHARACTERS", 10)
    for text in mixed_texts(20):
        ids, offsets = encoder.encode([text, None, text])
        assert ids.tolist() == 2 * encoder.library.encode(text) and len(offsets) == 4


def test_encoded_documents(spark):
    texts = [*odd_texts(), *mixed_texts(30)]
    library = SentencePieceProcessor(model_file=MODEL)
    found = piece_encoding.encode_documents(table(spark, texts), MODEL).collect()
    docs = table(spark, texts).collect()
    expected = [(d["doc_id"], ids := library.encode(d["text"] or ""), library.decode(ids)) for d in docs]
    assert sorted(map(repr, (tuple(r) for r in found))) == sorted(map(repr, expected))
    assert piece_encoding.encode_documents(table(spark, []), MODEL).count() == 0


def plain_negatives(rows: list[tuple], anchors: set[int]) -> list[tuple]:
    usable = [(i, label, v) for i, label, v, *_ in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    vectors = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in usable]
    out = []
    for anchor, own, v in vectors:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), i, label) for i, label, w in vectors if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            near = [(i, -s) for s, i, label in scored if label != own and 30 * -p <= 100 * -s <= 90 * -p]
            out += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(near[:10], 1)]
    return sorted(out)


def vectors(n: int, size: int) -> list[tuple]:
    """Clustered vectors of very different length, equal ones among them, and odd rows."""
    r = np.random.default_rng(5)
    centres = r.normal(size=(4, size))
    rows = [(i, int(r.integers(3)), (r.choice([0.1, 1, 30]) * (centres[i % 4] + r.normal(size=size) / 3)).tolist(), "x", 1) for i in range(n)]
    rows = [(i, label, np.float32(v).tolist(), a, b) for i, label, v, a, b in rows]
    rows += [(n + i, i % 3, rows[7][2], "y", 2) for i in range(60)]
    good = rows[0][2]
    odd = [(None, 1, good), (9000, None, good), (9001, 1, None), (9002, 1, [None, *good[1:]]), (9003, 1, [math.inf, *good[1:]])]
    odd += [(9004, 2, [math.nan, *good[1:]]), (9005, 2, [0.0] * size)]
    return rows + [(*o, None, None) for o in odd]


@pytest.mark.parametrize("block", [8192, 9])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    data = vectors(700, 12)
    rows = spark.createDataFrame(data, VECTORS).repartition(3)
    chosen = {i for i, *_ in data if i is not None and i % 25 == 0}
    found = hard_negatives.hard_negatives(rows, rows.where("vec_id % 25 = 0"))
    assert sorted(map(tuple, found.collect())) == plain_negatives(data, chosen)


def test_shared_lists_are_left_early():
    """With tight clusters, anchors see only a part of the rows."""
    r = np.random.default_rng(1)
    centres = r.normal(size=(20, 16))
    data = [(i, 0, (centres[i % 20] + r.normal(size=16) / 100).tolist()) for i in range(4000)]
    columns = pa.table({"vec_id": [d[0] for d in data], "label": [d[1] for d in data], "embedding": [d[2] for d in data]})
    anchors, rows, seen = hard_negatives.Anchors(columns.slice(0, 40)), hard_negatives.Rows(columns), 0
    best = hard_negatives.BestLists(40, 5)

    def take(members, part, scores):
        nonlocal seen
        seen += scores.size
        i, j = np.nonzero(scores >= best.last[members, None])
        best.add(members[i], scores[i, j], rows.id[part[j]])

    hard_negatives.walk(anchors, rows, lambda: best.last, take)
    exact = np.sort(anchors.vector @ rows.vector.T, axis=1)[:, :-6:-1]
    assert (best.score == exact).all() and seen < 40 * 4000 / 3


def test_hard_negatives_of_nothing(spark):
    rows = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(rows, rows).count() == 0
    lone = spark.createDataFrame([(0, 1, [1.0, 2.0], "x", 1)], VECTORS)
    assert hard_negatives.hard_negatives(lone, lone).count() == 0


def terms(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_search(docs: list[tuple], items: list[tuple], size: int) -> list[tuple]:
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total = sum(c.total() for _, c in counted)
    found_in = Counter(term for _, c in counted for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m, score = 25 + 75 * c.total() * len(counted) // total, 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * found_in[term] + 1)))
                score += weight * (10**9 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        out += [(item_id, rank, None if i == math.inf else i, -s) for rank, (s, i) in enumerate(sorted(scores)[:size], 1)]
    return out


@pytest.mark.parametrize(("leaf", "entries", "block"), [(64, 1 << 21, 1024), (2, 1 << 21, 2), (3, 50, 1024)])
def test_ranked_search(spark, monkeypatch, leaf, entries, block):
    for name, value in (("LEAF_DOCUMENTS", leaf), ("TREE_ENTRIES", entries), ("BLOCK_TEXTS", block)):
        monkeypatch.setattr(lexical_search, name, value)
    docs = table(spark, odd_texts()).repartition(2)
    items = [(1, prose(3, 30)), (2, None), (3, "..."), (None, "Two WORDS, two"), (4, "日本語 one"), (4, "日本語 one"), (5, "nowhere")]
    searched = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, score int")
    found = lexical_search.ranked_search(docs, searched, 4).collect()
    expected = plain_search([(d["doc_id"], d["text"]) for d in docs.collect()], items, 4)
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_search_opens_few_balls_when_documents_lie_apart():
    r = np.random.default_rng(2)
    term = np.concatenate([np.sort(r.choice(10, 6, replace=False)) + 10 * (i % 5) for i in range(5000)])
    documents = lexical_search.Vectors(term, np.full(len(term), 100), np.arange(5001) * 6)
    tree, seen = lexical_search.BallTree(documents, np.ones(50)), []

    def take(rows, scores):
        seen.extend(zip(scores.tolist(), rows.tolist()))

    wanted = np.arange(20, 30)
    tree.search(wanted, np.full(10, 7), lambda: sorted(seen)[-10][0] if len(seen) >= 10 else 1, take)
    assert max(seen)[0] == 6 * 700 and len(seen) < 2000


def test_ranked_search_of_nothing(spark):
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search.ranked_search(table(spark, []), items).count() == 0
    assert lexical_search.ranked_search(table(spark, odd_texts()), items.where("item_id = 2")).count() == 0
