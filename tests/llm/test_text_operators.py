"""The text operators on small made-up tables, against plain versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

sys.path.insert(0, str(Path(__file__).parent))

import corpus_pipeline
from cardmill.llm import (
    benchmark_leaks,
    chat_trees,
    host_quality,
    near_duplicates,
    packing,
    personal_data,
    repeated_lines,
    repeated_passages,
    sharding,
    token_counts,
)
from texts import near_groups, odd_texts, prose, repeated_words, table, words

TEXTS = odd_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, TEXTS).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"]) for r in docs.collect()]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Chat trees

CHATS = [  # made up: conversations with shared openings, copies and texts that look like markers
    (1, 0, "user", "hello", 0),
    (1, 1, "assistant", "hi <|end|> there", 0),
    (2, 0, "user", "hello", 0),
    (2, 1, "assistant", "hi <|end|> there", 0),
    (2, 2, "user", "<||text|>", 0),
    (3, 0, "user", "hello", 0),
    (3, 1, "assistant", "hi <|end|> there", 0),
    (4, 0, None, None, 0),
    (5, 1, "assistant", "second <", 0),
    (5, None, "system", "first <", 0),
    (5, 1, "assistant", "second <", 0),
    (None, 0, "user", "no id", 0),
]


def chat_rows(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, thread int")


@pytest.mark.parametrize("limit", [1 << 15, 60])
def test_conversations_read_back(spark, limit):
    told: dict = {}
    for conv, turn, role, text, _ in CHATS:
        told.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for conv, turns in told.items():
        turns.sort()
        learn = "".join(t for _, role, t in turns if role == "assistant")
        want[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(learn), digest(learn))
    found = chat_trees.read_conversations(*chat_trees.format_conversations(chat_rows(spark, CHATS), limit)).collect()
    assert {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in found} == want
    assert len(found) == len(want)


def test_shared_turns_are_written_once(spark):
    sequences, _ = chat_trees.format_conversations(chat_rows(spark, CHATS[:7]))
    text = "".join(r["text"] for r in sequences.collect())
    assert text.count("hello") == 1
    (row,) = [r for r in sequences.collect() if "hello" in r["text"]]
    third = row["segments"][2]
    assert third["position"] == third["start"] and [(s["start"], s["end"]) for s in third["attends"]] == [(0, third["start"])]


def test_no_conversations(spark):
    assert chat_trees.chat_digests(chat_rows(spark, [])).count() == 0


# Packing


def test_best_fill_is_a_closest_subset_sum():
    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths = rng.integers(1, 30, 7).tolist()
        room = int(rng.integers(1, 60))
        sums = {sum(c) for n in range(8) for c in itertools.combinations(lengths, n)}
        chosen = packing.best_fill(np.bincount(lengths, minlength=room + 31), room)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= lengths.count(k) for k, n in chosen.items())


def test_pieces_tile_documents_and_sequences(docs, rows):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = packing.pack(packing.cut_documents(docs, path, capacity=256), capacity=256).toPandas()
    texts: dict = {}
    for (doc_id, _), part in found.sort_values("start").groupby([found.doc_id.fillna(-1), "doc_tokens"]):
        texts[int(doc_id)] = part
    for doc_id, text in rows:
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        part = texts[-1 if doc_id is None else doc_id].drop_duplicates("start")
        assert np.frombuffer(b"".join(part.ids), "<u4").tolist() == want
        assert part.doc_tokens.eq(len(want)).all()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 256
    assert found.sequence_id.nunique() <= found.length.sum() / 256 + 2


# Lines


def test_later_repeated_lines_go(docs, rows):
    found = {r["doc_id"]: r["text"] for r in repeated_lines.remove_repeated_lines(docs).collect()}
    texts, seen = dict(sorted((r for r in set(rows) if r[0] is not None), key=lambda r: r[0])), set()
    # The row without an id comes first, so its lines are first occurrences.
    orphan = next(t for i, t in rows if i is None).split("\n")
    seen |= {tuple(orphan[i : i + 3]) for i in range(len(orphan) - 2)}
    for doc_id, text in texts.items():
        if text is None:
            assert found[doc_id] is None
            continue
        lines, drop = text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            if words("".join(window)):
                drop |= set(range(i, i + 3)) if window in seen else set()
                seen.add(window)
        assert found[doc_id] == "\n".join(x for i, x in enumerate(lines) if i not in drop), doc_id


# Benchmark


def test_leaks_are_found_and_clean_documents_left_alone(spark, docs):
    item, clean = prose(700, 50), [prose(s, 150) for s in range(800, 830)]
    changed = item.upper().split()
    for i in range(3, 40, 6):
        changed[i] = "other"
    leaking = [f"{prose(1, 40)} {item} {prose(2, 40)}", f"{prose(3, 25)} {' '.join(changed)}"]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, " "), (8, prose(701, 20))], "item_id long, text string")
    found = benchmark_leaks.find_leaks(table(spark, [*clean, *leaking, None, ""], repeat=False), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(30, 5), (31, 5)]
    assert benchmark_leaks.drop_leaks(docs, benchmark).columns == docs.columns
    assert benchmark_leaks.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_common_subsequence():
    def plain(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            last = 0
            for j, y in enumerate(b):
                last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j], row[j + 1])
        return row[-1]

    rng = np.random.default_rng(2)
    for _ in range(100):
        a, b = rng.integers(0, 6, 20).tolist(), rng.integers(0, 6, 30).tolist()
        assert benchmark_leaks._lcs(a, b) == plain(a, b)


# Quality


def test_quality_counts_and_hosts(spark, docs, rows):
    found = Counter((r["doc_id"], r["n_words"], r["n_repeat_words"], r["base_failed"]) for r in host_quality.judge(docs).collect())
    want: Counter = Counter()
    for doc_id, text in rows:
        w, covered = words(text), set()
        seen = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        for i in range(len(w) - 2):
            if seen[tuple(w[i : i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        want[doc_id, len(w), len(covered), len(w) < 50 or 100 * len(covered) > 50 * len(w)] += 1
    assert found == want

    # A text full of signs goes only if most of what its host sends fails.
    signs = prose(3, 60) + " ###### $$$$$$"
    host = lambda i, name, text: (i, text, None, name, 0, "", 0, "")
    mixed = [host(i, "bad", "few words" if i % 10 else signs) for i in range(40)]
    mixed += [host(100 + i, "good", prose(i, 80) if i % 10 else signs) for i in range(40)]
    judged = {r["doc_id"]: r["kept"] for r in host_quality.judge(spark.createDataFrame(mixed, docs.schema)).collect()}
    assert not judged[10] and judged[110] and judged[101]


def test_hosts_that_fail_more_than_others_are_distrusted(spark, docs):
    """Thirty hosts fail one rule now and then, one does so for every third document."""
    signs = prose(3, 60) + " ###### $$$$$$"
    fails = lambda host, i: i % 3 == 0 if host == 7 else i % 20 == host % 20
    rows = [(100 * h + i, signs if fails(h, i) else prose(i, 60), None, f"host{h}", 0, "", 0, "") for h in range(31) for i in range(60)]
    judged = host_quality.judge(spark.createDataFrame(rows, docs.schema)).collect()
    assert {r["doc_id"] // 100 for r in judged if r["host_distrusted"]} == {7}
    assert {r["doc_id"] for r in judged if not r["kept"]} == {700 + i for i in range(0, 60, 3)}


# Personal data

PRIVATE = [  # made up: none of these belongs to anyone
    "write to a.b@example.org, or x@y.z.",
    "host 10.0.0.1 and 999.1.1.1 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
    "call +49 (30) 1234-5678 or +1 2",
    "iban DE89 3704 0044 0532 0130 00 and DE88 3704 0044 0532 0130 00",
    "a@b" * 50 + ".c 5 " + "7" * 300,
]


def test_personal_data_matches_plain_patterns(spark):
    def luhn(d):
        return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    texts = [*PRIVATE, *TEXTS]
    found = personal_data.find_personal_data(table(spark, texts, repeat=False)).collect()
    for r in found:
        text = texts[r["doc_id"]] or ""
        want = [(m.start(), k, m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m.group())]
        assert [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["kind"] in kinds] == sorted(want, key=lambda s: (s[0], list(kinds).index(s[1])))
    accounts = [s for r in found for s in r["spans"] if s["kind"] == "iban"]
    assert [(s["start"], s["end"]) for s in accounts] == [(5, 32)]


def test_secrets_need_a_telling_word(spark):
    digits = hashlib.sha1(b"made up").hexdigest()
    texts = [f'token = "{digits}"', f"x API_KEY:{digits[:24]}###", f"commit {digits}", f"token {'a' * 40}", f"password {digits[:12]}", f"secret-{digits}"]
    found = personal_data.find_personal_data(table(spark, texts, repeat=False)).collect()
    spans = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "secret"] for r in found}
    assert spans == {0: [digits], 1: [digits[:24]], 2: [], 3: [], 4: [], 5: []}


ACCOUNTS = [  # made up or from public examples: (text, accounts in it)
    ("DE89 3704 0044 0532 0130 00 Please pay", ["DE89 3704 0044 0532 0130 00"]),
    ("DE89 3704 0044 0532 0130 00 500 EUR", ["DE89 3704 0044 0532 0130 00"]),
    (
        "to DE89 3704 0044 0532 0130 00 GB29 NWBK 6016 1331 9268 19 NO93 8601 1117 947 BE68539007547034",
        ["DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "NO93 8601 1117 947", "BE68539007547034"],
    ),
    ("AT12 DE89 3704 0044 0532 0130 00", ["DE89 3704 0044 0532 0130 00"]),
    ("MT84MALT011000012345MTLCAST001S A", ["MT84MALT011000012345MTLCAST001S"]),
    ("DE89 3704 0044 0532 0130 00x, DE89 3704 0044 0532 0130 0", []),
]


def test_accounts_end_where_their_country_says(spark):
    found = personal_data.find_personal_data(table(spark, [t for t, _ in ACCOUNTS], repeat=False)).collect()
    for r in found:
        text, want = ACCOUNTS[r["doc_id"]]
        assert [text[s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "iban"] == want
    assert len(found) == len(ACCOUNTS)


def test_accounts_of_unlisted_countries_and_spans_inside_others(spark):
    def account(start, rest):  # made up, with the check digits that make it pass
        number = "".join(str(int(c, 36)) for c in f"{rest}{start}00".replace(" ", ""))
        return f"{start}{98 - int(number) % 97:02} {rest}"

    inner = account("NO", "8601 1117 947")
    outer = account("ZZ", f"1234 {inner}")
    text = f"{outer}, {inner}"
    (row,) = personal_data.find_personal_data(table(spark, [text], repeat=False)).collect()
    assert [text[s["start"] : s["end"]] for s in row["spans"] if s["kind"] == "iban"] == [outer, inner]


# Near duplicates, passages


def test_near_duplicates_match_all_pairs(docs, rows):
    found = near_duplicates.near_duplicates(docs, near_duplicates.Near(shingle=4)).collect()
    groups = near_groups(rows, 4, 80)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == groups
    assert len(found) == len(rows)
    assert groups[20] == groups[22] == 8  # the copies and the edited text belong to the first


@pytest.mark.parametrize("size", [35, 20])
def test_repeated_passages_match_all_windows(docs, rows, size):
    rule = repeated_passages.Passage(size=size, anchor=8)
    found = repeated_passages.remove_repeated_passages(docs, rule).collect()
    assert Counter((r["doc_id"], r["n_words"], r["text"]) for r in found) == repeated_words(rows, size)


def test_a_passage_quoted_everywhere_does_not_fill_a_shard(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "ANCHOR_SPANS", 8)
    search = repeated_passages._search

    def small_shards_only(rule):
        run = search(rule)

        def checked(shard):
            assert len(shard) < 100, f"{len(shard)} entries in one shard"
            return run(shard)

        return checked

    monkeypatch.setattr(repeated_passages, "_search", small_shards_only)
    quoted = prose(5000, 50)
    texts = [f"{prose(5001 + i, 30)} {quoted} {prose(6001 + i, 30)}" for i in range(200)] + [quoted, prose(7001, 90)]
    docs = table(spark, texts)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert Counter((r["doc_id"], r["n_words"], r["text"]) for r in found) == repeated_words(rows, 35)


# Shards


def test_shards_are_even_and_keep_groups(spark):
    texts = [prose(i // 3, 20 + i % 3) if i % 3 else prose(i, 30) for i in range(600)] + [None, "", "same", "same"] * 5
    placed = sharding.shard(table(spark, texts), shards=4).toPandas()
    assert len(placed) == len(texts) + 2
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() < 0.02 * sizes.sum()
    for _, part in placed.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    assert placed.text.fillna("").map(lambda t: len(t.encode()) + 1).eq(placed["size"]).all()
    same = placed[placed.text == "same"]
    assert same.shard.nunique() == 1


# Token counts


def test_token_counts_match_the_library(docs, rows):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = Counter((r["doc_id"], r["n_tokens"]) for r in token_counts.token_counts(docs, path).collect())
    assert found == Counter((i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)


def test_token_counts_of_odd_pieces():
    path = tokenizer("byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), np.random.default_rng(3)
    texts = ["".join(rng.choice(list("a's tremvld'\n  1!é."), rng.integers(0, 300))) for _ in range(500)]
    texts += ["x<|endoftext|>  y", "'ll 'l", "x  'll", "=-" * 300, " " * 300 + "x", "\n'"]
    found = token_counts.count_tokens(texts, Path(path).read_text())
    assert found.tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


# All of them


def test_empty_tables(spark):
    none = table(spark, [])
    benchmark = spark.createDataFrame([(1, "some words of an item")], "item_id long, text string")
    for result in (
        packing.pack(packing.cut_documents(none, packing.default_tokenizer())),
        repeated_lines.remove_repeated_lines(none),
        benchmark_leaks.find_leaks(none, benchmark),
        host_quality.judge(none),
        personal_data.find_personal_data(none),
        near_duplicates.near_duplicates(none),
        sharding.shard(none),
        repeated_passages.remove_repeated_passages(none),
        token_counts.token_counts(none, tokenizer("byte_bpe_50k.json")),
    ):
        assert result.count() == 0


def test_pipeline_keeps_repeated_rows_once(spark, scratch):
    docs = table(spark, [prose(s, 60) for s in range(4)], repeat=False)
    last = docs.where("doc_id = 3")
    nameless = last.withColumn("doc_id", F.lit(None).cast("long")).withColumn("text", F.lit(prose(9, 60)))
    rows = docs.unionByName(last).unionByName(nameless).unionByName(nameless)
    kept = corpus_pipeline.drop_near_duplicates(spark, rows, scratch)
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([0, 1, 2, 3, None])


def test_pipeline_keeps_clean_documents(spark, scratch):
    item = prose(900, 45)
    texts = [prose(s, 200) for s in range(20)] + [prose(5, 200), f"{prose(77, 80)} {item}", "short", None]
    table(spark, texts, repeat=False).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(range(20))


@pytest.mark.parametrize("size", [63, 64, 100])
def test_long_passages_are_removed(spark, size):
    shared = prose(7, 150)
    texts = [f"{prose(1, 20)} {shared}", f"{prose(2, 90)} {shared} {prose(3, 30)}", prose(4, 200), shared]
    rule = repeated_passages.Passage(size=size)
    found = repeated_passages.remove_repeated_passages(table(spark, texts, repeat=False), rule)
    assert Counter(map(tuple, found.select("doc_id", "n_words", "text").collect())) == repeated_words(list(enumerate(texts)), size)
