"""Small document tables, made up for the tests, and plain versions of what the
operators compute."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, _text int, size string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n: int) -> str:
    """Invented words in sentences and lines."""
    r = random.Random(seed)
    out = []
    for i in range(n):
        word = "".join(r.choice(["ka", "lo", "mi", "ten", "ru", "sa", "é", "bor"]) for _ in range(r.randint(1, 5)))
        out.append(word + ("." if i % 11 == 10 else "") + ("\n" if i % 23 == 22 else " "))
    return "".join(out).strip()


def odd_texts() -> list[str | None]:
    """Null, blank, short, repetitive, very long, equal and nearly equal texts."""
    base = [prose(i, 120) for i in range(12)]
    edited = base[0].split(" ")
    edited[50] = "changed"
    shared = prose(99, 60)
    return [
        None,
        "",
        " \n\t ",
        "one",
        "two words",
        "again " * 90,
        "a b c\n" * 40,
        prose(50, 6000),
        *base,
        base[0],
        base[0],
        " ".join(edited),
        f"{base[3]}\n{shared}\n{base[4]}",
        f"{prose(60, 30)} {shared} {prose(61, 30)}",
        "日本語 🎉 \x0b end of line",
    ]


def table(spark: SparkSession, texts: list[str | None], repeat: bool = True) -> DataFrame:
    """Documents with columns whose names the operators also use; one row comes
    twice and one has no id."""
    rows = [(i, t, None, f"host{i % 3}" if i % 5 else None, -1, "x", 7, "y") for i, t in enumerate(texts)]
    if repeat and rows:
        rows += [rows[-1], (None, *rows[-1][1:])]
    return spark.createDataFrame(rows, SCHEMA)


def repeated_words(rows: list[tuple[int | None, str | None]], size: int) -> Counter:
    """doc_id, number of words and words left, without words in repeated windows."""
    found: Counter = Counter()
    for _, text in rows:
        w = words(text)
        found.update(tuple(w[i : i + size]) for i in range(len(w) - size + 1))
    out: Counter = Counter()
    for doc_id, text in rows:
        w, covered = words(text), set()
        for i in range(len(w) - size + 1):
            if found[tuple(w[i : i + size])] > 1:
                covered |= set(range(i, i + size))
        out[doc_id, len(w), " ".join(x for i, x in enumerate(w) if i not in covered)] += 1
    return out


def near_groups(rows: list[tuple[int | None, str | None]], size: int, percent: int) -> dict[int, int]:
    """The smallest id that each id reaches over pairs of near texts."""
    sets = []
    for doc_id, text in rows:
        w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        shingles = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
        sets.append((doc_id, shingles))
    low = {doc_id: doc_id for doc_id, _ in sets if doc_id is not None}
    links = [
        (a, b)
        for a, x in sets
        for b, y in sets
        if a is not None and b is not None and a < b and x and 100 * len(x & y) >= percent * len(x | y)
    ]
    for _ in low:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low
