"""Quality rules per document, judged together with the host it came from.

Each document is measured once (words, symbols, repeated lines, repeated
three-word windows) and checked against a few rules.  Failures are counted per
host, each host's failure rate is shrunk towards the rate of all hosts with a
beta prior fitted to the hosts themselves, and hosts whose shrunk rate is high, or
still far above what that prior expects, are *distrusted*.  A document is dropped if it fails a basic rule, or if it
fails any rule and its host is distrusted.  A document that passes every rule
stays, whatever its host.

Defined results: a null or blank text has no words and fails; a null host is
the host ``''``; repeated rows count, and are judged, each for itself; an
empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm.columns import has_word, words_of
from cardmill.session import work_area
from cardmill.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
HOST_PARTS = 64
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rules:
    """Limits of the rules; shares are percentages."""

    min_words: int = 50
    max_repeat_words: int = 50
    max_symbols: int = 10
    max_dup_lines: int = 30
    mean_word_chars: tuple[int, int] = (2, 15)
    #: A host is distrusted if more than this share of its documents fails, or if its
    #: share lies this many standard deviations of all hosts' shares above their mean.
    distrust_rate: float = 0.5
    distrust_above: float = 2.0


def _repeated_words(df: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words covered by three-word windows found twice or
    more in the text.  Windows are compared by a 64-bit hash; sorting them puts
    equal ones side by side, so the work is n log n for any text."""
    word = lambda i: F.get("_w", i)
    hashes = F.transform(
        F.sequence(F.lit(0), F.size("_w") - 3), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))
    )
    none = F.array().cast("array<struct<h:bigint,at:int>>")
    placed = F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    same = lambda x, i: F.coalesce(F.get("_s", i)["h"] == x["h"], F.lit(False))
    starts = F.sort_array(
        F.transform(F.filter("_s", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])
    )
    covered = F.aggregate(
        starts,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, at: F.struct(at.alias("last"), (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return (
        df.withColumn("_h", F.when(F.size("_w") >= 3, hashes).otherwise(F.array().cast("array<bigint>")))
        .withColumn("_s", F.when(F.size(F.array_distinct("_h")) == F.size("_h"), none).otherwise(placed))
        .withColumn("n_repeat_words", covered.cast("long"))
        .drop("_w", "_h", "_s")
    )


def measure(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """The columns ``keep`` and the counts in COUNTS, one row per input row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), has_word)
    length = lambda without: F.length(F.translate(text, without, "")).cast("long")
    return _repeated_words(
        docs.select(
            *keep,
            words_of(F.col("text")).alias("_w"),
            lines.alias("_lines"),
            length(" \t\n\x0b\x0c\r").alias("word_chars"),
            (F.length(text) - length(SYMBOLS)).alias("n_symbols"),
        )
        .withColumn("n_words", F.size("_w").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_lines", F.size("_lines"))
    )


def failures(rules: Rules) -> tuple[Column, Column]:
    """Whether a measured document fails a basic rule, and whether it fails any."""
    n, low, high = F.col("n_words"), *rules.mean_word_chars
    base = (n < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeat_words * n)
    more = (
        (100 * F.col("n_symbols") > rules.max_symbols * n)
        | (100 * F.col("n_dup_lines") > rules.max_dup_lines * F.col("_lines"))
        | (F.col("word_chars") < low * n)
        | (F.col("word_chars") > high * n)
    )
    return base, base | more


def host_rates(judged: DataFrame, rules: Rules) -> DataFrame:
    """Failure rate per host, shrunk with a beta prior fitted by moments, and whether
    the host is distrusted.

    The prior's mean is the mean rate of all hosts; its weight follows from how
    much more the hosts' rates differ than chance alone explains.  It is two
    numbers, computed from one aggregate row.
    """
    hosts = judged.groupBy("_host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("_failed").cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    fit = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("n_docs")).alias("inv")
    ).first()
    mean = min(max(fit["mean"] or 0.0, 1e-6), 1 - 1e-6)
    spread = mean * (1 - mean)
    excess = max((fit["var"] or 0.0) - spread * (fit["inv"] or 0.0), spread * 1e-3)
    weight = max(spread / excess - 1, 1e-3)
    limit = min(rules.distrust_rate, mean + rules.distrust_above * (spread / (weight + 1)) ** 0.5)
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.withColumns({"rate": shrunk, "distrusted": shrunk > limit})


def judge(docs: DataFrame, host: str = "source", rules: Rules = Rules()) -> DataFrame:
    """doc_id, the counts, base_failed, host_distrusted and kept, per input row."""
    base, any_failed = failures(rules)
    key = [F.col("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_host")]
    path = work_area(docs.sparkSession, "quality-measures")
    measure(docs, [*key, F.xxhash64("text").alias("_text")]).withColumns(
        {"base_failed": base, "_failed": any_failed}
    ).write.parquet(path)
    judged = docs.sparkSession.read.parquet(path)
    # A host can hold a large share of all documents: spread each over several join keys.
    judged = judged.withColumn("_part", F.pmod("_text", F.lit(HOST_PARTS)))
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)).cast("array<bigint>")).alias("_part")
    bad = host_rates(judged, rules).where("distrusted").select("_host", parts, F.lit(True).alias("_bad"))
    distrusted = F.coalesce(F.col("_bad"), F.lit(False))
    return judged.join(bad, ["_host", "_part"], "left").select(
        "doc_id",
        *COUNTS,
        "base_failed",
        distrusted.alias("host_distrusted"),
        (~F.col("base_failed") & ~(distrusted & F.col("_failed"))).alias("kept"),
        "_text",
    )


def keep_good(docs: DataFrame, host: str = "source", rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    good = judge(docs, host, rules).where("kept").select(F.col("doc_id").alias("_id"), "_text").distinct()
    same = docs["doc_id"].eqNullSafe(good["_id"]) & (F.xxhash64(docs["text"]) == good["_text"])
    return docs.join(good, same, "left_semi")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document of the documents table."""
    return judge(read_table(spark, base_dir, "documents")).drop("_text")
