"""Removal of passages of lines that occur again, within or across documents.

Every run of three consecutive lines is a window, hashed from the lines.  A
window found more than once keeps its first occurrence (smallest document id,
then smallest line number); the lines of all later ones are removed, windows
that overlap being merged.  A window without any word never counts.

Defined results: a null text stays null; a text of fewer than three lines has
no window and stays; rows equal in id and text are one document and are treated
alike; a null id sorts first.  A text that loses all its lines becomes empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm.columns import has_word
from cardmill.sources.tables import read_table

WINDOW = 3


def _windows(docs: DataFrame) -> DataFrame:
    """One row per window: its hash, its document (id and text hash), its line."""
    line = lambda i: F.get("_l", i)
    window = lambda i: F.when(
        has_word(F.concat(*(line(i + k) for k in range(WINDOW)))), F.xxhash64(*(line(i + k) for k in range(WINDOW)))
    )
    return (
        docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"), F.split("text", "\n").alias("_l"))
        .where(F.size("_l") >= WINDOW)
        .select("_id", "_text", F.posexplode(F.transform(F.sequence(F.lit(0), F.size("_l") - WINDOW), window)))
        .select("_id", "_text", F.col("pos").alias("_at"), F.col("col").alias("_hash"))
        .where(F.col("_hash").isNotNull())
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences removed from text, and n_removed_lines
    (a column of that name in the input is replaced)."""
    place = F.struct("_id", "_text", "_at")
    repeated = (
        _windows(docs)
        .groupBy("_hash")
        .agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
        .where(~F.col("_first").eqNullSafe(F.col("_last")))
        .select("_hash", "_first")
    )
    later = _windows(docs).join(repeated, "_hash").where(~place.eqNullSafe(F.col("_first")))
    covered = F.array_distinct(
        F.flatten(F.transform(F.collect_set("_at"), lambda p: F.sequence(p, p + WINDOW - 1)))
    )
    drops = later.groupBy("_id", "_text").agg(covered.alias("_drop"))
    rows = docs.select(F.struct("*").alias("_doc"))
    same = rows["_doc"]["doc_id"].eqNullSafe(drops["_id"]) & (F.xxhash64(rows["_doc"]["text"]) == drops["_text"])
    text = F.col("_doc")["text"]
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_drop")
    return (
        rows.join(drops, same, "left")
        .withColumn("_lines", F.when(F.col("_drop").isNotNull(), lines))
        .withColumn("_left", F.when(F.col("_drop").isNotNull(), left))
        .select(
            *(F.col("_doc")[c].alias(c) for c in docs.columns if c not in ("text", "n_removed_lines")),
            F.when(F.col("_drop").isNull(), text)
            .otherwise(F.array_join(F.transform("_left", lambda i: F.get("_lines", i)), "\n"))
            .alias("text"),
            F.when(F.col("_drop").isNull(), 0).otherwise(F.size("_drop")).cast("long").alias("n_removed_lines"),
        )
    )


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with passages of repeated lines removed."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents"))
