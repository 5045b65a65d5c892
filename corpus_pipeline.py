"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the
folder of the input tables.  ``run`` writes every stage's result below the
session's checkpoint folder and reads it again for the next one, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm import benchmark_leaks, host_quality, near_duplicates, packing, repeated_lines
from cardmill.llm.columns import has_word
from cardmill.session import work_area
from cardmill.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return host_quality.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages of lines that occurred before out of the texts.  A document
    of which no word is left goes."""
    changed = repeated_lines.remove_repeated_lines(docs).where((F.col("n_removed_lines") == 0) | has_word(F.col("text")))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and one row of those
    with equal texts that share a doc_id or have none."""
    kept, key = near_duplicates.keep_one_of_each(docs), F.xxhash64(F.coalesce("doc_id", F.lit(-1)), "text")
    table = work_area(spark, "repeated_rows")
    docs.groupBy(key.alias("_key")).count().where("count > 1").select("_key").write.parquet(table)
    repeated = spark.read.parquet(table)
    if repeated.isEmpty():
        return kept
    # Only repeated rows are moved; the texts of all others stay in place.
    keyed = kept.withColumn("_key", key)
    once = keyed.join(repeated, "_key", "left_semi").dropDuplicates(["doc_id", "text"])
    return keyed.join(repeated, "_key", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    return benchmark_leaks.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and gives every piece its place in a sequence."""
    return packing.pack(packing.cut_documents(docs, packing.default_tokenizer()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, table = read_table(spark, sf_dir, "documents"), work_area(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{table}/{i}")
        docs = spark.read.parquet(f"{table}/{i}")
    return docs
