"""Change-detection fingerprints over the tracked columns of a row.

``row_fingerprint`` is the merge's comparison: MD5 of the '||'-joined text of
the non-null values.  Nulls are skipped, so ``(null, 'a')`` and
``('a', null)`` collide, and a value holding '||' can collide too; the merge
keeps this behaviour so that versions compare as they always have.
``null_safe_fingerprint`` writes every column as ``len:text`` or ``~`` for
null, which makes both kinds of collision impossible.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmill.functions.text import double_text


def value_text(col: Column, dtype: T.DataType) -> Column:
    """Text form used in fingerprints: decimal integers, ISO dates, plain doubles."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(col)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def _texts(df: DataFrame, columns: list[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [value_text(F.col(c), types[c]) for c in columns]


def row_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """md5 of the '||'-joined text of the non-null values of ``columns``."""
    return F.md5(F.concat_ws("||", *_texts(df, columns)))


def null_safe_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """md5 of the '|'-joined ``length:text`` (or ``~`` for null) of each column.

    Prefer ``with_fingerprint(..., null_safe=True)`` on wide rows: it computes
    each text form once instead of once per use.
    """
    return F.md5(F.concat_ws("|", *[_length_prefixed(t) for t in _texts(df, columns)]))


def _length_prefixed(text: Column) -> Column:
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def with_fingerprint(df: DataFrame, columns: list[str], name: str = "fingerprint", null_safe: bool = False) -> DataFrame:
    """``df`` plus a fingerprint column, with the text forms computed in their
    own projection (each once) before they are joined and hashed."""
    temp = [f"_fp_text_{i}" for i in range(len(columns))]
    texts = df.select("*", *[t.alias(n) for t, n in zip(_texts(df, columns), temp)])
    parts = [_length_prefixed(F.col(n)) for n in temp] if null_safe else [F.col(n) for n in temp]
    joined = F.concat_ws("|" if null_safe else "||", *parts)
    return texts.withColumn(name, F.md5(joined)).drop(*temp)


def content(df: DataFrame) -> str:
    """A text that changes when the rows do, in any order."""
    return content_by_load(df.withColumn("load_date", F.lit(0)), [c for c in df.columns if c != "load_date"]).get(0, "")


def contents(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``keys`` and ``content``, a text that changes when the rows of the keys do, in any order."""
    half = F.conv(F.substring("_row", 1, 15), 16, 10).cast("decimal(38,0)")
    rows = with_fingerprint(df.select(*keys, *(c for c in columns if c not in keys)), columns, "_row", null_safe=True)
    return rows.groupBy(*keys).agg(F.concat_ws(":", F.count("*"), F.sum(half)).alias("content"))


def content_by_load(df: DataFrame, columns: list[str]) -> dict:
    """load_date -> a text that changes when the rows of that load do, in any order."""
    return {r["load_date"]: r["content"] for r in contents(df, ["load_date"], columns).collect()}


def chained(before: str, *parts: object) -> str:
    """A digest of everything that led to a state: the one before it and what was added."""
    return hashlib.sha256("|".join([before, *map(str, parts)]).encode()).hexdigest()
