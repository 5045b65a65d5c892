"""Column functions: money text, double text form, CSV cells, fingerprints."""

from __future__ import annotations

import pytest

from cardmill.functions import double_text, money_value
from cardmill.functions.fingerprint import null_safe_fingerprint, row_fingerprint, with_fingerprint


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("$63.82", 63.82),
        ("$-12.50", -12.5),
        ("$5972", 5972.0),
        ("$1,234.00", None),
        ("$12,400", None),
        ("", None),
        ("N/A", None),
        (None, None),
        ("$$7.5", 7.5),
        ("-$3", -3.0),
    ],
)
def test_money_value(spark, text, expected):
    assert _one(spark, money_value("v"), text, "v string") == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        (38198.0, "38198.0"),
        (44.91, "44.91"),
        (-80.07, "-80.07"),
        (1e7, "10000000.0"),
        (12345678.5, "12345678.5"),
        (-1.25e8, "-125000000.0"),
        (1.2345e10, "12345000000.0"),
        (0.001, "0.001"),
        (0.00015, "0.00015"),
        (-2.5e-7, "-0.00000025"),
        (0.0, "0.0"),
        (None, None),
    ],
)
def test_double_text_plain_shortest(spark, value, expected):
    assert _one(spark, double_text("v"), value, "v double") == expected


def test_fingerprints_on_null_shift_and_separator(spark):
    # Made-up pairs of rows that only differ by where a null or a '|' sits.
    df = spark.createDataFrame(
        [(1, None, "a"), (2, "a", None), (3, "a|b", "c"), (4, "a", "b|c"), (5, "x||", "y"), (6, "x", "||y")],
        "k int, c1 string, c2 string",
    )
    rows = {
        r.k: (r.p, r.n)
        for r in df.select("k", row_fingerprint(df, ["c1", "c2"]).alias("p"), null_safe_fingerprint(df, ["c1", "c2"]).alias("n")).collect()
    }
    assert rows[1][0] == rows[2][0]
    assert rows[1][1] != rows[2][1]
    assert rows[3][1] != rows[4][1]
    assert rows[5][0] == rows[6][0]
    assert rows[5][1] != rows[6][1]


def test_with_fingerprint_matches_column_form(spark):
    df = spark.createDataFrame([(1, 2.5, None), (2, 1e9, "z")], "k int, d double, s string")
    a = with_fingerprint(df, ["d", "s"], null_safe=True).select("k", "fingerprint")
    b = df.select("k", null_safe_fingerprint(df, ["d", "s"]).alias("fingerprint"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_number_texts_keep_plans_small(spark):
    values = [1.5, -1.25e7, 12345678.912345, 1e-5, -3.25e-9, 1e22, float("nan"), float("-inf"), None]
    texts = ["1.5", "-12500000.0", "12345678.912345", "0.00001", "-0.00000000325", "1" + "0" * 22 + ".0", "NaN", "-Infinity", None]
    found = spark.createDataFrame(list(enumerate(values)), "i int, v double").select("i", double_text("v").alias("t"))
    assert [r["t"] for r in found.orderBy("i").collect()] == texts
    assert found._jdf.queryExecution().logical().toString().count("regexp_extract") <= 4
