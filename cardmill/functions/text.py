"""Text forms of values and date parts of transaction time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(value: Column | str) -> Column:
    """Shortest round-trip decimal text of a double in plain notation.

    Spark prints doubles outside [1e-3, 1e7) in scientific notation
    (``1.0E7``); this rewrites such text to plain digits (``10000000.0``) so
    the form is the same for every magnitude.  Whole values end in ``.0``.
    """
    text = _col(value).cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign, lead, frac, exp = (F.regexp_extract(text, sci, i) for i in range(1, 5))
    # Rewritten inside a function of its parts, so that each is stated once: merges
    # compare many numbers, and stating a part wherever it is used made huge plans.
    parts = F.struct(
        sign.alias("sign"), lead.alias("lead"), F.regexp_replace(frac, "0+$", "").alias("frac"), exp.try_cast("int").alias("exp")
    )
    return F.when(text.contains("E"), F.get(F.transform(F.array(parts), _plain), 0)).otherwise(text)


def _plain(parts: Column) -> Column:
    """Plain digits of a number in scientific notation."""
    sign, lead, frac, exp = (parts[name] for name in ("sign", "lead", "frac", "exp"))
    flen = F.length(frac)
    # Positive exponent: move the point right, padding with zeros if needed.
    whole = F.concat(sign, lead, frac, F.repeat(F.lit("0"), F.greatest(exp - flen, F.lit(0))), F.lit(".0"))
    # Otherwise the point falls inside the fraction digits.
    split = F.concat(sign, lead, frac.substr(F.lit(1), exp), F.lit("."), frac.substr(exp + 1, flen))
    positive = F.when(flen <= exp, whole).otherwise(split)
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), lead, frac)
    return F.when(exp >= 0, positive).otherwise(negative)


def day_of(time_text: Column | str) -> Column:
    """Calendar day of 'YYYY-MM-DD HH:MM:SS' text: its first ten characters."""
    head = F.substring(_col(time_text), 1, 10)
    return F.try_to_timestamp(head, F.lit("yyyy-MM-dd")).cast("date")


def month_of(time_text: Column | str) -> Column:
    """'YYYY-MM' of transaction time text: its first seven characters."""
    return F.substring(_col(time_text), 1, 7)
