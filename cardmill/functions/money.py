"""Money text such as ``$63.82``, ``$-12.50`` or ``$5972`` as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional leading '-', digits with an optional
# fraction.  Thousands separators ('1,234.00'), empty text and words such as
# 'N/A' do not match and give null.
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def money_value(text: Column | str) -> Column:
    """Parse money text: remove every '$', read a plain decimal, else null."""
    col = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_replace(col, r"\$", "")
    return F.when(digits.rlike(DECIMAL_PATTERN), digits.cast("double"))
