"""Column expressions shared by the operators; all run JVM-side."""
from cardmill.functions.fingerprint import null_safe_fingerprint, row_fingerprint, value_text
from cardmill.functions.money import money_value
from cardmill.functions.text import day_of, double_text, month_of

__all__ = [
    "day_of",
    "double_text",
    "money_value",
    "month_of",
    "null_safe_fingerprint",
    "row_fingerprint",
    "value_text",
]
