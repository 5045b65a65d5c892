"""Data for readers outside the bank: people and cards behind keyed tokens."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.operators.extracts import credit_transactions_extract, debit_transactions_extract


def keyed_token(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of the value's text in hexadecimal digits; null stays null.

    Equal values get equal tokens.  Without the secret no list of all possible values
    helps to find one.  The key is part of the query plan, so plans and event logs of
    jobs that use it must stay inside the bank.
    """
    key = (secret if len(secret) <= 64 else hashlib.sha256(secret).digest()).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ mask for byte in key)) for mask in (0x36, 0x5C))
    hashed = F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(outer, hashed), 256)


def masked_transactions(transactions: DataFrame, cards: DataFrame, users: DataFrame, secret: bytes) -> DataFrame:
    """Debit and credit transactions without names, ids or full numbers; cards and
    users can still be followed by their tokens."""
    # Separate keys, so that a card number and a user id of the same value differ.
    keys = [hashlib.sha256(purpose + secret).digest() for purpose in (b"card:", b"user:")]
    both = [extract(transactions, cards, users) for extract in (debit_transactions_extract, credit_transactions_extract)]
    return both[0].unionByName(both[1]).select(
        "TransId",
        "TransDate",
        keyed_token(F.col("CardNumber"), keys[0]).alias("CardToken"),
        F.right(F.col("CardNumber").cast("string"), F.lit(4)).alias("CardLast4"),
        keyed_token(F.col("UserId"), keys[1]).alias("UserToken"),
        "CardBrand",
        "CardType",
        "TransAmount",
        "TransType",
        "MerchantId",
        "MerchantCity",
        "MerchantState",
        "ZipCode",
        "MCC",
        "TransErrors",
    )
