"""Declared datasets, dimension layout and audit constants.

The incoming files carry three datasets (users, cards, transactions).  Their
declared columns and types below are what bronze binds CSV cells to; the
delivered tables add the lane columns ``client_code`` and ``load_date``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Dataset name (file-name prefix before '_') -> delivered table name.
DATASET_TABLES = {"users": "cardholders", "cards": "cards", "transactions": "card_txns"}

# Declared columns of each incoming file, in declared order.
USERS_COLUMNS = [
    ("id", "bigint"),
    ("name", "string"),
    ("current_age", "int"),
    ("retirement_age", "int"),
    ("birth_year", "int"),
    ("birth_month", "int"),
    ("gender", "string"),
    ("address", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("per_capita_income", "double"),
    ("yearly_income", "double"),
    ("total_debt", "double"),
    ("credit_score", "int"),
    ("num_credit_cards", "int"),
]

CARDS_COLUMNS = [
    ("id", "bigint"),
    ("client_id", "bigint"),
    ("card_brand", "string"),
    ("card_type", "string"),
    ("card_number", "bigint"),
    ("expires", "string"),
    ("cvv", "int"),
    ("has_chip", "string"),
    ("num_cards_issued", "int"),
    ("credit_limit", "string"),
    ("acct_open_date", "string"),
    ("year_pin_last_changed", "int"),
    ("card_on_dark_web", "string"),
]

TRANSACTIONS_COLUMNS = [
    ("id", "bigint"),
    ("date", "string"),
    ("client_id", "bigint"),
    ("card_id", "bigint"),
    ("amount", "string"),
    ("use_chip", "string"),
    ("merchant_id", "bigint"),
    ("merchant_city", "string"),
    ("merchant_state", "string"),
    ("zip", "int"),
    ("mcc", "int"),
    ("errors", "string"),
]

DECLARED_COLUMNS = {
    "users": USERS_COLUMNS,
    "cards": CARDS_COLUMNS,
    "transactions": TRANSACTIONS_COLUMNS,
}

LANE_COLUMNS = ["tax_year", "client_code", "load_date"]


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type for a simple SQL type name such as ``bigint``."""
    return _TYPES[name.strip().lower()]


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """StructType of (name, Spark SQL type name) pairs, all nullable."""
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in columns])


# Audit values written by the silver transform and the dimension merge.
AUDIT_USER = "cpprod"
ACTIVE = "A"
INACTIVE = "D"

# The versioned user dimension, in its published column order.
DIMENSION_COLUMNS = [
    ("StartDate", "date"),
    ("EndDate", "date"),
    ("UserId", "bigint"),
    ("UserName", "string"),
    ("Gender", "string"),
    ("BirthYear", "int"),
    ("BirthMonth", "int"),
    ("CurrentAge", "int"),
    ("RetirementAge", "int"),
    ("UserAddress1", "string"),
    ("UserAddress2", "double"),
    ("UserAddress3", "double"),
    ("PerCapitaIncome", "double"),
    ("UserIncome", "double"),
    ("UserDebt", "double"),
    ("CreditScore", "int"),
    ("TotalCreditLimit", "double"),
    ("NumOfCards", "int"),
    ("BatchId", "string"),
    ("ActiveStatus", "string"),
    ("CreateDate", "date"),
    ("CreateUser", "string"),
    ("CreateProcess", "string"),
    ("UpdateDate", "date"),
    ("UpdateUser", "string"),
    ("UpdateProcess", "string"),
]
DIMENSION_NAMES = [n for n, _ in DIMENSION_COLUMNS]
DIMENSION_KEY = "UserId"

# Columns compared by the dimension merge to detect a changed user, in order.
TRACKED_COLUMNS = [
    "UserName",
    "Gender",
    "BirthYear",
    "BirthMonth",
    "CurrentAge",
    "RetirementAge",
    "UserAddress1",
    "UserAddress2",
    "UserAddress3",
    "PerCapitaIncome",
    "UserIncome",
    "UserDebt",
    "CreditScore",
    "TotalCreditLimit",
    "NumOfCards",
    "BatchId",
]

# The narrower tracking of the create-carrying merge variant.
CARRY_TRACKED_COLUMNS = [
    "Gender",
    "BirthYear",
    "BirthMonth",
    "CurrentAge",
    "RetirementAge",
    "UserAddress1",
    "UserAddress2",
    "UserAddress3",
    "PerCapitaIncome",
    "UserIncome",
    "UserDebt",
    "CreditScore",
    "NumOfCards",
]

# The versioned card dimension: keys, tracked columns and audit columns.
CARD_DIMENSION_KEYS = ["client_code", "id"]
CARD_DIMENSION_COLUMNS = [
    ("client_code", "string"),
    *CARDS_COLUMNS,
    ("StartDate", "date"),
    ("EndDate", "date"),
    ("ActiveStatus", "string"),
    ("CreateDate", "date"),
    ("CreateUser", "string"),
    ("UpdateDate", "date"),
    ("UpdateUser", "string"),
]

# Gold card extract columns (22) and transaction extract columns (23).
CARD_EXTRACT_NAMES = [
    "UserId", "UserName", "CardId", "CardNumber", "CardType", "CardBrand", "ExpireeDate",
    "CardCVV", "NumCards", "CreditLimit", "OpenDate", "CloseDate", "PinChangeYear", "ChipInd",
    "DarkWebInd", "BatchId", "CreateDate", "CreateUser", "CreateProcess", "UpdateDate",
    "UpdateUser", "UpdateProcess",
]
TRANSACTION_EXTRACT_NAMES = [
    "UserId", "UserName", "TransId", "TransDate", "CardId", "CardBrand", "CardType", "CardNumber",
    "TransAmount", "TransType", "MerchantId", "MerchantCity", "MerchantState", "ZipCode", "MCC",
    "TransErrors", "BatchId", "CreateDate", "CreateUser", "CreateProcess", "UpdateDate",
    "UpdateUser", "UpdateProcess",
]
