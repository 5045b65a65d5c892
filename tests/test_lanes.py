"""Lanes delivered again, missing files and growing tables (files made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from cardmill.jobs.reports import quarantine_bad_transactions
from cardmill.plans.etl import run_etl
from cardmill.schemas import CARDS_COLUMNS, DIMENSION_COLUMNS, TRANSACTIONS_COLUMNS, USERS_COLUMNS, struct_of

LINES = "line_id long, tax_year int, client_code string, load_date date, file_name string, line_no int, line string"
REQUESTS = "request_id long, env string, tax_year int, client_code string, load_date date, file_list string, requested_at timestamp"
MAY, JUNE = dt.date(2024, 5, 5), dt.date(2024, 6, 5)
ALL = "users_data.csv,cards_data.csv,transactions_data.csv"
HEADERS = {
    "users": ",".join(n for n, _ in USERS_COLUMNS),
    "cards": ",".join(n for n, _ in CARDS_COLUMNS),
    "transactions": ",".join(n for n, _ in TRANSACTIONS_COLUMNS),
}
USER = "{},Ann,40,65,1984,5,Female,1 Elm St,1.5,2.5,10,20,30,700,1"
CARD = "{},{},Visa,Debit,4000,12/2030,123,YES,1,$500,01/2020,2021,No"
TRANSACTION = "{},2024-04-20 10:00:00,{},{},$5.00,Chip Transaction,7,Town,XX,123,5411,"


def landing(spark, *files):
    """files: (client, load date, dataset, data lines[, header])."""
    rows = []
    for client, day, dataset, lines, *header in files:
        for i, line in enumerate([*(header or [HEADERS[dataset]]), *lines], 1):
            rows.append((len(rows), 2024, client, day, f"{dataset}_data.csv", i, line))
    return spark.createDataFrame(rows, LINES)


def requests(spark, *lanes):
    return spark.createDataFrame([(i, "prod", 2024, c, d, files, dt.datetime(2024, 7, 1)) for i, (c, d, files) in enumerate(lanes)], REQUESTS)


def lane(client, day, ids=(1,)):
    return [
        (client, day, "users", [USER.format(i) for i in ids]),
        (client, day, "cards", [CARD.format(i, i) for i in ids]),
        (client, day, "transactions", [TRANSACTION.format(i, i, i) for i in ids]),
    ]


def counts(df):
    return {(r["client_code"], r["dataset"]): r["row_count"] for r in df.collect()}


def test_chain_with_a_dataset_nobody_delivered(spark, scratch):
    lines = landing(spark, *[f for f in lane("a", MAY) if f[2] != "transactions"])
    asked = requests(spark, ("a", MAY, "users_data.csv,cards_data.csv"))
    report = run_etl(spark, lines, asked, spark.createDataFrame([], struct_of(DIMENSION_COLUMNS)), scratch)
    found = {r["table_name"]: r["row_count"] for r in report.collect()}
    assert (found["CardsDebit"], found["users"], found["TransData"]) == (1, 1, 0)


def test_chain_replaces_all_gold_rows_of_a_load(spark, scratch):
    asked, start = requests(spark, ("a", MAY, ALL), ("b", MAY, ALL)), spark.createDataFrame([], struct_of(DIMENSION_COLUMNS))
    run = lambda lines: {r["table_name"]: r["row_count"] for r in run_etl(spark, lines, asked, start, scratch).collect()}
    first = run(landing(spark, *lane("a", MAY), *lane("b", MAY, (2,))))
    assert (first["TransDataDebit"], first["TransData"], first["CardsDebit"]) == (2, 2, 2)
    again = [("a", MAY, "cards", []) if f[2] == "cards" else ("a", MAY, "transactions", []) if f[2] == "transactions" else f for f in lane("a", MAY)]
    second = run(landing(spark, *again, *lane("b", MAY, (2,))))
    assert (second["TransDataDebit"], second["TransData"], second["CardsDebit"]) == (1, 1, 1)


def test_quarantine_is_replaced(spark, data_root, scratch):
    base = str(data_root / "sf0.001")
    first = quarantine_bad_transactions(spark, base, scratch).count()
    clean = spark.read.parquet(f"{scratch}/status=clean").drop("reasons")
    clean.write.parquet(f"{scratch}-clean/card_txns.parquet")
    spark.read.parquet(f"{base}/cards.parquet").write.parquet(f"{scratch}-clean/cards.parquet")
    assert first and quarantine_bad_transactions(spark, f"{scratch}-clean", scratch).count() == 0
