"""Merchants, expired cards, drift, reconciliation and late loads (small rows made up)."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from compare import assert_matches_duckdb, normalised

from cardmill.functions.chance import at_least
from cardmill.jobs import dimension, reports
from cardmill.jobs.extracts import credit_transactions_extract, debit_transactions_extract
from cardmill.operators import dimension as dim
from cardmill.operators import drift, fraud, merchants, reconciliation
from cardmill.plans import late_history
from cardmill.schemas import DECLARED_COLUMNS, struct_of
from cardmill.sources import storage
from cardmill.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (reports.merchant_first_seen, merchants.MERCHANT_FIRST_SEEN_DUCKDB_SQL),
        (reports.card_expiry_exposure, fraud.CARD_EXPIRY_EXPOSURE_DUCKDB_SQL),
        (reports.delivery_drift_check, drift.DELIVERY_DRIFT_CHECK_DUCKDB_SQL),
        (reports.gold_transaction_reconciliation, reconciliation.GOLD_TRANSACTION_RECONCILIATION_DUCKDB_SQL),
        (dimension.user_dimension_history_depth, dim.USER_DIMENSION_HISTORY_DEPTH_DUCKDB_SQL),
        (dimension.user_history_late_loads, late_history.USER_HISTORY_LATE_LOADS_DUCKDB_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_matches_duckdb(spark, data_root, folder, job, sql):
    base = str(data_root / folder)
    assert assert_matches_duckdb(job(spark, base), base, sql)


def test_every_delivered_row_and_gold_row_is_accounted_for(spark, data_root):
    base = str(data_root / "odd")
    rows = reports.gold_transaction_reconciliation(spark, base).collect()
    assert sum(r["delivered_rows"] for r in rows) == read_table(spark, base, "card_txns").count()
    assert sum(r["debit_rows"] for r in rows) == debit_transactions_extract(spark, base).count()
    assert sum(r["credit_rows"] for r in rows) == credit_transactions_extract(spark, base).count()


@pytest.mark.parametrize("share", [Fraction(1, 50), Fraction(1, 3), Fraction(9, 10)])
def test_chance_equals_the_exact_sum(share):
    cases = [(k, n) for n in (1, 2, 7, 40, 300) for k in {0, 1, n // 3, n // 2, n}]
    exact = [float(sum(comb(n, i) * share**i * (1 - share) ** (n - i) for i in range(k, n + 1))) for k, n in cases]
    found = at_least(*(np.array(v) for v in zip(*cases)), float(share))
    assert np.allclose(found, exact, rtol=1e-9, atol=1e-14)


def test_theft_points(spark):
    r = random.Random(3)
    pays = [(r.randrange(12), r.randrange(300)) for _ in range(900)] + [(99, c) for c in range(0, 300, 10)] * 3 + [(None, 5), (3, 9999), (4, None)]
    cards = [(c, "YES" if c % 10 == 0 else r.choice(["No", "yes", None])) for c in range(300)] + [(0, "No"), (1, None)]
    found = merchants.merchant_theft_points(
        spark.createDataFrame(pays, "merchant_id long, card_id long"), spark.createDataFrame(cards, "id long, card_on_dark_web string")
    ).collect()
    at = {}
    for merchant, card in pays:
        if merchant is not None and card is not None and card < 300:
            at.setdefault(merchant, set()).add(card)
    everywhere = set().union(*at.values())
    p = sum(c % 10 == 0 for c in everywhere) / len(everywhere)
    assert {row["merchant_id"] for row in found} == set(at)
    for merchant, n, k, chance in found:
        assert (n, k) == (len(at[merchant]), sum(c % 10 == 0 for c in at[merchant]))
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1))
        assert chance == pytest.approx(exact if exact >= 1e-12 else 0, rel=1e-8)
    assert next(row["chance"] for row in found if row["merchant_id"] == 99) == 0


def _deliveries(spark):
    """Four loads of three users: unchanged, changed back and forth, sent twice with different values."""
    columns = struct_of([("client_code", "string"), *DECLARED_COLUMNS["users"], ("load_date", "date")])
    days = [dt.date(2024, m, 5) for m in (1, 2, 3, 4)]
    debts = {1: [5.0, 5.0, 5.0, 5.0], 2: [1.0, 2.0, 1.0, 1.0], 3: [7.0, None, 7.0, 8.0]}
    row = lambda user, debt, day: ("001", user, "A b", *[None] * 10, debt, None, None, day)
    rows = [row(u, d, day) for u, all_debts in debts.items() for d, day in zip(all_debts, days)]
    rows += [row(1, 6.0, days[1]), rows[0], ("002", 1, *row(1, 5.0, days[3])[2:])]
    return days, spark.createDataFrame([tuple(v) for v in rows], columns)


def test_history_does_not_depend_on_the_order_of_its_loads(spark, scratch):
    days, users = _deliveries(spark)
    results = []
    for i, order in enumerate([*itertools.permutations(days[:3]), (days[3], days[0], days[0])]):
        history = late_history.UserHistory(spark, f"{scratch}/{i}")
        for day in dict.fromkeys([*order, *days]) if i else [*days, days[1]]:
            history.merge(day, users.where(users.load_date == day))
        results.append(normalised(history.versions().collect()))
        assert [tuple(r) for r in history.left_out().collect()] == [("001", 1, 2, days[1])]
    assert all(r == results[0] for r in results)
    short = history.versions().select("client_code", "id", "total_debt", "loads", "StartDate", "EndDate", "ActiveStatus").collect()
    jan, feb, mar, apr = days
    assert sorted(map(tuple, short), key=lambda r: (r[0], r[1], r[4])) == [
        ("001", 1, 5.0, 3, jan, None, "A"),
        ("001", 2, 1.0, 1, jan, feb, "D"),
        ("001", 2, 2.0, 1, feb, mar, "D"),
        ("001", 2, 1.0, 2, mar, None, "A"),
        ("001", 3, 7.0, 1, jan, feb, "D"),
        ("001", 3, None, 1, feb, mar, "D"),
        ("001", 3, 7.0, 1, mar, apr, "D"),
        ("001", 3, 8.0, 1, apr, None, "A"),
        ("002", 1, 5.0, 1, apr, None, "A"),
    ]


def test_a_stopped_merge_leaves_the_history_before_it(spark, scratch, monkeypatch):
    days, users = _deliveries(spark)
    history = late_history.UserHistory(spark, scratch)
    history.merge(days[2], users.where(users.load_date == days[2]))
    before = normalised(history.versions().collect())

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(late_history, "write_text", stop)
        with pytest.raises(OSError):
            history.merge(days[1], users.where(users.load_date == days[1]))
    again = late_history.UserHistory(spark, scratch)
    assert normalised(again.versions().collect()) == before
    again.merge(days[1], users.where(users.load_date == days[1]))
    assert again.versions().count() > len(before) and storage.path_exists(spark, f"{scratch}/commits/00000002.json")


def test_a_corrected_load_replaces_its_first_delivery(spark, scratch):
    days, users = _deliveries(spark)
    history = late_history.UserHistory(spark, scratch)
    history.merge(days[0], users.where(users.load_date == days[0]))
    history.merge(days[0], users.where("id = 2 and total_debt = 2.0"))
    assert [(r["id"], r["total_debt"], r["StartDate"]) for r in history.versions().collect()] == [(2, 2.0, days[0])]


def test_no_deliveries(spark, scratch):
    history = late_history.UserHistory(spark, scratch)
    assert history.versions().count() == history.left_out().count() == 0
