"""Card features, user groups, restated spend and masked rows (small rows made up)."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
from collections import Counter

import pytest
from compare import assert_matches_duckdb
from pyspark.sql import functions as F

from cardmill.jobs import reports
from cardmill.jobs.extracts import credit_transactions_extract, debit_transactions_extract
from cardmill.operators import fraud, quality, sharing
from cardmill.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (reports.card_velocity_features, fraud.CARD_VELOCITY_FEATURES_DUCKDB_SQL),
        (reports.spend_restatements, quality.SPEND_RESTATEMENTS_DUCKDB_SQL),
    ],
)
def test_matches_duckdb(spark, data_root, folder, job, sql):
    base = str(data_root / folder)
    assert assert_matches_duckdb(job(spark, base), base, sql)


def test_velocity_at_the_edges_of_its_windows(spark):
    start = dt.datetime(2024, 3, 30, 23, 30)
    r = random.Random(4)
    offsets = [0, 0, 1, 3599, 3600, 3601, 86399, 86400, 86401, *(r.randrange(4 * 86400) for _ in range(60))]
    rows = [(i, 5, str(start + dt.timedelta(seconds=s)), f"${i}.25" if i % 7 else None, dt.date(2024, 4, 5)) for i, s in enumerate(offsets)]
    odd = [(900, 5, "2024-02-30 10:00:00", "$1", rows[0][4]), (901, 5, "soon", "$1", rows[0][4]), (902, 5, None, "$1", rows[0][4])]
    txns = spark.createDataFrame([*rows, rows[3], *odd], "id long, card_id long, date string, amount string, load_date date")
    expected = []
    for i, s in enumerate(offsets):
        before = [k for k, t in enumerate(offsets) if s - 86400 <= t < s]
        values = [k + 0.25 for k in before if k % 7]
        hour = sum(s - 3600 <= offsets[k] for k in before)
        expected.append((i, 5, rows[i][2], hour, len(before), round(sum(values), 2) if values else None))
    assert sorted(map(tuple, fraud.card_velocity_features(txns).collect())) == expected


def test_user_groups(spark, data_root):
    txns = spark.createDataFrame([(1, 10), (2, 10), (2, 10), (None, 20), (7, 30), (9, 9), (-4, 50)], "client_id long, card_id long")
    cards = spark.createDataFrame([(20, 3), (20, 2), (30, 8), (40, None), (1, 6)], "id long, client_id long")
    found = {tuple(r) for r in fraud.linked_user_groups(txns, cards).collect()}
    assert found == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (7, 7, 2), (8, 7, 2), (9, 9, 1), (6, 6, 1), (-4, -4, 1)}


def test_user_groups_of_a_feed(spark, data_root):
    base = str(data_root / "sf0.01")
    txns, cards = read_table(spark, base, "card_txns"), read_table(spark, base, "cards")
    touched = txns.select("client_id", "card_id").union(cards.select("client_id", "id")).dropna(subset=["client_id"]).distinct().collect()
    low = {u: u for u, _ in touched}
    changed = True
    while changed:
        card_low: dict = {}
        for u, c in touched:
            card_low[c] = min(card_low.get(c, low[u]), low[u])
        new = {u: low[u] for u in low}
        for u, c in touched:
            new[u] = min(new[u], card_low[c])
        changed, low = new != low, new
    sizes = Counter(low.values())
    found = {tuple(r) for r in reports.linked_user_groups(spark, base).collect()}
    assert found == {(u, g, sizes[g]) for u, g in low.items()}


def test_tokens_are_keyed_hashes(spark):
    secret = b"made up for the test" * 5
    (row,) = spark.createDataFrame([(1234,)], "n long").select(sharing.keyed_token(F.col("n"), secret), sharing.keyed_token(F.lit(None), secret)).collect()
    assert tuple(row) == (hmac.new(secret, b"1234", hashlib.sha256).hexdigest(), None)


def test_masked_share(spark, data_root):
    base = str(data_root / "sf0.001")
    plain = debit_transactions_extract(spark, base).union(credit_transactions_extract(spark, base)).select("TransId", "CardNumber", "UserId").distinct().collect()
    one, again, other = (reports.masked_transactions_share(spark, base, s).collect() for s in (b"a", b"a", b"b"))
    assert Counter(one) == Counter(again) and not {r["CardToken"] for r in one} & {r["CardToken"] for r in other} - {None}
    assert len(one) == debit_transactions_extract(spark, base).count() + credit_transactions_extract(spark, base).count()
    cards, users = ({r[c] for r in plain} for c in ("CardNumber", "UserId"))
    assert len({r["CardToken"] for r in one}) == len(cards) and len({r["UserToken"] for r in one}) == len(users)
    assert {r["CardLast4"] for r in one} == {None if c is None else str(c)[-4:] for c in cards}
    assert not {"UserId", "UserName", "CardId", "CardNumber", "BatchId", "CreateUser"} & set(one[0].asDict())
    by_default = [reports.masked_transactions_share(spark, base).select("CardToken").distinct().collect() for _ in range(2)]
    assert set(by_default[0]) == set(by_default[1])
