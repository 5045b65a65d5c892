"""Erasing users from all tables and raw files."""

from __future__ import annotations

import csv
from collections import Counter

import pytest
from compare import normalised

from cardmill.jobs import reports
from cardmill.plans import erasure
from cardmill.sources.tables import read_table


def _line_users(lines) -> dict:
    """line_id -> user, read with a plain CSV reader."""
    key = lambda r: (r["tax_year"], r["client_code"], r["load_date"], r["file_name"].strip())
    cells = lambda r: next(csv.reader([r["line"].rstrip("\r")]), [])
    headers = {key(r): [c.strip().lower() for c in cells(r)] for r in lines if r["line_no"] == 1}
    found = {}
    for r in lines:
        name = {"users": "id", "cards": "client_id", "transactions": "client_id"}.get(key(r)[3].split("_")[0])
        header = headers.get(key(r), [])
        if r["line_no"] > 1 and name in header and header.index(name) < len(cells(r)):
            text = cells(r)[header.index(name)].strip()
            found[r["line_id"]] = int(text) if text.lstrip("-").isdigit() else None
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_users_are_gone_and_all_else_stays(spark, data_root, scratch, folder):
    base = str(data_root / folder)
    before = {name: read_table(spark, base, name).collect() for name in erasure.USER_COLUMNS}
    active = {r["UserId"] for r in before["holder_versions"] if r["ActiveStatus"] == "A"}
    gone = {r["UserId"] for r in before["holder_versions"]} - active - {None}
    # Users of the deliveries too, as departed ones may have no rows there.
    gone |= {r["client_id"] for r in before["card_txns"][:3]} - {None}
    receipts = reports.erase_departed_users(spark, base, sorted(gone), scratch).collect()
    by_line = _line_users(before["landing_lines"])
    expected = {}
    for name, (column, _) in erasure.USER_COLUMNS.items():
        user = (lambda r: by_line.get(r["line_id"])) if column is None else (lambda r, c=column: r[c])
        expected[name] = Counter(user(r) for r in before[name])
        left = erasure.written_table(spark, scratch, name)
        assert left.columns == read_table(spark, base, name).columns
        assert normalised(left.collect()) == normalised(r for r in before[name] if user(r) not in gone)
    assert sorted(map(tuple, receipts)) == sorted((u, *(expected[name][u] for name in expected)) for u in gone)
    written = {name: erasure.written_table(spark, scratch, name) for name in before}
    again = erasure.erase_users(written, erasure.written_table(spark, scratch, "users"), f"{scratch}/again")
    assert all(set(r[1:]) == {0} for r in again.collect())
    with pytest.raises(ValueError):
        reports.erase_departed_users(spark, base, [1], scratch)


def test_a_stopped_run_is_finished_by_the_next(spark, data_root, scratch, monkeypatch):
    base = str(data_root / "odd")
    write, written = erasure.write_text, []

    def stop_at_cards(spark, path, text):
        if path.endswith("cards.location"):
            raise OSError("stopped for the test")
        written.append(text)
        write(spark, path, text)

    with monkeypatch.context() as patched:
        patched.setattr(erasure, "write_text", stop_at_cards)
        with pytest.raises(OSError):
            reports.erase_departed_users(spark, base, out_dir=scratch)
    assert erasure.written_table(spark, scratch, "cards") is None and len(written) == 3
    assert sorted(reports.erase_departed_users(spark, base, out_dir=scratch).collect()) == sorted(reports.erase_departed_users(spark, base).collect())


def test_departed_users(spark):
    rows = [(1, "A"), (1, "D"), (2, "D"), (3, None), (None, "D")]
    found = erasure.departed_users(spark.createDataFrame(rows, "UserId long, ActiveStatus string"))
    assert sorted(u for (u,) in found.collect()) == [2, 3]
