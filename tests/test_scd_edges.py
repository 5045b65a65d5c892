"""Dimension merges on small hand-built frames (all values made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import normalised
from pyspark.sql import functions as F

from cardmill.operators import scd
from cardmill.schemas import DIMENSION_COLUMNS, DIMENSION_NAMES, struct_of

D0 = dt.date(2024, 1, 1)
AS_OF = dt.date(2024, 2, 1)


def row(**kw):
    base = {n: None for n in DIMENSION_NAMES}
    base.update(
        StartDate=D0, UserId=1, UserName="Ann", Gender="Female", BirthYear=1980, UserIncome=100.0,
        BatchId="users_data", ActiveStatus="A", CreateDate=D0, CreateUser="cpprod", CreateProcess="UsersExtract",
    )
    base.update(kw)
    return tuple(base[n] for n in DIMENSION_NAMES)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), struct_of(DIMENSION_COLUMNS))


def by_key(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.UserId, []).append(r)
    return out


def test_changed_key_closes_and_adds_new_version(spark):
    target = frame(spark, row(UserId=1), row(UserId=2))
    source = frame(spark, row(UserId=1, UserIncome=999.0, StartDate=AS_OF), row(UserId=2, StartDate=AS_OF))
    out = by_key(scd.apply_scd2(target, source, AS_OF))
    one = sorted(out[1], key=lambda r: r.StartDate)
    assert [(r.ActiveStatus, r.EndDate) for r in one] == [("D", AS_OF), ("A", None)]
    new = one[1]
    assert new.UserIncome == 999.0 and new.StartDate == AS_OF and new.UpdateDate == AS_OF
    assert new.UpdateUser == "cpprod" and new.CreateDate is None and new.CreateUser is None
    assert new.CreateProcess is None and new.UpdateProcess is None
    assert [(r.ActiveStatus, r.EndDate) for r in out[2]] == [("A", None)]


def test_null_shift_is_not_a_change_with_the_parity_fingerprint(spark):
    target = frame(spark, row(UserId=1, UserName=None, Gender="Ann"))
    source = frame(spark, row(UserId=1, UserName="Ann", Gender=None))
    out = scd.apply_scd2(target, source, AS_OF)
    assert out.count() == 1


def test_first_versions_for_unknown_null_and_closed_only_keys(spark):
    target = frame(spark, row(UserId=5, ActiveStatus="D", EndDate=D0))
    source = frame(spark, row(UserId=5), row(UserId=None), row(UserId=7))
    out = scd.apply_scd2(target, source, AS_OF)
    firsts = out.filter(F.col("StartDate") == F.lit(AS_OF)).collect()
    assert sorted((r.UserId is None, r.UserId) for r in firsts) == [(False, 5), (False, 7), (True, None)]
    for r in firsts:
        assert (r.ActiveStatus, r.CreateDate, r.CreateUser, r.UpdateDate, r.UpdateUser) == ("A", AS_OF, "cpprod", None, None)
    closed = out.filter(F.col("ActiveStatus") == "D").collect()
    assert len(closed) == 1 and closed[0].EndDate == D0


def test_empty_target_gives_first_versions_and_empty_source_changes_nothing(spark):
    source = frame(spark, row(UserId=1), row(UserId=2))
    empty = frame(spark)
    assert scd.apply_scd2(empty, source, AS_OF).count() == 2
    target = frame(spark, row(UserId=1), row(UserId=2, ActiveStatus="D", EndDate=D0))
    assert normalised(scd.apply_scd2(target, empty, AS_OF).collect()) == normalised(target.collect())


def test_soft_delete_closes_missing_and_null_keys(spark):
    target = frame(spark, row(UserId=1), row(UserId=2), row(UserId=None), row(UserId=3, ActiveStatus="D", EndDate=D0))
    source = frame(spark, row(UserId=1))
    out = scd.apply_scd2(target, source, AS_OF, scd.ScdSpec(soft_delete=True))
    status = {(r.UserId, r.ActiveStatus, r.EndDate) for r in out.collect()}
    assert status == {(1, "A", None), (2, "D", AS_OF), (None, "D", AS_OF), (3, "D", D0)}
    again = scd.apply_scd2(out, source, AS_OF, scd.ScdSpec(soft_delete=True))
    assert normalised(again.collect()) == normalised(out.collect())


def test_several_active_versions_get_one_new_version(spark):
    target = frame(spark, row(UserId=1, UserIncome=1.0), row(UserId=1, UserIncome=2.0, StartDate=dt.date(2024, 1, 2)))
    source = frame(spark, row(UserId=1, UserIncome=2.0))
    out = scd.apply_scd2(target, source, AS_OF)
    rows = out.collect()
    assert len(rows) == 3
    assert sum(r.ActiveStatus == "D" for r in rows) == 1
    assert sum(r.StartDate == AS_OF for r in rows) == 1


def test_second_apply_changes_nothing(spark):
    target = frame(spark, row(UserId=1), row(UserId=2))
    source = frame(spark, row(UserId=1, UserIncome=5.0), row(UserId=3))
    once = scd.apply_scd2(target, source, AS_OF)
    twice = scd.apply_scd2(once, source, AS_OF)
    assert normalised(twice.collect()) == normalised(once.collect())


def test_duplicate_source_keys_stop_the_merge(spark):
    source = scd.distinct_source(frame(spark, row(UserId=1), row(UserId=1, UserIncome=3.0), row(UserId=2), row(UserId=2)))
    with pytest.raises(scd.DuplicateKeyError) as err:
        scd.assert_unique_keys(source)
    assert err.value.keys == [1]
    clean, dups = scd.drop_duplicate_keys(source)
    assert [r.UserId for r in clean.collect()] == [2]
    assert [r.UserId for r in dups.collect()] == [1]


def test_carry_variant_new_version(spark):
    target = frame(spark, row(UserId=1))
    source = frame(spark, row(UserId=1, Gender="Male", CreateDate=AS_OF, CreateUser="cpprod", TotalCreditLimit=9.0))
    new = scd.apply_scd2(target, source, AS_OF, scd.CARRY_SPEC).filter(F.col("StartDate") == F.lit(AS_OF)).first()
    assert (new.CreateDate, new.CreateUser) == (AS_OF, "cpprod")
    assert (new.UserName, new.TotalCreditLimit, new.BatchId) == (None, None, None)
    unchanged_name_only = frame(spark, row(UserId=1, UserName="Other"))
    assert scd.apply_scd2(target, unchanged_name_only, AS_OF, scd.CARRY_SPEC).count() == 1


def test_classification(spark):
    target = frame(spark, row(UserId=1), row(UserId=2), row(UserId=4, ActiveStatus="D", EndDate=D0))
    source = frame(spark, row(UserId=1, UserIncome=7.0), row(UserId=2), row(UserId=3), row(UserId=4), row(UserId=None))
    got = sorted((r.UserId is None, r.UserId, r.action) for r in scd.classify_changes(target, source).collect())
    assert got == [(False, 1, "update"), (False, 2, "unchanged"), (False, 3, "insert"), (False, 4, "insert"), (True, None, "insert")]


def test_scd1_upsert(spark):
    target = spark.createDataFrame(
        [(1, "Ann", 10.0, 1.0, D0, "cpprod", None, None), (2, "Bob", 20.0, 2.0, D0, "cpprod", None, None)],
        "id bigint, name string, yearly_income double, total_debt double, create_date date, create_user string, update_date date, update_user string",
    )
    source = spark.createDataFrame([(1, "Ann", 11.0, 1.5), (3, "Cy", 30.0, 3.0), (None, "Dee", 40.0, 4.0)], "id bigint, name string, yearly_income double, total_debt double")
    out = {r.id: r for r in scd.scd1_upsert(target, source, AS_OF).collect()}
    assert (out[1].yearly_income, out[1].total_debt, out[1].update_date, out[1].update_user) == (11.0, 1.5, AS_OF, "cpprod")
    assert (out[2].yearly_income, out[2].update_date) == (20.0, None)
    assert out[3].name is None and (out[3].create_date, out[3].update_user) == (AS_OF, "cpprod")
    assert out[None].name is None and out[None].yearly_income == 40.0
