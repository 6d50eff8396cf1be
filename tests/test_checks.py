"""Generic validation checks on small frames, and small warehouse helpers."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators import quality, warehouse
from ledgerlake.operators.slices import prior_slice


def _by_rule(df):
    return {(r.column_name, r.rule): r.issue_count for r in df.collect()}


def test_generic_checks(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "a long")
    assert _by_rule(quality.check_schema(a, ["a", "b"])) == {("b", "schema"): 1}
    ids = spark.createDataFrame([(1, 10), (1, 20), (None, 30), (3, 40)], "id long, v long")
    got = _by_rule(quality.validate_table(ids, required=["id", "v"], not_null=["id"], unique=["id"]))
    assert got == {("id", "not_null"): 1, ("id", "unique"): 1}
    parent = spark.createDataFrame([(1,), (2,), (3,)], "pk long")
    child = spark.createDataFrame([(1,), (2,), (99,)], "fk long")
    assert _by_rule(quality.check_foreign_key(child, parent, "fk", "pk")) == {("fk", "fk"): 1}
    r = spark.createDataFrame([(1,), (5,), (-10,), (1000,), (None,)], "a long")
    assert _by_rule(quality.check_ranges(r, {"a": (0, 100)})) == {("a", "range"): 2}


def test_coerce_types_turns_bad_values_into_nulls(spark):
    raw = spark.createDataFrame([("12.50", "2026-12-03 14:05:09"), ("N/A", "31/12/2026 10:00"), ("", "nonsense")],
                                "amount string, transaction_date string")
    got = quality.coerce_types(raw, "amount decimal(18,2), transaction_date timestamp").collect()
    assert str(got[0].amount) == "12.50" and got[0].transaction_date == dt.datetime(2026, 12, 3, 14, 5, 9)
    assert got[1].amount is None and got[1].transaction_date == dt.datetime(2026, 12, 31, 10, 0)
    assert got[2].amount is None and got[2].transaction_date is None


def test_gate_and_clamp(spark):
    score = spark.createDataFrame([(96.5,)], "score double")
    assert quality.quality_gate(score, "silver").first().promote
    assert not quality.quality_gate(score, "gold").first().promote
    v = spark.createDataFrame([(-5.0,), (50.0,), (150.0,), (None,)], "x double")
    assert [r[0] for r in v.select(quality.clamp_0_100("x")).collect()] == [0.0, 50.0, 100.0, None]


def test_junk_dimension_and_month_spine(spark):
    junk = warehouse.junk_dimension(spark)
    assert junk.count() == 16 and junk.select("junk_key").distinct().count() == 16
    cal = spark.createDataFrame([(dt.date(2026, 1, 15),), (dt.date(2026, 4, 2),)], "full_date date")
    assert [r[0] for r in warehouse.month_spine(cal).collect()] == [dt.date(2026, m, 1) for m in (1, 2, 3, 4)]


def test_prior_slice_is_the_equally_long_period_before(spark):
    rows = [(dt.datetime(2026, 9, 30, 23, 59),), (dt.datetime(2026, 7, 1, 0, 0),), (dt.datetime(2026, 6, 30, 23, 0),),
            (dt.datetime(2026, 10, 1, 0, 0),)]
    wide = spark.createDataFrame(rows, "transaction_date timestamp").withColumn("amount", F.lit(1))
    got = sorted(r[0] for r in prior_slice(wide, "2026-10-01", "2026-12-31").collect())
    assert got == [dt.datetime(2026, 7, 1, 0, 0), dt.datetime(2026, 9, 30, 23, 59)]
