"""Calendar, keys, versioned customers and the as-of lookup."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.functions.expressions import age_group_calendar, age_group_elapsed
from ledgerlake.operators import warehouse

CUST = ("customer_id bigint, first_name string, last_name string, email string, phone string, address string, "
        "city string, state string, zip_code string, date_of_birth date, join_date date")
UPD = "customer_id bigint, batch_no int, changed_on date, first_name string, last_name string, city string, state string"


def test_age_groups_at_the_edges(spark):
    as_of = dt.date(2027, 1, 1)
    births = [dt.date(2027 - y, 1, 1) for y in (24, 25, 35, 36, 50, 51)] + [None]
    df = spark.createDataFrame([(b,) for b in births], "dob date")
    cal = [r[0] for r in df.select(age_group_calendar("dob", as_of)).collect()]
    assert cal == ["18-24", "25-35", "25-35", "36-50", "36-50", "51+", None]
    ela = [r[0] for r in df.select(age_group_elapsed("dob", as_of)).collect()]
    # Elapsed years put exact birthdays in the next band up.
    assert ela == ["25-35", "25-35", "36-50", "36-50", "51+", "51+", None]


def test_scd2_history_and_lookup(spark):
    customers = spark.createDataFrame(
        [(101, "Ann", "Lee", None, None, None, "LA", "CA", None, None, dt.date(2023, 1, 1))], CUST)
    updates = spark.createDataFrame([
        (101, 1, dt.date(2023, 7, 21), "Ann", "Lee", "NYC", "NY"),
        (101, 1, dt.date(2023, 7, 21), "Ann", "Lee", "NYC", "NY"),  # repeated row
        (101, 2, dt.date(2023, 8, 5), "Ann", None, "NYC", "NY"),    # no-op: null keeps the value
        (101, 3, dt.date(2023, 9, 1), "Ann", "Lee", "Boston", "MA"),
        (101, 3, dt.date(2023, 9, 1), "Ann", "Lee", "Albany", "NY"),  # same day: last in order wins
        (202, 1, dt.date(2023, 9, 1), "Bo", "Kim", "X", "Y"),        # unknown customer
    ], UPD)
    versions, ignored = warehouse.scd2_history(customers, updates)
    got = [(r.version, r.city, r.effective_date, r.expiration_date, r.is_current)
           for r in versions.orderBy("version").collect()]
    assert got == [
        (1, "LA", dt.date(2023, 1, 1), dt.date(2023, 7, 20), False),
        (2, "NYC", dt.date(2023, 7, 21), dt.date(2023, 8, 31), False),
        (3, "Boston", dt.date(2023, 9, 1), None, True),
    ]
    assert ignored.count() == 1
    facts = spark.createDataFrame([(101, dt.date(2023, 3, 1)), (101, dt.date(2023, 8, 1)), (101, dt.date(2022, 1, 1))],
                                  "customer_id bigint, day date")
    linked = {r.day: (r.version, r.state) for r in warehouse.scd2_lookup(facts, versions).collect()}
    assert linked == {dt.date(2023, 3, 1): (1, "CA"), dt.date(2023, 8, 1): (2, "NY"), dt.date(2022, 1, 1): (None, None)}


def test_dense_keys_continue_after_existing(spark):
    customers = spark.createDataFrame(
        [(i, "F", "L", None, None, None, "c", "s", None, dt.date(1980, 1, 1), dt.date(2020, 1, 1)) for i in (5, 3, 9)], CUST)
    first = warehouse.dim_customer(customers)
    assert [r.customer_key for r in first.orderBy("customer_id").collect()] == [1, 2, 3]
    more = customers.unionByName(spark.createDataFrame(
        [(1, "F", "L", None, None, None, "c", "s", None, None, dt.date(2020, 1, 1))], CUST))
    again = warehouse.dim_customer(more, existing=first)
    assert [(r.customer_id, r.customer_key) for r in again.collect()] == [(1, 4)]
    assert warehouse.dim_customer(customers, existing=first).count() == 0


def test_calendar_marks_sunday_as_day_one(spark):
    ct = spark.createDataFrame([(dt.datetime(2026, 12, 26, 23, 0),), (dt.datetime(2026, 12, 28, 1, 0),)],
                               "transaction_date timestamp")
    cal = {r.full_date: (r.day_of_week, r.day_name, r.is_weekend) for r in warehouse.dim_date(ct).collect()}
    assert cal[dt.date(2026, 12, 27)] == (1, "Sunday", True)
    assert cal[dt.date(2026, 12, 28)] == (2, "Monday", False)
    assert len(cal) == 3 and F is not None
