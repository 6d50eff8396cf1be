"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_AS_OF = dt.date(2027, 1, 1)

# Transaction types accepted by the operational constraints.
TRANSACTION_TYPES = ("Deposit", "Withdrawal", "Transfer", "Payment")
ACCOUNT_TYPES = ("Checking", "Savings", "Credit")
ACCOUNT_STATUSES = ("Active", "Closed", "Suspended")
LOAN_STATUSES = ("Active", "Paid", "Defaulted")
AGE_GROUPS = ("18-24", "25-35", "36-50", "51+")
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def lit_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def lit_ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return F.lit(value).cast("date").cast("timestamp")
    return F.lit(value).cast("timestamp")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group_calendar(dob, as_of=DEFAULT_AS_OF) -> Column:
    """Age band from the difference of calendar years (as the warehouse loads it)."""
    y = F.year(lit_date(as_of)) - F.year(col(dob))
    return (
        F.when(col(dob).isNull(), F.lit(None).cast("string"))
        .when(y < 25, "18-24")
        .when(y <= 35, "25-35")
        .when(y <= 50, "36-50")
        .otherwise("51+")
    )


def age_group_elapsed(dob, as_of=DEFAULT_AS_OF) -> Column:
    """Age band from elapsed days div 365 (as the dashboard derives it)."""
    y = F.floor(F.datediff(lit_date(as_of), col(dob)) / 365)
    return (
        F.when((y >= 0) & (y < 24), "18-24")
        .when((y >= 24) & (y < 35), "25-35")
        .when((y >= 35) & (y < 50), "36-50")
        .when((y >= 50) & (y < 150), "51+")
        .otherwise(F.lit(None).cast("string"))
    )


def date_key(d) -> Column:
    """yyyymmdd integer key of a date or timestamp."""
    d = F.to_date(col(d))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(d) -> Column:
    d = col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_diff(start, end) -> Column:
    """Calendar month boundaries crossed: 12 x year difference + month difference."""
    return (F.year(col(end)) - F.year(col(start))) * 12 + (F.month(col(end)) - F.month(col(start)))


def is_weekend(ts) -> Column:
    """Saturday or Sunday of the UTC date."""
    return F.dayofweek(col(ts)).isin(1, 7)


def weekday_num_monday(ts) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(col(ts)) + 1).cast("int")


def weekday_name(ts) -> Column:
    return F.date_format(col(ts), "EEEE")


def month_name(ts) -> Column:
    return F.date_format(col(ts), "MMMM")


def month_start(ts) -> Column:
    return F.trunc(F.to_date(col(ts)), "month")


def whole_days_between(start_ts, end_ts) -> Column:
    """Whole elapsed days (rounded down) between two instants."""
    seconds = F.unix_micros(col(end_ts).cast("timestamp")) - F.unix_micros(col(start_ts).cast("timestamp"))
    return F.floor(seconds / F.lit(86_400_000_000)).cast("long")


def dround(value, places: int = 2) -> Column:
    """Round a double half away from zero on its binary value (as C's
    ``round`` of value x 10^places), not on its shortest decimal text."""
    x = col(value).cast("double")
    m = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * m + 0.5) / m


def pct_change(current, previous, places: int = 2) -> Column:
    """100 x (current - previous) / previous, null when previous is 0 or null."""
    cur = col(current).cast("double")
    prev = col(previous).cast("double")
    return dround(F.when(prev != 0, (cur - prev) * 100.0 / prev), places)


def safe_ratio(num, den) -> Column:
    """num / den as a double, null when den is 0 or null."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d)


def full_name(first, last) -> Column:
    """first, space, last; null when either part is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a total, a cut-off, an edge list)
    to every row of ``df``. The one-row side is broadcast, so this is a map
    over ``df``, never a product of two growing tables."""
    return df.crossJoin(F.broadcast(scalars))


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of a declared output schema, in order."""
    fields = T._parse_datatype_string(schema).fields
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def empty_like(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], T._parse_datatype_string(schema))
