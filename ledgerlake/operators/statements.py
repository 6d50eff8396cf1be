"""Monthly account statements: every movement in order, with the running balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import conform, month_start

LINE_SCHEMA = (
    "account_id bigint, statement_month date, line_no bigint, transaction_id string, transaction_date timestamp, "
    "transaction_type string, counterparty_id bigint, movement decimal(18,2), balance_after decimal(38,2)"
)


def movements(ct: DataFrame, accounts: DataFrame) -> DataFrame:
    """What each transaction moves on each account: a transfer is a line on the
    sending account and on the receiving one, if that is a known account."""
    kind, amount = F.col("transaction_type"), F.col("amount")
    shared = ["transaction_id", "transaction_date", "transaction_type"]
    own = ct.where(kind.isin("Deposit", "Withdrawal", "Payment", "Transfer")).select(
        "account_id", *shared, F.lit(False).alias("incoming"),
        F.when(kind == "Transfer", F.col("related_account_id")).alias("counterparty_id"),
        F.when(kind == "Deposit", amount).otherwise(-amount).alias("movement"),
    )
    received = ct.where(kind == "Transfer").select(
        F.col("related_account_id").alias("account_id"), *shared, F.lit(True).alias("incoming"),
        F.col("account_id").alias("counterparty_id"), amount.alias("movement"),
    )
    return own.unionByName(received.join(accounts.select("account_id"), "account_id", "left_semi"))


def statement_lines(ct: DataFrame, accounts: DataFrame) -> DataFrame:
    """Numbered lines of every account's monthly statements.

    Numbers and balances are counted within a day, on top of what one row per
    account and earlier day adds up to, so a very busy account is many tasks.
    """
    lines = movements(ct, accounts).withColumn("day", F.to_date("transaction_date"))
    days = lines.groupBy("account_id", "day").agg(F.sum("movement").alias("moved"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    this_month = Window.partitionBy("account_id", month_start("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.join(accounts.select("account_id", F.col("balance").alias("opening")), "account_id").select(
        "account_id", "day",
        (F.col("opening") + F.coalesce(F.sum("moved").over(earlier), F.lit(0))).alias("balance_before"),
        F.coalesce(F.sum("lines").over(this_month), F.lit(0)).alias("lines_before"),
    )
    today = Window.partitionBy("account_id", "day").orderBy("transaction_date", "transaction_id", "incoming")
    counted = lines.withColumns({"at": F.row_number().over(today), "so_far": F.sum("movement").over(today.rowsBetween(Window.unboundedPreceding, 0))})
    out = counted.join(days, ["account_id", "day"]).withColumns({
        "statement_month": month_start("day"),
        "line_no": F.col("lines_before") + F.col("at"),
        "balance_after": F.col("balance_before") + F.col("so_far"),
    })
    return conform(out, LINE_SCHEMA)


def statement_totals(lines: DataFrame) -> DataFrame:
    """Opening and closing balance and number of lines of each statement."""
    return lines.groupBy("account_id", "statement_month").agg(
        F.min_by(F.col("balance_after") - F.col("movement"), "line_no").alias("opening_balance"),
        F.max_by("balance_after", "line_no").alias("closing_balance"),
        F.count(F.lit(1)).alias("lines"),
    )


def write_statements(lines: DataFrame, root: str) -> None:
    """Write the lines by month and sorted by account, and the totals beside them."""
    order = ["statement_month", "account_id", "line_no"]
    placed = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    placed.write.partitionBy("statement_month").parquet(f"{root}/lines")
    written = read_statements(lines.sparkSession, root)
    statement_totals(written).write.parquet(f"{root}/totals")


def read_statements(spark: SparkSession, root: str, account_id: int | None = None, month=None) -> DataFrame:
    """Statement lines of one account, one month, one account's month, or all. A
    month is one folder, in which few files hold an account."""
    rows = spark.read.schema(LINE_SCHEMA).parquet(f"{root}/lines")
    if month is not None:
        rows = rows.where(F.col("statement_month") == F.lit(month).cast("date"))
    if account_id is not None:
        rows = rows.where(F.col("account_id") == account_id)
    return conform(rows, LINE_SCHEMA)
