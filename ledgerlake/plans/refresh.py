"""A lasting warehouse that is refreshed in place, run by run.

Deliveries land in bronze as they are. Silver is filled from what the run
landed, gold from what it cleansed:

    bronze/<table>             source rows with landing time and source
    silver/transactions        accepted rows with customer and branch
    silver/quarantine          rows left out, with the reason
    silver/<reference table>   accounts, customers and branches
    gold/fact_transaction      facts by year
    gold/dim_*                 dimension members
    gold/agg_branch_monthly    one version of a branch and month per run that added to it
    runs                       one row per run and step, failed ones too

Every run writes to new partitions under its own attempt, and its last log row
makes them count. Readers see the attempts of finished runs only, so a run that
stops half-way leaves nothing behind that a repeated one would have to undo,
and no file is ever rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import year_month
from ledgerlake.operators import quality, warehouse
from ledgerlake.operators.transactions import silver_rows, valid_accounts
from ledgerlake.plans.medallion import AUDIT_SCHEMA, RunAudit, write_counted
from ledgerlake.sources.feed import ARRIVAL_ORDER, parse_feed
from ledgerlake.sources.tables import SOURCE_SCHEMAS, path_exists

REFERENCES = {"accounts": "account_id", "customers": "customer_id", "branches": "branch_id"}
FINISHED = "run"  # the step whose success makes a run's rows count

SILVER_SCHEMA = (
    "transaction_id string, account_id bigint, customer_id bigint, branch_id bigint, transaction_type string, "
    "amount decimal(18,2), transaction_date timestamp"
)
QUARANTINE_SCHEMA = "transaction_id string, reason string"
FACT_SCHEMA = f"{warehouse.FACT_SCHEMA}, year int"
AGGREGATE_SCHEMA = (
    "branch_id bigint, year_month int, transaction_count bigint, total_volume decimal(28,2), "
    "deposit_volume decimal(28,2), withdrawal_volume decimal(28,2), unique_customers bigint"
)


class QualityGateError(RuntimeError):
    """The cleansed rows of a run score too low to reach gold."""


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _placed(rows: DataFrame, accounts: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Rows with their account's customer and branch, and the ``reason`` if one of the three is unknown."""
    known = accounts.select("account_id", F.lit(True).alias("_known"))
    valid = valid_accounts(accounts, customers, branches).select("account_id", "customer_id", "branch_id")
    placed = rows.join(valid.hint("merge"), "account_id", "left")
    reason = F.when(F.col("_known").isNull(), "unknown account").when(F.col("customer_id").isNull(), "unknown customer or branch")
    return placed.join(known, "account_id", "left").withColumn("reason", reason)


class LastingWarehouse:
    """The warehouse in folder ``root``, which its first run creates."""

    def __init__(self, spark: SparkSession, root: str, gate: float = quality.QUALITY_GATES["silver"]):
        self.spark, self.root, self.gate = spark, root.rstrip("/"), gate

    def log(self) -> DataFrame:
        """One row per run and step. ``run_id`` is the run's name and its attempt, apart by a slash."""
        return self._read("runs", AUDIT_SCHEMA)

    def attempts(self) -> dict[str, str]:
        """Finished runs in order, each with the attempt that holds its rows."""
        return self._written(FINISHED)

    def _written(self, step: str) -> dict[str, str]:
        done = self.log().where((F.col("step") == step) & (F.col("status") == "SUCCESS")).orderBy("finished_at")
        return dict(r["run_id"].rsplit("/", 1) for r in done.select("run_id").collect())

    def table(self, name: str, schema: str, attempts: list[str] | None = None) -> DataFrame:
        """The rows that finished runs, or these ``attempts``, have written to a table."""
        wanted = list(self.attempts().values()) if attempts is None else attempts
        return self._read(name, f"{schema}, attempt string").where(F.col("attempt").isin(wanted))

    def facts(self) -> DataFrame:
        return self.table("gold/fact_transaction", FACT_SCHEMA).drop("attempt")

    def branch_monthly(self) -> DataFrame:
        """The branch-by-month aggregate, with the ``period`` of the last run that added to each row."""
        versions = self.table("gold/agg_branch_monthly", f"{AGGREGATE_SCHEMA}, period date, run_no int")
        latest = Window.partitionBy("branch_id", "year_month").orderBy(F.desc("run_no"))
        rows = versions.withColumn("_place", F.row_number().over(latest)).where("_place = 1")
        return rows.select(*_names(AGGREGATE_SCHEMA), "period")

    def refresh(self, run: str, deliveries: dict[str, DataFrame], period=None) -> bool:
        """Take one run's deliveries through all zones, unless ``run`` has finished before.

        ``deliveries`` holds new rows by source table: ``account_txns``,
        ``txn_feed`` and the reference tables, each optional. ``period`` is the
        date that the run stands for. Returns whether anything was done. Below
        the gate, raises :class:`QualityGateError` and leaves gold as it was.
        """
        before = self.attempts()
        if run in before:
            return False
        this = _Run(self, run, list(before.values()), deliveries)
        try:
            with this.audit.step(FINISHED) as whole:
                this.land()
                this.cleanse()
                this.pass_gate()
                whole["rows"] = this.build(period)
        finally:
            this.audit.append_to(f"{self.root}/runs")
        return True

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)


class _Run:
    """One attempt at a run. ``before`` are the attempts of finished runs, oldest first."""

    def __init__(self, home: LastingWarehouse, run: str, before: list[str], deliveries: dict[str, DataFrame]):
        self.home, self.before, self.deliveries = home, before, deliveries
        self.attempt = f"a{uuid.uuid4().hex}"
        # The attempt whose silver holds each reference table: this one's, or else the last finished one's.
        self.holders = {}
        for name in REFERENCES:
            earlier = [] if name in deliveries else [a for a in home._written(f"silver/{name}").values() if a in before]
            self.holders[name] = earlier[-1] if earlier else self.attempt
        self.audit = RunAudit(home.spark, f"{run}/{self.attempt}")

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> int:
        with self.audit.step(name) as info:
            path = f"{self.home.root}/{name}/attempt={self.attempt}"
            info["rows"] = write_counted(df, path, mode="errorifexists", partition_by=partition_by)
        return info["rows"]

    def written(self, name: str, schema: str) -> DataFrame:
        return self.home.table(name, schema, [self.attempt]).drop("attempt")

    def land(self) -> None:
        """Bronze: every row as it came."""
        for name, rows in self.deliveries.items():
            landed = rows.select(*_names(SOURCE_SCHEMAS[name]), F.current_timestamp().alias("_ingested_at"), F.input_file_name().alias("_source"))
            self.write(landed, f"bronze/{name}")

    def cleanse(self) -> None:
        """Silver: the rows just landed, accepted or quarantined."""
        for name, key in REFERENCES.items():
            if name in self.deliveries:
                rows = self.written(f"bronze/{name}", SOURCE_SCHEMAS[name])
                self.write(rows.where(F.col(key).isNotNull()).dropDuplicates([key]), f"silver/{name}")
        references = [self.reference(n) for n in REFERENCES]
        # Nothing has been written by this attempt yet, so both start empty.
        good, bad = self.written("silver/transactions", SILVER_SCHEMA), self.written("silver/quarantine", QUARANTINE_SCHEMA)
        if "account_txns" in self.deliveries:
            rows = self.written("bronze/account_txns", SOURCE_SCHEMAS["account_txns"])
            placed = _placed(silver_rows(rows), *references)
            good = good.unionByName(placed.where("reason is null").select(*good.columns))
            gap = F.when(F.col("transaction_date").isNull() | F.col("amount").isNull() | F.col("account_id").isNull(), "incomplete")
            bad = bad.unionByName(rows.select("transaction_id", gap.alias("reason")).where("reason is not null"))
            bad = bad.unionByName(placed.where("reason is not null").select(*bad.columns))
        if "txn_feed" in self.deliveries:
            lines = parse_feed(self.written("bronze/txn_feed", SOURCE_SCHEMAS["txn_feed"]))
            usable = F.col("parsed") & F.col("transaction_id").isNotNull()
            bad = bad.unionByName(lines.where(~usable).select("transaction_id", F.lit("rejected").alias("reason")))
            placed = _placed(lines.where(usable), *references)
            bad = bad.unionByName(placed.where("reason is not null").select(*bad.columns))
            # The first accepted line of a transaction counts, later deliveries change nothing.
            line = F.struct(*ARRIVAL_ORDER, *[c for c in good.columns if c != "transaction_id"])
            first = placed.where("reason is null").groupBy("transaction_id").agg(F.min(line).alias("_line"))
            good = good.unionByName(first.select("transaction_id", "_line.*").select(*good.columns))
        self.write(good, "silver/transactions")
        self.write(bad, "silver/quarantine")

    def reference(self, name: str) -> DataFrame:
        """A reference table as the last run that delivered it has cleansed it.

        Accounts and customers are joined by shuffling: every run joins them
        several times, and each broadcast would pass through the driver.
        """
        rows = self.home.table(f"silver/{name}", SOURCE_SCHEMAS[name], [self.holders[name]]).drop("attempt")
        return rows if name == "branches" else rows.hint("merge")

    def pass_gate(self) -> None:
        with self.audit.step("silver/score") as info:
            score = quality.quality_score(self.written("silver/transactions", SILVER_SCHEMA), self.reference("accounts")).first()
            info["rows"], info["score"] = score["row_count"], score["score"]
            if score["row_count"] and score["score"] < self.home.gate:
                raise QualityGateError(f"quality score {score['score']} below {self.home.gate}")

    def build(self, period) -> int:
        """Gold: facts of unseen transactions, unseen members, and the branch-months that changed."""
        home = self.home
        loaded = home.table("gold/fact_transaction", FACT_SCHEMA, self.before)
        new = warehouse.append_new(self.written("silver/transactions", SILVER_SCHEMA), loaded.hint("merge"))
        facts = warehouse.fact_transaction(new).withColumn("year", (F.col("date_key") / 10000).cast("int"))
        facts = facts.hint("rebalance", "year").sortWithinPartitions("year", "date_key")
        added = self.write(facts, "gold/fact_transaction", ["year"])

        builders = {"accounts": warehouse.dim_account, "customers": warehouse.dim_customer, "branches": warehouse.dim_branch}
        for name in REFERENCES:
            if name in self.deliveries:
                dimension = f"gold/dim_{name}"
                members = builders[name](self.reference(name))
                if self.before:
                    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema)
                    members = builders[name](self.reference(name), existing=home.table(dimension, schema, self.before).hint("merge"))
                self.write(members, dimension)
        if added:
            added_to = self.written("gold/fact_transaction", FACT_SCHEMA).withColumn("year_month", (F.col("date_key") / 100).cast("int"))
            added_to = added_to.select("branch_id", "year_month", "year").distinct()
            years = [r["year"] for r in added_to.select("year").distinct().collect()]
            held = home.table("gold/fact_transaction", FACT_SCHEMA, [*self.before, self.attempt]).where(F.col("year").isin(years))
            held = warehouse.fact_dates(held).withColumn("year_month", year_month("transaction_date"))
            # One row per branch, and one number as its key, keep what is broadcast small.
            months = added_to.groupBy("branch_id").agg(F.collect_set("year_month").alias("months"))
            held = held.join(F.broadcast(months), "branch_id").where(F.array_contains("months", F.col("year_month")))
            changed = warehouse.agg_branch_monthly(held)
            version = {"period": F.lit(period).cast("date"), "run_no": F.lit(len(self.before))}
            self.write(changed.withColumns(version), "gold/agg_branch_monthly")
        return added


def refresh_by_week(home: LastingWarehouse, feed: DataFrame) -> None:
    """One run for each week, Monday to Sunday, in which feed lines arrived, in order."""
    week = F.to_date(F.date_trunc("week", "arrived_at"))
    for row in feed.select(week.alias("week")).distinct().orderBy("week").collect():
        home.refresh(f"week {row['week']}", {"txn_feed": feed.where(week == F.lit(row["week"]))}, row["week"])
