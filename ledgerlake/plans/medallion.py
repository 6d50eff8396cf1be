"""Landing, cleansing and warehouse jobs that write their zones.

Bronze copies every source table unchanged with lineage columns; silver
keeps complete transactions once per id, scores them and writes only when
the score passes the zone's gate; gold writes the star schema. Each step
records an audit row (start, end, rows written, status, error, score).
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.expressions import DEFAULT_AS_OF
from ledgerlake.operators import quality, warehouse
from ledgerlake.operators.transactions import clean_transactions, silver_rows
from ledgerlake.sources.tables import SOURCE_TABLES, source_exists

AUDIT_SCHEMA = (
    "run_id string, step string, started_at timestamp, finished_at timestamp, seconds double, "
    "rows_written bigint, status string, error string, quality_score double"
)


class RunAudit:
    """Collects one audit row per step of a run (a handful of rows per run)."""

    def __init__(self, spark: SparkSession, run_id: str):
        self.spark = spark
        self.run_id = run_id
        self.rows: list[tuple] = []

    def record(self, step: str, started: dt.datetime, rows: int | None, status: str,
               error: str | None = None, score: float | None = None) -> None:
        finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.rows.append(
            (self.run_id, step, started, finished, (finished - started).total_seconds(), rows, status, error, score)
        )

    @contextlib.contextmanager
    def step(self, name: str):
        """Record one step: yields a dict where the step puts ``rows`` (and
        optionally ``score``); a failure is recorded under this step's own
        name with its error, then re-raised."""
        started = _now()
        info: dict = {}
        try:
            yield info
        except Exception as exc:
            self.record(name, started, info.get("rows"), "FAILED", f"{type(exc).__name__}: {exc}",
                        info.get("score"))
            raise
        self.record(name, started, info.get("rows"), info.get("status", "SUCCESS"), info.get("error"),
                    info.get("score"))

    def frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.rows, AUDIT_SCHEMA)

    def append_to(self, path: str) -> None:
        self.frame().write.mode("append").parquet(path)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> int:
    """Write ``df`` and return the rows written, counted during the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def bronze_landing(spark: SparkSession, source_dir: str, bronze_dir: str, ingested_at=None,
                   tables=SOURCE_TABLES, audit: RunAudit | None = None) -> DataFrame:
    """Land every present source table unchanged with ``_ingested_at`` and
    ``_source_file``; overwrite, never append. Returns rows written per table."""
    ingested_at = ingested_at or _now()
    out = []
    for name in tables:
        if not source_exists(spark, source_dir, name):
            continue
        with (audit.step(f"bronze:{name}") if audit else contextlib.nullcontext({})) as info:
            df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
            landed = df.select(
                "*",
                F.lit(ingested_at).cast("timestamp").alias("_ingested_at"),
                F.col("_metadata.file_name").alias("_source_file"),
            )
            info["rows"] = write_counted(landed, f"{bronze_dir.rstrip('/')}/{name}")
        out.append((name, info["rows"]))
    return spark.createDataFrame(out, "table_name string, rows_written bigint")


def silver_transactions(txns: DataFrame, accounts: DataFrame, silver_dir: str | None = None,
                        gate: float = quality.QUALITY_GATES["silver"], audit: RunAudit | None = None):
    """Cleanse transactions and write them only if the quality score passes.

    Returns (silver rows, issues, score row, written flag). The rows are the
    same whether or not the gate lets them through.
    """
    started = _now()
    # Scored, checked and written from one materialisation of the rows.
    rows = silver_rows(txns).persist(StorageLevel.MEMORY_AND_DISK)
    issues = quality.validate_transactions(rows, accounts)
    scored = quality.quality_score(rows, accounts)
    # One row: computed once, kept as a small frame for the report.
    score = txns.sparkSession.createDataFrame([scored.first()], scored.schema)
    value = score.first()["score"]
    written = False
    if silver_dir is not None:
        issues.write.mode("overwrite").parquet(f"{silver_dir}_issues")
        score.write.mode("overwrite").parquet(f"{silver_dir}_quality_score")
    if silver_dir is not None and value >= gate:
        n = write_counted(rows, silver_dir)
        written = True
        if audit:
            audit.record("silver:transactions", started, n, "SUCCESS", score=value)
    elif audit:
        audit.record("silver:transactions", started, 0, "FAILED", f"quality score {value} below {gate}", value)
    if written:
        rows.unpersist()
        rows = txns.sparkSession.read.parquet(silver_dir)
    return rows, issues, score, written


def gold_star_build(spark: SparkSession, txns: DataFrame, accounts: DataFrame, customers: DataFrame,
                    branches: DataFrame, gold_dir: str | None = None, as_of=DEFAULT_AS_OF,
                    audit: RunAudit | None = None) -> DataFrame:
    """Build (and write, when ``gold_dir`` is given) the star schema; returns the fact.

    Nothing is built when customers, branches or accounts is empty.
    """
    empty = any(len(df.take(1)) == 0 for df in (customers, branches, accounts))
    if empty:
        return spark.createDataFrame([], warehouse.FACT_SCHEMA)
    ct = clean_transactions(txns, accounts, customers, branches)
    fact = warehouse.fact_transaction(ct)
    if gold_dir is None:
        return fact
    root = gold_dir.rstrip("/")
    # The fact is written first; the calendar and the aggregates are then
    # read from it (yearly partitions, only the needed columns) instead of
    # cleaning the transactions again for each table.
    with (audit.step("gold:fact_transaction") if audit else contextlib.nullcontext({})) as info:
        by_year = fact.withColumn("year", (F.col("date_key") / 10000).cast("int"))
        # Large years are split over several tasks; files are sorted, so date filters skip row groups.
        ordered = by_year.hint("rebalance", "year").sortWithinPartitions("year", "date_key")
        info["rows"] = write_counted(ordered, f"{root}/fact_transaction", partition_by=["year"])
    # With its schema given, a fact without any transaction can be read as well.
    written = spark.read.schema(f"{warehouse.FACT_SCHEMA}, year int").parquet(f"{root}/fact_transaction").drop("year")
    stored = warehouse.fact_dates(written)
    steps = {
        "dim_date": warehouse.dim_date(stored, as_of),
        "dim_branch": warehouse.dim_branch(branches),
        "dim_customer": warehouse.dim_customer(customers, as_of),
        "dim_account": warehouse.dim_account(accounts),
        "agg_branch_monthly": warehouse.agg_branch_monthly(stored),
        "agg_customer_annual": warehouse.agg_customer_annual(stored),
    }
    for name, df in steps.items():
        with (audit.step(f"gold:{name}") if audit else contextlib.nullcontext({})) as info:
            info["rows"] = write_counted(df, f"{root}/{name}")
    return written


def incremental_fact_rows(feed_lines: DataFrame, accounts: DataFrame, customers: DataFrame,
                          branches: DataFrame, existing_fact: DataFrame) -> DataFrame:
    """Fact rows for the feed's transactions not yet in the fact."""
    return warehouse.fact_transaction(new_feed_transactions(feed_lines, accounts, customers, branches, existing_fact))


def new_feed_transactions(feed_lines: DataFrame, accounts: DataFrame, customers: DataFrame,
                          branches: DataFrame, existing_fact: DataFrame) -> DataFrame:
    """The feed's transactions not yet in the fact, with customer and branch.

    Lines must be parsed and have a known account, customer and branch; the
    first such line per transaction id in arrival order wins; ids already in
    the fact are skipped (anti join on the key column only).
    """
    from ledgerlake.operators.transactions import valid_accounts
    from ledgerlake.sources.feed import ARRIVAL_ORDER

    ok = feed_lines.where(F.col("parsed") & F.col("transaction_id").isNotNull()).join(
        valid_accounts(accounts, customers, branches), "account_id"
    )
    key = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], *[F.col(c) for c in ok.columns if c not in ARRIVAL_ORDER and c != "transaction_id"])
    first = ok.groupBy("transaction_id").agg(F.min(key).alias("_r")).select("transaction_id", "_r.*")
    return warehouse.append_new(first, existing_fact)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's outputs under the shared checkpoint folder."""
    from ledgerlake.session import checkpoint_root

    root = checkpoint_root(spark)
    return f"{root}/{name}-{dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"

