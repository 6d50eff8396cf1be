"""Source tables of the bank and how to read them.

Every table lives in one folder as ``<name>.parquet`` (a file or a folder of
part files). Reads are lazy, so Catalyst prunes columns and pushes filters
into the Parquet scan of whatever an operator actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the operational source tables, in column order.
SOURCE_SCHEMAS: dict[str, str] = {
    "branches": "branch_id bigint, branch_name string, address string, city string, "
    "state string, zip_code string",
    "employees": "employee_id bigint, first_name string, last_name string, role string, "
    "branch_id bigint, hire_date date",
    "user_access": "user_name string, role_name string, branch_id bigint",
    "customers": "customer_id bigint, first_name string, last_name string, email string, "
    "phone string, address string, city string, state string, zip_code string, "
    "date_of_birth date, join_date date",
    "accounts": "account_id bigint, customer_id bigint, branch_id bigint, account_type string, "
    "balance decimal(18,2), open_date date, status string",
    "account_owners": "account_id bigint, customer_id bigint, role string",
    "loans": "loan_id bigint, customer_id bigint, branch_id bigint, loan_type string, "
    "principal_amount decimal(18,2), interest_rate decimal(5,2), term_months int, "
    "start_date date, status string",
    "account_txns": "transaction_id string, account_id bigint, transaction_type string, "
    "amount decimal(18,2), transaction_date timestamp, description string, "
    "related_account_id bigint",
    "txn_feed": "source_file string, line_no bigint, transaction_id string, account_id string, "
    "transaction_type string, amount string, transaction_date string, description string, "
    "related_account_id string, arrived_at timestamp",
    "customer_updates": "customer_id bigint, batch_no int, changed_on date, first_name string, "
    "last_name string, city string, state string",
    "account_requests": "request_id bigint, action string, customer_id bigint, branch_id bigint, "
    "account_id bigint, account_type string, amount decimal(18,2), requested_at timestamp",
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SOURCE_SCHEMAS[name])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(name))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    Declaring the schema skips footer-based schema inference at every read
    (a listing and a footer scan per table per job).
    """
    if name not in SOURCE_SCHEMAS:
        return spark.read.parquet(table_path(base_dir, name))
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the filesystem that Spark reads it from.

    Errors other than absence, such as a refused access, are raised.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def _readable(spark: SparkSession, path: str, reader) -> bool:
    return path_exists(spark, path)


def source_exists(spark: SparkSession, base_dir: str, name: str) -> bool:
    """True when the source table is present in ``base_dir``."""
    return _readable(spark, table_path(base_dir, name), spark.read.parquet)


class BankTables:
    """Lazy accessor for the source tables in one folder: ``tables.accounts``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_csv_tables(spark: SparkSession, source_dir: str, tables=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read ``<name>.csv`` files with a header (quoted commas allowed) as
    strings; missing files are skipped. Types are applied later by
    :func:`ledgerlake.operators.quality.coerce_types`, so bad values survive
    landing and are reported instead of failing the read."""
    def reader(path):
        return spark.read.option("header", True).option("quote", '"').option("escape", '"').csv(path)

    out = {}
    for name in tables:
        path = f"{source_dir.rstrip('/')}/{name}.csv"
        if _readable(spark, path, reader):
            out[name] = reader(path)
    return out


def read_zone(spark: SparkSession, zone_dir: str, name: str) -> DataFrame:
    """A table of a zone: Parquet if present, else CSV, else an empty table
    with the declared schema."""
    base = f"{zone_dir.rstrip('/')}/{name}"
    for path in (base, f"{base}.parquet"):
        if _readable(spark, path, spark.read.parquet):
            return spark.read.parquet(path)
    csv = spark.read.option("header", True).csv
    if _readable(spark, f"{base}.csv", csv):
        return csv(f"{base}.csv")
    return empty_table(spark, name) if name in SOURCE_SCHEMAS else spark.createDataFrame([], "value string")


def write_zone(df: DataFrame, zone_dir: str, name: str, fmt: str = "parquet", skip_empty: bool = False) -> int:
    """Overwrite a zone table as Parquet or CSV; returns rows written (0 and
    nothing written when ``skip_empty`` and the table is empty)."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    if skip_empty and not df.take(1):
        return 0
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    path = f"{zone_dir.rstrip('/')}/{name}"
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    return int(obs.get["rows"])
