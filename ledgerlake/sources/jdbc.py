"""Reading and writing the bank's operational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.tables import schema_of

# Parents before children, so foreign keys hold while appending.
LOAD_ORDER = ("branches", "employees", "customers", "accounts", "loans", "account_txns")


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 64,
              properties: dict | None = None) -> DataFrame:
    """Read a whole table; with a numeric partition column the read is split
    into ``partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    df = reader.load()
    if table in LOAD_ORDER:
        fields = schema_of(table).fields
        df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in fields])
    return df


def write_jdbc(tables: dict[str, DataFrame], url: str, properties: dict | None = None,
               batch_size: int = 10_000) -> None:
    """Append tables to the database, parents before children."""
    for name in sorted(tables, key=lambda n: LOAD_ORDER.index(n) if n in LOAD_ORDER else len(LOAD_ORDER)):
        writer = tables[name].write.format("jdbc").option("url", url).option("dbtable", name)
        writer = writer.option("batchsize", batch_size)
        for k, v in (properties or {}).items():
            writer = writer.option(k, v)
        writer.mode("append").save()
