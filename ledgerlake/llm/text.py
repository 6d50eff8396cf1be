"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.session import checkpoint_root


def quoted(name: str) -> str:
    """A column name as Spark resolves it literally, dots included."""
    return "`" + name.replace("`", "``") + "`"


def other_columns(df: DataFrame, names: list[str]) -> list[str]:
    """Columns of ``df`` that none of ``names`` replaces (case is ignored, as Spark does)."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores behind it as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def set_aside(df: DataFrame, used: list[str], added: list[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with neutral names for all columns but ``used``, and a function that gives a result its names back.

    An operator may then name its own columns freely. Columns named like the
    ``added`` ones are left out, since the result's replace them. The result has
    the remaining columns in their order, then the added ones; those it lacks
    are passed over.
    """
    rest = other_columns(df, added)
    neutral = {c: c if c in used else f"_aside{k}" for k, c in enumerate(rest)}
    missing = [c for c in used if c not in neutral]

    def restore(result: DataFrame) -> DataFrame:
        names = {n: c for c, n in neutral.items() if n in result.columns} | {c: c for c in added}
        return result.select(*[F.col(quoted(n)).alias(c) for n, c in names.items()])

    return df.select(*[F.col(quoted(c)).alias(n) for c, n in neutral.items()], *map(quoted, missing)), restore


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows`` rows, which bounds what a task makes of them at once."""
    for whole in batches:
        for first in range(0, whole.num_rows, rows):
            yield whole.slice(first, rows)


def append_columns(
    df: DataFrame,
    source: str,
    schema: str,
    start: Callable[[], Callable[[list], list]],
    rows_at_once: int = 1000,
) -> DataFrame:
    """Add Python-computed columns to ``df``, ``rows_at_once`` at a time to bound memory.

    ``start()`` runs once per task and returns a function from the values of
    ``source`` in those rows to one list per new column, so caches live as long
    as a task. A column of ``df`` that has the name of a new one is replaced.
    """
    added = T._parse_datatype_string(schema)
    kept = other_columns(df, added.fieldNames())
    fields = [df.schema[c] for c in kept]
    arrow = to_arrow_schema(added)
    carried = len(kept)
    # The source goes to Python once, also when it is one of the columns kept.
    lower = [c.lower() for c in kept]
    inputs = kept if source.lower() in lower else [*kept, source]
    at = lower.index(source.lower()) if source.lower() in lower else carried

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in in_slices(batches, rows_at_once):
            columns = compute(batch.column(at).to_pylist())
            new = [pa.array(values, type=f.type) for values, f in zip(columns, arrow, strict=True)]
            names = [*kept, *arrow.names]
            yield pa.RecordBatch.from_arrays([*batch.columns[:carried], *new], names=names)

    # Spark hands no column to Python whose name has a dot in it.
    rows = df.select(*[F.col(quoted(c)).alias(f"_{k}") for k, c in enumerate(inputs)])
    return rows.mapInArrow(run, T.StructType([*fields, *added.fields]))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then start from files every executor can read, so a lost
    executor costs no recomputation, and several steps share one result.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: splits rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, held_out: Column, max_docs: int, max_chars: int
) -> list[tuple[str, int]]:
    """A bounded, repeatable sample of labelled texts for fitting a classifier.

    At most ``max_docs`` ids per class are drawn, in the order of a hash of
    the id, from labelled rows outside ``held_out``; ids whose label rows
    disagree are left out, and so are texts over ``max_chars``. The drawn ids
    are few by construction, so they are broadcast and no text is shuffled.
    """
    agreed = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out)
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("_label"), F.max(label).cast("int").alias("_other"))
        .where("_label = _other")
    )
    order = F.xxhash64("doc_id")
    drawn = [
        agreed.where(F.col("_label") == value).orderBy(order, "doc_id").limit(max_docs).select("doc_id", "_label")
        for value in (0, 1)
    ]
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, max_chars))
    rows = texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("doc_id", "text", "_label").collect()
    return [(r["text"], r["_label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))]


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")


def join_few(df: DataFrame, few: DataFrame, on: str | list[str], how: str = "inner", most: int = 500_000) -> DataFrame:
    """Join with a written table of narrow rows, broadcast when it has at most ``most`` rows.

    The rows are counted first. A larger table is joined by shuffling.
    """
    return df.join(F.broadcast(few) if few.count() <= most else few, on, how)


def most_frequent(counts: DataFrame, times: str, most: int) -> pa.Table:
    """The rows of a written table with the highest ``times``, at most ``most`` of them.

    Rows are taken by quarter octaves of ``times``, so a level that does not
    fit whole is left out and no sort is needed.
    """
    level = F.floor(F.log2(times) * 4)
    room, least = most, None
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= r["count"]
        if room < 0:
            break
        least = r["level"]
    return counts.where(F.lit(False) if least is None else level >= least).toArrow()
