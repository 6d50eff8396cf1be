"""Exact duplicates found through content-defined chunk recipes.

A text is cut into chunks where its own content says so. Each distinct chunk
gets an identifier, and a text becomes its recipe: the ordered list of its
chunks' identifiers. Texts are equal exactly when their recipes are, so long
texts need not be moved and compared again and again. Identifiers are hashes
that are checked: the distinct chunks are gathered once, and should two of them
share an identifier, all identifiers are drawn anew.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import join_few, other_columns, quoted, set_aside, stored

# A chunk has at least 1,024 characters and then ends at the first white space
# before a "b" or "k". Where none comes within 8,192 characters, or the text is
# shorter, it takes what is there.
CHUNK = r"(?s).{1024,8192}?\s(?=[bk])|.{1,8192}"


def chunks(text: Column) -> Column:
    """The chunks of a text, in order; together they are the whole text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _identifier(chunk: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), chunk)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` but its text, with its group of equal texts.

    Adds ``keep_id`` (the largest id of the group), ``group_size``, ``kept``
    (true for one row of each group, the one with the largest id; of repeated
    ids with equal text an arbitrary one) and ``text_sha256``. A null text
    counts as empty; null ids rank below all others. Equally named columns are
    replaced.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    docs, restore = set_aside(docs, [id_column, text], added)
    rest = [quoted(c) for c in other_columns(docs, [*added, text])]
    whole = F.coalesce(F.col(quoted(text)), F.lit(""))
    pieces = docs.select(F.explode(chunks(whole)).alias("chunk")).distinct()
    for attempt in count():
        seeds = (2 * attempt, 2 * attempt + 1)
        shared = pieces.groupBy(*[_identifier(F.col("chunk"), s).alias(f"i{s}") for s in seeds]).count()
        if shared.where("count > 1").isEmpty():
            break

    recipe = F.concat(*[F.transform("_chunks", lambda c, s=s: _identifier(c, s)) for s in seeds])
    rows = stored(
        docs.select(*rest, whole.alias("_text"))
        .withColumn("_chunks", chunks(F.col("_text")))
        .select(
            *rest,
            recipe.alias("_recipe"),
            F.sha2("_text", 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "recipes",
    )
    best = F.max(F.struct(F.col(quoted(id_column)).alias("id"), F.col("_row").alias("row")))
    groups = rows.groupBy("_recipe").agg(best.alias("_best"), F.count(F.lit(1)).alias("_size")).where("_size > 1")
    # Written first, so that the join below can split the rows of a very common text.
    repeated = stored(groups, "repeated-recipes")
    joined = join_few(rows, repeated, "_recipe", "left", most=100_000).select(
        *rest,
        F.when(F.col("_size").isNull(), F.col(quoted(id_column))).otherwise(F.col("_best.id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("_size").isNull() | (F.col("_best.row") == F.col("_row"))).alias("kept"),
        "text_sha256",
    )
    return restore(joined)
