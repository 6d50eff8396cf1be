"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest member) of every linked node.

    Alternates two steps until nothing changes. First each node links its
    larger neighbours to the smallest it knows, then each node links its
    smaller neighbours and itself to the smallest of them. Long chains shrink
    by half or more each time, so the number of rounds grows with the
    logarithm of the longest path. Every round is written to the checkpoint
    folder. Links with a null end, and links of a node to itself, say nothing
    and are left out.
    """
    spark = links.sparkSession
    folder = f"{checkpoint_root(spark)}/components-{uuid.uuid4().hex}"
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"), F.col(a).alias("_a"), F.col(b).alias("_b"))
    pairs = pairs.where("_a is not null and _b is not null and node <> low").select("node", "low").distinct()
    before, turn = None, 0
    while True:
        both = pairs.union(pairs.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        wide = both.where("low > node").join(least, "node").select(
            F.col("low").alias("node"), F.least("node", "least").alias("low")
        )
        wide = wide.union(pairs.join(least, "node").select("node", F.col("least").alias("low"))).distinct()
        path = f"{folder}/{turn}-wide"
        wide.write.parquet(path)
        wide = spark.read.schema(pairs.schema).parquet(path)
        least = wide.groupBy("node").agg(F.min("low").alias("least"))
        close = wide.join(least, "node").where("low <> least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        path = f"{folder}/{turn}-close"
        close.union(least.select("node", "least")).distinct().write.parquet(path)
        pairs = spark.read.schema(pairs.schema).parquet(path)
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, turn = now, turn + 1
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.select("node", F.col("low").alias("component")).union(roots)
