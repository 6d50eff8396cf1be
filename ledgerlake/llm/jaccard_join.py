"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. In one global order of shingles, rare ones first, linked documents
must share a shingle within a short prefix of each. A prefix that is longer by
k - 1 shingles must share k of them. Documents whose prefix is rare keep the
shortest one; where many candidates are to be expected, a longer prefix with a
higher demand is cheaper, and each document's length is chosen by that cost.

Groups of thousands of near copies would still give all their pairs. So every
document is first compared with the smallest document that shares a shingle,
and the components found so far are built. After that only pairs from
different components are left to compare, so no link between components is
lost. Where a shared shingle stands in both prefixes bounds what two documents
can have in common, which rules out most of those that merely overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.components import connected_components
from ledgerlake.llm.text import in_slices, join_few, quoted, stored

DEMANDS = (1, 2)  # numbers of shared prefix shingles to choose from
COMPARISON = 20  # cost of comparing two documents, in entries of a shingle's list
LOCAL_REPEATS = 3  # a shingle counts as frequent where so many documents of a block hold it


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words of a text.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A shorter text is one run; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = {w: xxhash.xxh3_64_intdigest(w) for w in set(words)}
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(ids))
    n = len(ids) - width + 1
    runs = np.full(n, width, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + n]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def repeats(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values`` that occur ``least`` times or more, with their counts.

    Sorts ``values`` in place, so that only what repeats is copied.
    """
    values.sort()
    ahead = values[least - 1 :]
    found, times = np.unique(ahead[ahead == values[: len(ahead)]], return_counts=True)
    return found, times + least - 1


def frequent_shingles(docs: DataFrame, width: int, text: str, most: int = 1_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` of the shingles that many documents hold, sorted, with their counts.

    They only set the order of shingles and the lengths of prefixes, on which
    no result depends. Each task counts all its documents in blocks and sends
    what repeats within a block.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
            found, times = repeats(np.concatenate(held), LOCAL_REPEATS)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["shingle", "times"])

        held, size = [], 0
        for batch in batches:
            for value in batch.column(0):
                held.append(shingles(value.as_py(), width))
                size += len(held[-1])
                if size >= 6_000_000:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    found = docs.select(F.col(quoted(text))).mapInArrow(count, "shingle long, times long")
    counts = stored(found.groupBy("shingle").agg(F.sum("times").alias("times")), "frequent-shingles")
    sizes = counts.groupBy(F.floor(F.log2("times") * 4).alias("level")).count().orderBy(F.desc("level")).collect()
    room, least = most, None
    for r in sizes:
        room -= r["count"]
        if room < 0:
            break
        least = r["level"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows = counts.where(F.floor(F.log2("times") * 4) >= least).toArrow()
    keys = rows.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows.column("times").to_numpy()[order]


def prefix(found: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, int]:
    """A document's prefix and how many of its shingles a linked document must share."""
    keys, times = frequent
    others = np.zeros(len(found), np.int64)
    if len(keys):
        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        others = np.where(keys[at] == found, times[at], 0)
    order = np.argsort(others, kind="stable")
    least = -(-percent * len(found) // 100)  # shingles that any linked document has in common
    shortest = len(found) - least + 1
    listed = np.cumsum(others[order])
    if listed[shortest - 1] == 0:
        return found[order[:shortest]], 1
    costs = {k: listed[shortest + k - 2] * (1 + COMPARISON / k) for k in DEMANDS if k <= least}
    demand = min(costs, key=costs.__getitem__)
    return found[order[: shortest + demand - 1]], demand


def bitmap(found: np.ndarray) -> bytes:
    """One bit for each shingle, at its lowest digits, in four to eight times as many places."""
    places = max(64, 1 << (4 * len(found) - 1).bit_length())
    bits = np.zeros(places, np.uint8)
    bits[found & np.uint64(places - 1)] = 1
    return np.packbits(bits).tobytes()


def most_shared(n_a: int, bits_a: bytes, n_b: int, bits_b: bytes) -> int:
    """The most shingles two sets can share: each bit that only one has is a shingle only it has."""
    a, b = np.frombuffer(bits_a, np.uint8), np.frombuffer(bits_b, np.uint8)
    while len(a) > len(b):
        a = a[: len(a) // 2] | a[len(a) // 2 :]
    while len(b) > len(a):
        b = b[: len(b) // 2] | b[len(b) // 2 :]
    return min(n_a - int(np.bitwise_count(a & ~b).sum()), n_b - int(np.bitwise_count(b & ~a).sum()))


def _signatures(docs: DataFrame, frequent, width: int, percent: int, id_column: str, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, sets, bits, prefixes, demands = [], [], [], [], []
            for value in batch.column(1):
                found = shingles(value.as_py(), width)
                sizes.append(len(found))
                if len(found):
                    start, demand = prefix(found, shared.value, percent)
                    sets.append(xxhash.xxh3_128_digest(found.tobytes()))
                    bits.append(bitmap(found))
                    prefixes.append(start.view(np.int64))
                    demands.append(demand)
                else:
                    sets.append(None)
                    bits.append(None)
                    prefixes.append(None)
                    demands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(bits, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(demands, pa.int32())],
                names=["doc", "n_shingles", "set", "bits", "prefix", "demand"],
            )

    schema = T._parse_datatype_string("n_shingles long, set binary, bits binary, prefix array<long>, demand int")
    key = T.StructField("doc", docs.schema[id_column].dataType)
    rows = docs.select(F.col(quoted(id_column)).alias("doc"), F.col(quoted(text)).alias("text"))
    return rows.mapInArrow(sign, T.StructType([key, *schema.fields]))


def _plausible(nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that their bitmaps do not rule out; whole sets are compared only for these."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "candidates")
    known = stored(join_few(nodes.select("doc", "n_shingles", "bits"), wanted, "doc"), "candidate-bitmaps")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[2:]]
            possible = [most_shared(*row) * (100 + percent) >= percent * (row[0] + row[2]) for row in zip(*columns)]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(possible, pa.bool_()))

    schema = pairs.select("a", "b").schema
    for side in ("a", "b"):
        pairs = pairs.join(known.selectExpr(f"doc {side}", f"n_shingles n_{side}", f"bits bits_{side}"), side)
    pairs = pairs.select("a", "b", "n_a", "bits_a", "n_b", "bits_b")
    return stored(pairs.mapInArrow(compare, schema), "plausible-pairs")


def _similar(docs: DataFrame, pairs: DataFrame, width: int, percent: int, id_column: str, text: str) -> DataFrame:
    """The ``pairs`` (a, b) whose whole shingle sets are similar enough."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "compared")
    rows = docs.select(F.col(quoted(id_column)).alias("doc"), F.col(quoted(text)).alias("text"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingles(v.as_py(), width).tobytes() for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc", "found"])

    key = T.StructField("doc", docs.schema[id_column].dataType)
    sets = join_few(rows, wanted, "doc").select("doc", "text").mapInArrow(
        collect, T.StructType([key, T.StructField("found", T.BinaryType())])
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                left, right = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * both >= percent * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    first = pairs.join(sets.select(F.col("doc").alias("a"), F.col("found").alias("x")), "a")
    both = first.join(sets.select(F.col("doc").alias("b"), F.col("found").alias("y")), "b").select("a", "b", "x", "y")
    return both.mapInArrow(compare, pairs.select("a", "b").schema)


def similarity_components(
    docs: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document with its set size and the component of similar documents it belongs to.

    Returns ``id_column``, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to, its own included. Two documents link when the Jaccard
    similarity of their shingles is at least ``percent`` / 100. Documents
    without words, or without an id, link with none. Rows that repeat an id
    are taken as the same document.
    """
    signed = stored(_signatures(docs, frequent_shingles(docs, width, text), width, percent, id_column, text), "signatures")
    # Documents with equal sets are one node, named by the smallest id.
    equal = signed.where("set is not null and doc is not null").groupBy("set").agg(F.min("doc").alias("node"), F.count(F.lit(1)).alias("n"))
    equal = stored(equal.where("n > 1").select("set", "node"), "equal-sets")
    nodes = join_few(signed.where("set is not null and doc is not null"), equal, "set", "left").where("node is null or node = doc")
    entries = nodes.select("doc", "n_shingles", "demand", F.posexplode("prefix").alias("place", "shingle"))
    lists = entries.groupBy("shingle").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("n"))
    lists = stored(lists.where("first < last"), "shared-shingles")
    # A list of two is known from its ends. Longer ones are read again, with the
    # most that a document can share if this is among the first shingles it
    # must have in common.
    short = lists.where("n = 2").select(
        "shingle", F.explode(F.array("first", "last")).alias("doc"), "first",
        F.lit(None).cast("long").alias("size"), F.lit(None).cast("long").alias("left"),
    )
    longer = stored(lists.where("n > 2").select("shingle", "first"), "long-lists")
    long = join_few(entries, longer, "shingle").select(
        "shingle", "doc", "first", F.col("n_shingles").alias("size"), F.expr("n_shingles - place + demand - 1").alias("left")
    )
    held = stored(short.unionByName(long), "shared-entries")

    best = Window.partitionBy("a").orderBy(F.desc("n"), "b")
    starts = held.where("doc <> first").groupBy(F.col("doc").alias("a"), F.col("first").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    starts = stored(starts.withColumn("k", F.row_number().over(best)).where("k <= 2").select("a", "b"), "first-pairs")
    links = stored(_similar(docs, _plausible(nodes, starts, percent), width, percent, id_column, text), "first-links")
    found = stored(connected_components(links), "first-components")

    placed = join_few(held, found.withColumnRenamed("node", "doc"), "doc", "left").select(
        "shingle", "doc", "size", "left", F.coalesce("component", "doc").alias("component")
    )
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_lists = stored(join_few(placed, stored(mixed.select("shingle"), "mixed-shingles"), "shingle"), "open-entries")
    # In each list the largest component meets the others, and the others meet one another.
    sizes = open_lists.groupBy("shingle", "component").count()
    main = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    sided = open_lists.join(main, "shingle")
    sided = stored(sided.withColumn("is_main", F.col("component") == F.col("main")).drop("main"), "sided-entries")
    few = sided.where("not is_main").selectExpr("shingle", "doc a", "component of_a", "size size_a", "left left_a")
    every = sided.selectExpr("shingle", "doc b", "component of_b", "size size_b", "left left_b", "is_main")
    enough = (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("size_a") + F.col("size_b"))
    met = few.join(every, "shingle").where("of_a <> of_b and (is_main or a < b)").where(enough.isNull() | enough)
    pairs = met.groupBy(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    demand = stored(nodes.where("demand > 1").select("doc", "demand"), "demands")
    for side in ("a", "b"):
        pairs = join_few(pairs, demand.select(F.col("doc").alias(side), F.col("demand").alias(f"of_{side}")), side, "left")
    enough = F.col("n") >= F.least(F.coalesce("of_a", F.lit(1)), F.coalesce("of_b", F.lit(1)))
    rest = stored(pairs.where(enough).select("a", "b").join(starts, ["a", "b"], "left_anti"), "other-pairs")
    if not rest.isEmpty():
        links = links.unionByName(_similar(docs, _plausible(nodes, rest, percent), width, percent, id_column, text))
        found = stored(connected_components(links), "components")

    # Sets whose component is not simply their own document.
    moved = join_few(equal.withColumnRenamed("node", "doc"), found.withColumnRenamed("node", "doc"), "doc", "left")
    moved = stored(moved.select("set", F.coalesce("component", "doc").alias("common")), "set-components")
    out = signed.select("doc", "n_shingles", "set").join(moved, "set", "left")
    out = out.join(found.withColumnRenamed("node", "doc"), "doc", "left")
    return out.select(F.col("doc").alias(id_column), "n_shingles", F.coalesce("common", "component", "doc").alias("component_id"))
