"""Shards of nearly equal bytes by differencing, with equal texts kept together.

Rows with the same text form one indivisible group. Within a block of groups,
the two partial divisions with the largest spread are combined again and
again, the fullest shard of one with the emptiest of the other, until one
division is left. The blocks' divisions are then combined in the same way, so
only one number per block and shard leaves the tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.text import other_columns, quoted, set_aside, stored

ROW_OVERHEAD = 8  # bytes a row takes besides its text


def difference(divisions: Sequence[Sequence[int]]) -> list[list[int]]:
    """Shard of every part of every division, so that the shard totals are close.

    Each division lists the sizes of its parts, as many as there are shards;
    its parts go to different shards.
    """
    if not divisions:
        return []
    shards = len(divisions[0])
    # A bin is (load, first member, last member); members are linked through `after`.
    after = [-1] * (len(divisions) * shards)
    heap = []
    for i, sizes in enumerate(divisions):
        bins = sorted(((size, i * shards + k, i * shards + k) for k, size in enumerate(sizes)), reverse=True)
        heap.append((bins[-1][0] - bins[0][0], i, bins))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, wide = heapq.heappop(heap)
        _, _, narrow = heap[0]
        bins = []
        for (load, first, last), (more, head, tail) in zip(wide, reversed(narrow)):
            after[last] = head
            bins.append((load + more, first, tail))
        bins.sort(reverse=True)
        heapq.heapreplace(heap, (bins[-1][0] - bins[0][0], i, bins))
    placed = [[0] * shards for _ in divisions]
    for shard, (_, member, _) in enumerate(heap[0][2]):
        while member >= 0:
            placed[member // shards][member % shards] = shard
            member = after[member]
    return placed


def difference_items(sizes: Sequence[int], shards: int) -> list[int]:
    """Shard of every item, by :func:`difference` of one-item divisions."""
    alone = [0] * (shards - 1)
    return [parts[0] for parts in difference([[size, *alone] for size in sizes])]


def shard_by_bytes(docs: DataFrame, shards: int, text: str = "text", block_groups: int = 50_000) -> DataFrame:
    """``docs`` without ``text``, with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus ``ROW_OVERHEAD``; a null text has
    no bytes and groups with the empty one. ``slot`` numbers the rows of a
    shard from 0 without gaps. A text whose copies outweigh an even share
    still stays in one shard. Equally named columns of ``docs`` are replaced.
    """
    names = ["size", "text_crc32", "shard", "slot"]
    docs, restore = set_aside(docs, [text], names)
    kept = [quoted(c) for c in other_columns(docs, [*names, text])]
    data = F.coalesce(F.col(quoted(text)), F.lit("")).cast("binary")
    rows = stored(
        docs.select(
            *kept,
            (F.octet_length(data) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(data).alias("text_crc32"),
            F.unhex(F.sha2(data, 256)).alias("_group"),
        ),
        "shard-rows",
    )

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, block_groups):
                part = batch.slice(start, block_groups)
                bins = difference_items(part.column("_bytes").to_pylist(), shards)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([block] * len(bins), pa.int64()), pa.array(bins, pa.int32())],
                    names=["_group", "_bytes", "_block", "_bin"],
                )
                block += 1

    sizes = rows.groupBy("_group").agg(F.sum("size").alias("_bytes"))
    groups = stored(sizes.mapInArrow(divide, "_group binary, _bytes long, _block long, _bin int"), "shard-groups")
    loads: dict[int, list[int]] = {}
    for r in groups.groupBy("_block", "_bin").agg(F.sum("_bytes").alias("load")).collect():
        loads.setdefault(r["_block"], [0] * shards)[r["_bin"]] = r["load"]
    blocks = sorted(loads)
    placed = difference([loads[b] for b in blocks])
    moves = [(b, k, shard) for b, parts in zip(blocks, placed) for k, shard in enumerate(parts)]
    table = docs.sparkSession.createDataFrame(moves, "_block long, _bin int, shard int")
    # One row for each block and shard: as small as the loads just collected.
    assigned = groups.join(F.broadcast(table), ["_block", "_bin"]).select("_group", "shard")

    joined = rows.join(assigned, "_group").drop("_group")
    place = joined.columns.index("shard")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        seen = np.zeros(shards, np.int64)
        for batch in batches:
            shard = np.asarray(batch.column(place))
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            slot = np.empty(len(shard), np.int64)
            slot[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(slot), pa.array(np.full(len(shard), task), pa.int32())],
                names=[*batch.schema.names, "_local", "_task"],
            )

    types = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in joined.schema.fields)
    numbered = stored(joined.mapInArrow(number, f"{types}, _local long, _task int"), "shard-slots")
    earlier = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = numbered.groupBy("_task", "shard").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select("_task", "shard", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    # One row for each task and shard.
    slot = (F.col("_before") + F.col("_local")).alias("slot")
    return restore(numbered.join(F.broadcast(offsets), ["_task", "shard"]).select(*kept, "size", "text_crc32", "shard", slot))
