"""Repeated transaction ids in streamed feed lines, by way of the state store.

Spark calls Python once for every key that has a state. Most transaction ids and
accounts have one line, so a key of their own would cost far more than the line.
They are spread over pages instead, and the state of a page holds what is known
of all its keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlake.sources.feed import ARRIVAL_ORDER

PAGES = 256


def page_of(key: Column) -> Column:
    """The page that holds the state of ``key``; without a key, lines are spread over all pages."""
    line = F.concat_ws(":", "source_file", "line_no")
    return F.pmod(F.xxhash64(F.coalesce(key.cast("string"), line)), F.lit(PAGES)).cast("int")


def _mark_repeats(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Mark every line of one page whose transaction id an earlier line has. Only the
    first line of each new id is held, however often the id is repeated."""
    seen = set(state.get[0]) if state.exists else set()
    firsts = None
    for part in parts:
        part = part.drop(columns="page")
        known = part["transaction_id"].isin(seen)
        if known.any():
            yield part[known].assign(is_repeat=True)
        part = pd.concat([firsts, part[~known]]).sort_values(list(ARRIVAL_ORDER))
        again = part["transaction_id"].duplicated() & part["transaction_id"].notna()
        if again.any():
            yield part[again].assign(is_repeat=True)
        firsts = part[~again]
    if len(firsts):
        state.update(([*seen, *firsts["transaction_id"].dropna()],))
        yield firsts.assign(is_repeat=False)


def mark_streamed_repeats(lines: DataFrame) -> DataFrame:
    """Add ``is_repeat`` to streamed lines: an earlier line, of this micro-batch or
    one before, has the same transaction id. A line without an id repeats none."""
    schema = ", ".join(f"{name} {kind}" for name, kind in lines.dtypes)
    return lines.withColumn("page", page_of(F.col("transaction_id"))).groupBy("page").applyInPandasWithState(
        _mark_repeats, f"{schema}, is_repeat boolean", "ids array<string>", "append", GroupStateTimeout.NoTimeout
    )
