"""Packing tokenised documents into fixed-length training sequences, in order.

The documents of a partition form one stream of tokens, cut into windows of at
most ``max_tokens``. Cuts may fall at the end of a document, at the end of a
sentence or, at a higher price, inside one. Dynamic programming picks the cuts
with the least padding and penalties. Since a window's padding depends only on
its two ends, the best earlier cut is a sliding-window minimum, which a
monotone queue yields in constant time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.byte_bpe import SPLIT_PATTERN, read_json_ranks
from ledgerlake.llm.text import quoted

SENTENCE_CUT = 2  # tokens of padding that one cut between sentences is worth
INNER_CUT = 8  # the same for a cut inside a sentence
SENTENCE_ENDS = (b".", b"!", b"?", b"\n")


def best_cuts(places: np.ndarray, penalties: np.ndarray, max_tokens: int) -> np.ndarray:
    """Indexes into ``places`` where windows end, at the least total cost.

    ``places`` are ascending positions from 0 to the end of the stream, at
    most ``max_tokens`` apart. A window costs its padding plus the penalty of
    the place where it ends.
    """
    n = len(places)
    chosen = [0] * n
    at, fee = places.tolist(), penalties.tolist()
    # The cost up to place j is fee + padding - position + min(cost + position) over places in reach.
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    for j in range(1, n):
        here = at[j]
        while at[queue[0][1]] < here - max_tokens:
            queue.popleft()
        least, chosen[j] = queue[0]
        value = least + fee[j] + max_tokens  # cost up to j, plus its position
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], n - 1
    while j:
        cuts.append(j)
        j = chosen[j]
    return np.array(cuts[::-1], np.int64)


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, max_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, with their penalties.

    Text without sentence ends gets a place at every 64th part of a window.
    """
    sentence = np.flatnonzero(ends_sentence[ids]) + 1
    known = np.union1d(np.append(doc_ends, 0), sentence)
    step = max(1, max_tokens // 64)
    fill = (np.diff(known) - 1) // step
    before = np.repeat(known[:-1], fill)
    number = np.arange(len(before)) - np.repeat(np.cumsum(fill) - fill, fill) + 1
    places = np.union1d(known, before + number * step)
    penalties = np.full(len(places), INNER_CUT, np.int64)
    penalties[np.searchsorted(places, sentence)] = SENTENCE_CUT
    penalties[np.searchsorted(places, doc_ends)] = 0
    return places, penalties


def pack(
    docs: DataFrame,
    vocabulary_path: str,
    id_column: str = "doc_id",
    text: str = "text",
    max_tokens: int = 1024,
    closing_id: int = 0,
    stream_tokens: int = 2_000_000,
) -> DataFrame:
    """One row per piece of a document, placed in a sequence.

    Columns: ``id_column``, ``start`` (tokens of the document before the
    piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (tokens in
    the sequence before the piece) and ``token_ids`` (binary, little-endian
    unsigned 32-bit ids). Each document's tokens are followed by
    ``closing_id``; a null text counts as empty and is one token long.
    Documents keep their order within a partition, no token is lost, and
    repeated rows are packed as often as they occur. Cuts are chosen over
    ``stream_tokens`` at a time, which bounds a task's memory; the last window
    of one stretch is carried into the next. Sequences never span partitions.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_json_ranks(vocabulary_path))
    key = docs.schema[id_column]
    schema = T.StructType(
        [T.StructField(id_column, key.dataType)]
        + [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("token_ids", T.BinaryType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        ends_sentence = np.zeros(max(ranks.value.values()) + 1, bool)
        ends_sentence[[i for token, i in ranks.value.items() if token.endswith(SENTENCE_ENDS)]] = True
        sequence = TaskContext.get().partitionId() << 40
        close = np.array([closing_id], np.uint32)
        # Documents not yet placed: id, tokens still to place, tokens placed before, all its tokens.
        held: list[tuple[pa.Scalar, np.ndarray, int, int]] = []
        tokens = 0

        def place(last: bool) -> pa.RecordBatch:
            nonlocal held, tokens, sequence
            ids = np.concatenate([h[1] for h in held])
            ends = np.cumsum([len(h[1]) for h in held])
            places, penalties = cut_places(ids, ends, ends_sentence, max_tokens)
            cuts = places[best_cuts(places, penalties, max_tokens)]
            if not last:
                cuts = cuts[:-1]
            stop = int(cuts[-1]) if len(cuts) else 0
            marks = np.union1d(cuts, ends[ends < stop])
            begins = np.concatenate([[0], marks[:-1]]) if len(marks) else marks
            doc = np.searchsorted(ends, begins, side="right")
            window = np.searchsorted(cuts, begins, side="right")
            doc_begins = ends - [len(h[1]) for h in held]
            window_begins = np.concatenate([[0], cuts])
            data = ids.tobytes()
            columns = [
                pa.array([held[d][0].as_py() for d in doc.tolist()], type=held[0][0].type),
                begins - doc_begins[doc] + np.array([h[2] for h in held])[doc],
                marks - begins,
                np.array([h[3] for h in held])[doc],
                sequence + window,
                begins - window_begins[window],
                pa.array([data[4 * a : 4 * b] for a, b in zip(begins.tolist(), marks.tolist())], pa.binary()),
            ]
            first = int(np.searchsorted(ends, stop, side="right"))
            held = held[first:]
            if held and stop > doc_begins[first]:
                key, left, placed, whole = held[0]
                used = stop - int(doc_begins[first])
                held[0] = (key, left[used:], placed + used, whole)
            tokens = sum(len(h[1]) for h in held)
            sequence += len(cuts)
            return pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names=schema.names
            )

        for batch in batches:
            for doc, value in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(value.as_py() or "", disallowed_special=()), close)
                held.append((doc, ids, 0, len(ids)))
                tokens += len(ids)
                if tokens >= stream_tokens:
                    yield place(last=False)
        if held:
            yield place(last=True)

    return docs.select(F.col(quoted(id_column)), F.col(quoted(text)).alias("_text")).mapInArrow(run, schema)
