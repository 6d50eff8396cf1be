"""Removal of passages of several lines that repeat across documents.

A rolling hash covers every two consecutive lines, and all these hashes are
counted over the corpus. A passage begins and ends where the hashes start and
stop being repeats. Its ends thus follow from the lines themselves: text added
elsewhere does not move them, and a passage is found wherever it stands. What
lies behind equal hashes is compared byte by byte before anything is removed.

The same passage may be wrapped differently in another document, so a line
also ends after a sentence. Long sentences, and texts without such marks, also
end lines between two words that a hash picks. The words near by alone decide
this, so copies that begin or end mid-sentence share all lines but those at
their ends, twelve words each at most: a copy of 50 words has 26 in whole lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.text import join_few, other_columns, quoted, set_aside, stored

_LINE_ENDS = (b"\n", b". ", b"! ", b"? ")
_WIDE_ENDS = tuple(mark.encode() for mark in "。！？")
_CUT = b"\xff"  # a byte that UTF-8 never uses
_BITMAP = 32_768  # bits of one of Spark's bitmaps
_WINDOW = 12  # of so many consecutive gaps between words, one ends a line
_BLANK = np.isin(np.arange(256), [*b" \t\n\r\v\f", *_CUT])
_MIXED = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64) * ~_BLANK  # a number for each byte


def _beginnings(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words begin, and where characters of scripts without spaces do (Chinese, Japanese, Thai, Lao, Burmese, Khmer)."""
    blank = np.append(True, _BLANK[data])
    words = np.flatnonzero(blank[:-1] > blank[1:])
    wide = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    if not len(wide):
        return words, wide
    first, second = data[wide], data[wide + 1]
    unspaced = first >= 0xE3
    unspaced |= (first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    unspaced |= (first == 0xE1) & ((second >= 0x80) & (second <= 0x82) | (second >= 0x9E) & (second <= 0x9F))
    return np.setdiff1d(words, wide[unspaced], assume_unique=True), wide[unspaced]


def count_words(text: bytes) -> int:
    """Words of a UTF-8 text; two characters of a script without spaces count as one."""
    if text.isascii():
        return len(text.split())
    words, unspaced = _beginnings(np.frombuffer(text, np.uint8))
    return len(words) + len(unspaced) // 2


def split_lines(text: bytes) -> list[bytes]:
    """The lines of a UTF-8 text with the white space that ends them; joined they are the text."""
    return next(split_texts([text]))


def split_texts(texts: Iterable[bytes], size: int = 200_000) -> Iterator[list[bytes]]:
    """The lines of each text, found in about ``size`` bytes of texts at once since most are short."""
    held, held_size = [], 0
    for text in texts:
        for end in _LINE_ENDS if text.isascii() else _LINE_ENDS + _WIDE_ENDS:
            text = text.replace(end, end + _CUT)
        held.append(text)
        held_size += len(text)
        if held_size >= size:
            yield from _split_marked(held)
            held, held_size = [], 0
    if held:
        yield from _split_marked(held)


def _split_marked(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Lines of texts whose line breaks and sentence ends are marked; those inside long sentences are added."""
    whole = _CUT.join(texts)
    data = np.frombuffer(whole, np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    words, unspaced = _beginnings(data)
    begins = np.union1d(words, unspaced) if len(unspaced) else words
    places = np.zeros(0, np.int64)
    if len(begins) > _WINDOW:
        # A gap lies before each word but the first. Its rank follows from the words on both sides,
        # and the lowest of a window ends a line. Gaps that do so already are the lowest of all.
        sums = np.add.reduceat(_MIXED[data], begins)
        ranks = (sums[:-1] * np.uint64(0x9E3779B97F4A7C15) + sums[1:]) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1 << 32)
        ranks = ranks >> np.uint64(32) << np.uint64(32)
        ended = np.searchsorted(begins, np.flatnonzero(data == _CUT[0])) - 1
        ranks[ended[(ended >= 0) & (ended < len(ranks))]] = 0
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        two = np.minimum(ranks[:-1], ranks[1:])
        four = np.minimum(two[:-2], two[2:])
        lowest = np.minimum(np.minimum(four[:-8], four[4:-4]), four[8:])
        if len(texts) > 1:  # a window lies in one text
            owner = np.repeat(np.arange(len(ends)), np.diff(np.searchsorted(begins, ends), prepend=0))
            lowest = lowest[owner[:-_WINDOW] == owner[_WINDOW:]]
        lowest = lowest[np.append(True, lowest[1:] != lowest[:-1])] if len(lowest) else lowest
        gaps = (lowest[lowest >> np.uint64(32) > 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        places = begins[gaps + 1]
    cuts = places.tolist()
    whole = _CUT.join([whole[a:b] for a, b in zip([0, *cuts], [*cuts, len(whole)])])
    start = 0
    for end in (ends + np.searchsorted(places, ends)).tolist():
        yield whole[start : end - 1].split(_CUT)
        start = end


def said_lines(text: bytes | None) -> list[bytes]:
    """The lines that say something, without white space at their ends."""
    return next(said_in_texts([text]))


def said_in_texts(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The lines of each text that say something."""
    for lines in split_texts(text or b"" for text in texts):
        yield [said for line in lines if (said := line.strip())]


def rolling_hashes(said: list[bytes]) -> np.ndarray:
    """One 64-bit hash for every two consecutive lines."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, said), np.uint64, len(said))
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    return (pairs ^ (pairs >> np.uint64(29))).view(np.int64)


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """Bits that tell which 64-bit hashes a written table may hold; 64 MB at most, however many there are."""
    size = 1 << min(max(16 * hashes.count(), _BITMAP).bit_length(), 29)
    slot = F.col(column).bitwiseAND(size - 1) + 1
    # Placed by bitmap first, so that each is built once and not in every task.
    slots = hashes.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit")).repartition("bucket")
    bits = np.zeros((size // _BITMAP, _BITMAP // 8), np.uint8)
    for r in slots.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow().to_pylist():
        bits[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which ``hashes`` may be in the table that ``bits`` were made of; none that is gets missed."""
    slots = hashes & (8 * len(bits) - 1)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def repeated_places(bits: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, the number in it and the hash of each that ``bits`` may hold; ``lengths`` are the rows' numbers of hashes."""
    places = np.flatnonzero(may_hold(bits, hashes))
    row = np.repeat(np.arange(len(lengths)), lengths)[places]
    return row, places - (np.cumsum(lengths) - lengths)[row], hashes[places]


def without_passages(text: bytes, repeats: list[int], least_words: int) -> tuple[bytes, int]:
    """The text without its repeated passages, and how many were removed."""
    return without_line_pairs(split_lines(text), repeats, least_words)


def without_line_pairs(lines: list[bytes], repeats: list[int], least_words: int) -> tuple[bytes, int]:
    """The text of ``lines`` without its repeated passages, and how many were removed.

    ``repeats`` are the numbers of the line pairs that repeat. Consecutive ones
    form one passage, which goes if it has ``least_words`` words. Blank lines
    after it go too; a line break stays where the text before has none.
    """
    said = [i for i, line in enumerate(lines) if line.strip()] + [len(lines)]
    pairs = np.unique(repeats)
    kept, done, removed = [], 0, 0
    for run in np.split(pairs, np.flatnonzero(np.diff(pairs) > 1) + 1):
        start, end = max(said[run[0]], done), said[run[-1] + 2]
        if count_words(b"".join(lines[said[run[0]] : end])) >= least_words:
            kept += lines[done:start]
            if kept and not kept[-1].endswith(b"\n") and lines[end - 1].endswith(b"\n"):
                kept.append(b"\n")
            done, removed = end, removed + 1
    return b"".join(kept + lines[done:]), removed


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text", least_words: int = 25) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_passages`` and ``removed_chars``.

    Passages have two lines and ``least_words`` words at least. Of equal line
    pairs, that of the smallest id and, within it, the first stays, so the
    first occurrence of every line stays. Rows with the same id and text are
    treated alike. A null text stays null, and a row without an id keeps its
    passages, which count as the first. No row is dropped, even if all its
    text repeats. Equally named columns are replaced.
    """
    docs, restore = set_aside(docs, [id_column, text], ["removed_passages", "removed_chars"])
    rest = [quoted(c) for c in other_columns(docs, ["removed_passages", "removed_chars", text])]
    rows = docs.select(F.col(quoted(id_column)).alias("doc"), F.xxhash64(quoted(text)).alias("version"), F.col(quoted(text)).alias("text"))
    key = T.StructField("doc", docs.schema[id_column].dataType)

    def list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rolling_hashes(said) for said in said_in_texts(batch.column(2).cast(pa.binary()).to_pylist())]
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            pairs = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *found]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pairs], names=["doc", "version", "pairs"])

    def quote_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):  # bounds the memory that the quotes take
                batch = whole.slice(start, 500)
                said = list(said_in_texts(batch.column(2).cast(pa.binary()).to_pylist()))
                found = [rolling_hashes(lines) for lines in said]
                row, numbers, pairs = repeated_places(repeats.value, np.fromiter(map(len, found), np.int64), np.concatenate(found))
                quotes = [b"\n".join(said[i][k : k + 2]) for i, k in zip(row.tolist(), numbers.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(numbers, pa.int32()),
                     pa.array(pairs), pa.array(quotes, pa.binary())],
                    names=["doc", "version", "number", "pair", "said"],
                )

    def keep_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(2)).to_numpy()
            row, numbers, pairs = repeated_places(repeats.value, lengths, batch.column(2).flatten().to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(numbers, pa.int32()), pa.array(pairs)],
                names=["doc", "version", "number", "pair"],
            )

    fields = T._parse_datatype_string("version long, number int, pair long")
    lists = T._parse_datatype_string("version long, pairs array<long>")
    listed = stored(rows.mapInArrow(list_pairs, T.StructType([key, *lists])), "line-pairs")
    place = F.struct("doc", "version", "number")
    counts = listed.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Most pairs occur once. They are passed over where they are read, so only the others are moved.
    repeats = docs.sparkSession.sparkContext.broadcast(hash_filter(stored(counts.select("pair"), "repeated-pairs"), "pair"))
    # The bytes behind equal hashes: a hash with different lines behind it is no repeat.
    quotes = rows.mapInArrow(quote_pairs, T.StructType([key, *fields, T.StructField("said", T.BinaryType())]))
    same = quotes.groupBy("pair").agg(
        F.min(place).alias("first"), F.min("said").alias("low"), F.max("said").alias("high"), F.count(F.lit(1)).alias("n")
    )
    repeated = stored(same.where("n > 1 and low = high").select("pair", "first"), "equal-pairs")
    # Both sides grow with the corpus, so neither is broadcast.
    again = listed.mapInArrow(keep_repeats, T.StructType([key, *fields])).join(repeated.hint("merge"), "pair").where(~place.eqNullSafe(F.col("first")))
    gone = stored(again.groupBy("doc", "version").agg(F.collect_set("number").alias("gone")), "removed-pairs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, texts, repeats = batch.columns
            touched = np.flatnonzero(np.asarray(repeats.is_valid()))
            old = texts.take(pa.array(touched))
            new = [
                without_line_pairs(lines, r, least_words)
                for lines, r in zip(split_texts(old.cast(pa.binary()).to_pylist()), repeats.take(pa.array(touched)).to_pylist())
            ]
            left = pa.array([t for t, _ in new], pa.binary()).cast(pa.string())
            passages, chars = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows, np.int64)
            passages[touched] = [n for _, n in new]
            chars[touched] = np.asarray(pc.utf8_length(old)) - np.asarray(pc.utf8_length(left))
            columns = [*others, pc.replace_with_mask(texts, repeats.is_valid(), left), pa.array(passages), pa.array(chars)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-2], text, "removed_passages", "removed_chars"])

    marked = docs.select(*rest, F.col(quoted(text)).alias("_text"), F.col(quoted(id_column)).alias("_doc"), F.xxhash64(quoted(text)).alias("_version"))
    gone = gone.withColumnsRenamed({"doc": "_doc", "version": "_version"})
    known = join_few(marked, gone, ["_doc", "_version"], "left").select(*rest, "_text", "gone")
    added = T._parse_datatype_string("removed_passages int, removed_chars long")
    kept = [docs.schema[c] for c in other_columns(docs, ["removed_passages", "removed_chars", text])]
    return restore(known.mapInArrow(cut, T.StructType([*kept, T.StructField(text, T.StringType()), *added.fields])))
