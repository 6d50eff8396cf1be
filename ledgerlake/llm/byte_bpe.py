"""Byte-level BPE encoding and decoding of whole corpora.

Texts repeat their words, so merges are not replayed text by text. The
distinct words of a block of texts are laid out as one row of tokens, an
inverted index keeps the positions of every adjacent pair that can merge, and
each merge is applied at all of its positions at once, in rank order. Only the
neighbours of a merged pair are looked at again. Texts are then put together
from the encoded words.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import append_columns, quoted

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE_RUN = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_FIND = regex.compile(SPLIT_PATTERN).findall
_MARKS = frozenset(".,;:!?|")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token and rank a line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a JSON vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    from code point 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_json_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a tokenizer's JSON file, special tokens left out."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content.get("added_tokens", [])}
    letters = byte_letters()
    return {bytes(letters[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}


class Merges(NamedTuple):
    """Which adjacent ids merge: sorted keys of pairs, and the merged id of each.

    A merged id is also the merge's rank. ``of_byte`` is the id of each byte.
    """

    keys: np.ndarray
    merged: np.ndarray
    of_byte: np.ndarray


_NO_MERGE = np.int64(1) << 40


def merge_table(ranks: dict[bytes, int]) -> Merges:
    """Every way to put two tokens of the vocabulary together into a third."""
    pairs = {
        (left << 20) | right: merged
        for token, merged in ranks.items()
        for cut in range(1, len(token))
        if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
    }
    keys = np.array(sorted(pairs), np.int64)
    merged = np.array([pairs[k] for k in keys.tolist()], np.int64)
    return Merges(keys, merged, np.array([ranks[bytes([b])] for b in range(256)], np.int64))


def _merged_id(merges: Merges, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id each pair merges to; negative ids, which end a word, merge with nothing."""
    key = (left << 20) | right
    at = np.minimum(np.searchsorted(merges.keys, key), len(merges.keys) - 1)
    return np.where(merges.keys[at] == key, merges.merged[at], _NO_MERGE)


def merge_word(word: bytes, merges: Merges) -> list[int]:
    """Ids of one word, merging its lowest-ranked pair, the leftmost first, until none is left."""
    ids = merges.of_byte[np.frombuffer(word, np.uint8)]
    while len(ids) > 1:
        ranks = _merged_id(merges, ids[:-1], ids[1:])
        at = int(ranks.argmin())
        if ranks[at] == _NO_MERGE:
            break
        ids = np.concatenate([ids[:at], ranks[at : at + 1], ids[at + 2 :]])
    return ids.tolist()


def merge_replay(words: list[bytes], merges: Merges) -> list[bytes]:
    """Little-endian 32-bit token ids of each (non-empty) word.

    The words lie in one row of tokens whose neighbours are linked, so merges
    move nothing. The index holds, by merge, the positions where it may apply;
    a position counts only while its pair is still the one that was indexed.
    """
    if not words:
        return []
    ends = np.cumsum([len(w) for w in words])
    n = int(ends[-1])
    token = np.append(merges.of_byte[np.frombuffer(b"".join(words), np.uint8)], -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[ends - 1] = n
    before[0] = n
    before[ends[:-1]] = n
    pair = np.append(_merged_id(merges, token[:n], token[after[:n]]), _NO_MERGE)
    order = np.argsort(pair[:n], kind="stable")
    found, starts = np.unique(pair[order], return_index=True)
    index = {
        rank: positions.tolist()
        for rank, positions in zip(found.tolist(), np.split(order, starts[1:]))
        if rank != _NO_MERGE
    }
    waiting = list(index)
    heapq.heapify(waiting)
    apart: set[int] = set()
    while waiting:
        rank = heapq.heappop(waiting)
        at = np.array(index.pop(rank))
        at = at[pair[at] == rank]
        if len(at) > 1:
            at.sort()
            at = at[np.insert(at[1:] != at[:-1], 0, True)]
            chained = np.insert(after[at[:-1]] == at[1:], 0, False)
            if chained.any():  # as in "aaa": of overlapping pairs, every other one merges
                runs = np.flatnonzero(~chained)
                step = np.arange(len(at)) - runs[np.cumsum(~chained) - 1]
                at = at[step % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        beyond = after[gone]
        token[at] = rank
        token[gone] = -2
        pair[gone] = _NO_MERGE
        after[at] = beyond
        before[beyond] = at
        prior = before[at]
        for left, right, where in ((token[at], token[beyond], at), (token[prior], token[at], prior)):
            new = _merged_id(merges, left, right)
            pair[where] = new
            if len(at) > 1 and (new < rank).any():
                # An earlier merge has become possible. Where its word had this
                # merge twice, the second should have waited: redo that word.
                inside = np.searchsorted(ends, at, side="right")
                held, times = np.unique(inside, return_counts=True)
                apart.update(np.intersect1d(inside[new < rank], held[times > 1]).tolist())
            real = new != _NO_MERGE
            for r, position in zip(new[real].tolist(), where[real].tolist()):
                if r in index:
                    index[r].append(position)
                else:
                    index[r] = [position]
                    heapq.heappush(waiting, r)
        pair[n] = _NO_MERGE
    left = token[:n] >= 0
    ids = token[:n][left].astype("<u4").tobytes()
    cuts = [0, *(4 * np.cumsum(left)[ends - 1]).tolist()]
    out = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
    for i in apart:
        out[i] = np.array(merge_word(words[i], merges), "<u4").tobytes()
    return out


def split_units(text: str) -> list[str]:
    """Cut a text at each single space between other characters, leaving the space out.

    No match of the split pattern crosses such a space, so the units can be
    encoded apart: the first as it is, the others with the space in front.
    They repeat far more often than whole lines do.
    """
    return _LONE_SPACE.split(text) if _SPACE_RUN.search(text) else text.split(" ")


def _words_of(unit: str) -> list[str]:
    """Matches of the split pattern in a unit; the plainest units need no pattern."""
    if (bare := unit.removeprefix(" ")).isalpha():
        return [unit]
    if bare[-1:] in _MARKS and bare[:-1].isalpha():
        return [unit[:-1], unit[-1]]
    return _FIND(unit)


class Encoder:
    """Encodes texts; remembers up to ``remembered`` encoded units between calls.

    Ids are little-endian 32-bit numbers, so an encoded text is one join.
    """

    def __init__(self, merges: Merges, remembered: int = 150_000):
        self.merges = merges
        self.remembered = remembered
        self.units: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.units) > self.remembered:
            self.units = {}
        first, rest = [], []
        for text in texts:
            head, *tail = split_units(text)
            first.append(head)
            rest.append(tail)
        missing = list(set().union(*rest).difference(self.units))
        found = [_words_of(" " + unit) for unit in missing]
        starts = [_FIND(unit) for unit in first]
        words = list(set().union(*found, *starts))
        ids = dict(zip(words, merge_replay([w.encode("utf-8", "replace") for w in words], self.merges)))
        for unit, parts in zip(missing, found):
            self.units[unit] = ids[parts[0]] if len(parts) == 1 else b"".join([ids[w] for w in parts])
        known = self.units.__getitem__
        return [b"".join([*map(ids.__getitem__, start), *map(known, tail)]) for start, tail in zip(starts, rest)]


def in_blocks(texts: list[str], chars: int = 4_000_000) -> Iterable[list[str]]:
    """Consecutive runs of texts of about ``chars`` characters, to bound memory."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def _encoding(merges: Merges) -> Callable[[list], list[bytes]]:
    encoder = Encoder(merges)
    return lambda texts: [ids for block in in_blocks([t or "" for t in texts]) for ids in encoder.encode(block)]


def _decoding(ranks: dict[bytes, int]) -> Callable[[list], list[list]]:
    names = {i: token for token, i in ranks.items()}
    decimals = {i: str(i) for i in names}

    def decoded(values: list) -> list[list]:
        texts, counts, digests = [], [], []
        for value in values:
            found = np.frombuffer(value or b"", "<u4").tolist()
            texts.append(b"".join(map(names.__getitem__, found)))
            counts.append(len(found))
            digests.append(hashlib.sha256(" ".join(map(decimals.__getitem__, found)).encode()).hexdigest())
        return [texts, counts, digests]

    return decoded


DECODED = "decoded binary, n_tokens long, ids_sha256 string"


def encode(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (binary: little-endian unsigned 32-bit ids).

    No special tokens are added or recognised; a null text encodes as an empty
    one. An existing ``token_ids`` column is replaced. The rank file is read
    on the driver, once.
    """
    merges = docs.sparkSession.sparkContext.broadcast(tuple(merge_table(read_ranks(rank_path))))

    def start():
        encoded = _encoding(Merges(*merges.value))
        return lambda texts: [encoded(texts)]

    return append_columns(docs, text, "token_ids binary", start)


def decode(encoded: DataFrame, rank_path: str, ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded`` (binary: the bytes that the ids stand for), ``n_tokens`` and ``ids_sha256``.

    ``ids_sha256`` is the lowercase hex digest of the decimal ids joined by
    single spaces. Null ids decode to no bytes; an id outside the vocabulary
    fails the job. Equally named columns are replaced.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    return append_columns(encoded, ids, DECODED, lambda: _decoding(ranks.value))


def round_trip(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """``docs`` with the columns of :func:`decode` for the ids of :func:`encode`.

    Both run in one Python worker, so the ids are never handed back to Spark
    in between and a core needs one worker's memory instead of two.
    """
    ranks = read_ranks(rank_path)
    context = docs.sparkSession.sparkContext
    merges, ranks = context.broadcast(tuple(merge_table(ranks))), context.broadcast(ranks)

    def start():
        encoded, decoded = _encoding(Merges(*merges.value)), _decoding(ranks.value)
        return lambda texts: decoded(encoded(texts))

    return append_columns(docs, text, DECODED, start)


def bytes_digest(column: str) -> Column:
    """Lowercase hex SHA-256 of a binary column."""
    return F.sha2(F.col(quoted(column)), 256)
