"""Alignment of the tokens of two tokenizers over a corpus.

A byte-level BPE tokenizer (A) and a sentencepiece model (B) cut one text at
different places. Where tokens of both end at the same byte, the text falls
into groups, and the two tokens that end there are linked. How often the corpus
links an id of A with an id of B tells which ids stand for the same piece of
text, as needed to carry embeddings or distillation targets from one
vocabulary to the other.

The libraries report where a token lies in the text: character offsets for A,
spans for B. These are coarse cuts. Tokens inside one character, and byte
tokens, have no place of their own there and are placed by their decoded bytes.
Neither tokenizer joins a word to the blank behind it, so each distinct word is
aligned once and a text is put together from its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerlake.llm.byte_bpe import byte_letters
from ledgerlake.llm.text import append_columns, free_name, most_frequent, other_columns, quoted, stored

WORD_START = re.compile(r"(?<=\S)(?= \S)")  # a single blank between two words
BLOCK_CHARS = 100_000  # new words are aligned in texts of about this length
KNOWN_WORDS = 300_000  # aligned words a worker holds before it keeps only the more frequent half
COMMON_LINKS = 1_000_000  # counts of linked ids that every task holds; the others are joined


def token_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte offset at which each token of a text ends.

    ``starts`` and ``ends`` are the byte spans that the tokenizer reports. A
    span's end holds if the span covers text that the next one does not reach
    back into. The other tokens end where their own bytes, ``sizes`` each, do.
    """
    follows = np.append(starts[1:], ends[-1:])
    return np.where((ends > starts) & (follows >= ends), ends, np.cumsum(sizes))


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in two rising lists of byte offsets of those that both hold."""
    marks = np.zeros(max(a_ends[-1], b_ends[-1]) + 1, np.uint8)
    marks[a_ends] = 1
    marks[b_ends] += 1
    return np.flatnonzero(marks[a_ends] == 2), np.flatnonzero(marks[b_ends] == 2)


@lru_cache(maxsize=1)
def held_aligner(vocabulary: str, model: bytes) -> WordAligner:
    """The aligner of a Python worker, which keeps its words from one task to the next."""
    return WordAligner(vocabulary, model)


class WordAligner:
    """Words aligned so far. The arrays hold one entry for each of them."""

    def __init__(self, vocabulary: str, model: bytes):
        self.first = Tokenizer.from_str(vocabulary)
        self.first.encode_special_tokens = True
        letters = byte_letters()
        size = self.first.get_vocab_size()
        entries = (self.first.id_to_token(i) or "" for i in range(size))
        first = [bytes(letters[c] for c in e) if all(c in letters for c in e) else e.encode() for e in entries]
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        second = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.tokens = [np.array(t, object) for t in (first, second)]
        self.token_sizes = [np.array([len(b) for b in t]) for t in (first, second)]
        # Each id as it is written inside a group and at the end of its side.
        marks = [(",", "|"), (",", ";")]
        self.written = np.array([f"{i}{m}" for t, ms in zip((first, second), marks) for m in ms for i in range(len(t))], object)
        self.written_sizes = np.array([len(w) for w in self.written])
        # Texts can only be aligned word by word if no piece spans the end of a word.
        self.whole = any(re.search("[^▁]▁", p) for p in pieces)
        self.places: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 3), np.int64)  # tokens of A (-1 where bytes differ), tokens of B, links
        self.links = np.zeros(0, np.int64)  # of all words, one after the other
        self.uses = np.zeros(0, np.int64)

    def make_room(self) -> None:
        """Forget the less frequent half of the words."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: KNOWN_WORDS // 2])
        words = list(self.places)
        self.links = self.links_of(kept)
        self.places = {words[k]: i for i, k in enumerate(kept.tolist())}
        self.groups = [self.groups[k] for k in kept.tolist()]
        self.sizes, self.uses = self.sizes[kept], self.uses[kept] // 2

    def links_of(self, at: np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
        """The links of the words at these places, in order."""
        if starts is None:
            starts = np.cumsum(self.sizes[:, 2]) - self.sizes[:, 2]
        n = self.sizes[at, 2]
        return self.links[np.repeat(starts[at] - np.cumsum(n) + n, n) + np.arange(n.sum())]

    def split(self, text: str) -> list[str]:
        return [" " + text] if self.whole else WORD_START.split(" " + text)

    def learn(self, words: list[str]) -> None:
        """Align words that have not been seen, all in one text. Each starts with a blank."""
        if len(words) > 1 and (self.whole or sum(map(len, words)) > BLOCK_CHARS):
            self._halve(words)
            return
        text = "".join(words)
        whole = text.encode()
        first = self.first.encode(text, add_special_tokens=False)
        pieces = self.second.encode(text[1:], return_type="proto").pieces
        placed = np.fromiter(chain.from_iterable(map(attrgetter("id", "end"), pieces)), np.int64, 2 * len(pieces))
        ids = [np.array(first.ids, np.int64), placed[::2]]
        if any(b"".join(tokens[i]) != whole for tokens, i in zip(self.tokens, ids)):
            if len(words) > 1:
                self._halve(words)
            else:
                self._add(words, [""], np.array([[-1, 0, 0]]), np.zeros(0, np.int64))
            return
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.append(0, np.cumsum(1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF).astype(np.int64)))
        spans = np.fromiter(chain.from_iterable(first.offsets), np.int64, 2 * len(ids[0]))
        a_starts, a_ends = at[spans[::2]], at[spans[1::2]]
        # B adds the first blank itself, so its spans lie one byte further on. Each begins where the last one ended.
        b_ends = placed[1::2] + 1
        b_starts = np.append(0, b_ends[:-1])
        a_ends = token_ends(a_starts, a_ends, self.token_sizes[0][ids[0]])
        b_ends = token_ends(b_starts, b_ends, self.token_sizes[1][ids[1]])
        a_last, b_last = common_ends(a_ends, b_ends)

        # Write the groups: the ids of A up to a common end, then those of B.
        n_a, n_b = len(ids[0]), len(ids[1])
        sizes = [np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)]
        order = np.empty(n_a + n_b, np.int64)
        order[np.arange(n_a) + np.repeat(np.cumsum(sizes[1]) - sizes[1], sizes[0])] = self._codes(0, ids[0], a_last)
        order[np.arange(n_b) + np.repeat(np.cumsum(sizes[0]), sizes[1])] = self._codes(1, ids[1], b_last)
        groups = "".join(self.written[order])
        written = np.append(0, np.cumsum(self.written_sizes[order]))

        word_ends = at[np.cumsum([len(w) for w in words])]
        a_to, b_to = np.searchsorted(a_ends, word_ends, "right"), np.searchsorted(b_ends, word_ends, "right")
        group_to = np.searchsorted(a_last, a_to)
        cuts = [0, *written[a_to + b_to].tolist()]
        counts = np.stack([np.diff(to, prepend=0) for to in (a_to, b_to, group_to)], axis=1)
        self._add(words, [groups[i:j] for i, j in zip(cuts, cuts[1:])], counts, ids[0][a_last] << 32 | ids[1][b_last])

    def _halve(self, words: list[str]) -> None:
        self.learn(words[: len(words) // 2])
        self.learn(words[len(words) // 2 :])

    def _codes(self, side: int, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Places in ``written`` of one tokenizer's ids, of which ``last`` end their group."""
        size = len(self.tokens[side])
        codes = ids + side * 2 * len(self.tokens[0])
        codes[last] += size
        return codes

    def _add(self, words: list[str], groups: list[str], counts: np.ndarray, links: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups
        self.sizes = np.concatenate([self.sizes, counts])
        self.links = np.concatenate([self.links, links])
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))

    def align(self, texts: list[str | None]) -> list[list]:
        """Columns groups, n_a, n_b and links of the texts."""
        if len(self.groups) > KNOWN_WORDS:
            self.make_room()
        split = [self.split(t) if t else [] for t in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in self.places]
        # Blanks at the end of a text would merge with those of the next word.
        alone = {w: None for words in split if words and (w := words[-1])[-1].isspace() and w not in self.places}
        for word in alone:
            self.learn([word])
        if alone:
            new = [w for w in new if w not in alone]
        if new:
            self.learn(new)
        starts = np.cumsum(self.sizes[:, 2]) - self.sizes[:, 2]
        columns: list[list] = [[], [], [], []]
        used = []
        for words in split:
            at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
            used.append(at)
            sizes = self.sizes[at]
            if not words or sizes[:, 0].min() < 0:
                row = "", 0, 0, np.zeros(0, np.int64)
            else:
                n_a, n_b, _ = sizes.sum(axis=0).tolist()
                groups = "".join(map(self.groups.__getitem__, at.tolist()))[:-1]
                row = groups, n_a, n_b, self.links_of(at, starts)
            for column, value in zip(columns, row):
                column.append(value)
        self.uses += np.bincount(np.concatenate(used), minlength=len(self.uses))
        return columns


def align_tokens(docs: DataFrame, vocabulary_path: str, model_path: str, text: str = "text") -> DataFrame:
    """Add ``groups``, ``n_a``, ``n_b`` and ``links`` to every row.

    ``groups`` lists the ids of both tokenizers between common token ends, as
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds the two ids that end together, that
    of A in the upper 32 bits. A blank precedes each text, as B adds one. Texts
    that are null or empty, or that a tokenizer does not keep byte for byte,
    have no tokens. Files are read on the driver. Columns of ``docs`` named
    like a new one are replaced.
    """
    files = docs.sparkSession.sparkContext.broadcast((Path(vocabulary_path).read_text("utf-8"), Path(model_path).read_bytes()))
    schema = "groups string, n_a long, n_b long, links array<long>"
    return append_columns(docs, text, schema, lambda: held_aligner(*files.value).align, rows_at_once=200)


def link_strength(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``.

    A link counts as often as the corpus links its two ids. ``count_sum`` adds
    these counts over a row's links, and ``n_best`` is how many of them have the
    highest count that their id of B reaches. Every task holds the counts of the
    ``COMMON_LINKS`` most frequent links at most; the others are joined.
    """
    row = free_name(aligned, "_row")
    aligned = stored(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned")
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("times"))
    counts = stored(counts.withColumn("b", F.col("link").bitwiseAND(F.lit(0xFFFFFFFF))), "link-counts")
    highest = counts.groupBy("b").agg(F.max("times").alias("highest"))
    counts = stored(counts.join(highest, "b").selectExpr("link", "times", "times = highest as best"), "links")
    common = most_frequent(counts, "times", COMMON_LINKS)
    order = np.argsort(common["link"].to_numpy())
    held = aligned.sparkSession.sparkContext.broadcast(
        [common[c].to_numpy(zero_copy_only=False)[order] for c in ("link", "times", "best")]
    )
    kept = other_columns(aligned, ["links", "n_links", "n_best", "count_sum"])
    added = T._parse_datatype_string("n_links long, n_best long, count_sum long, rare array<long>")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, best = held.value
        for batch in (whole.slice(k, 500) for whole in batches for k in range(0, whole.num_rows, 500)):
            lists = batch.column(len(kept))
            links, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            of = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(keys, links), max(len(keys) - 1, 0))
            known = keys[at] == links if len(keys) else np.zeros(len(links), bool)
            at, rare = at[known], np.bincount(of[~known], minlength=len(sizes))
            sums = np.zeros(len(sizes), np.int64)
            np.add.at(sums, of[known], times[at])
            columns = [
                pa.array(sizes, pa.int64()),
                pa.array(np.bincount(of[known][best[at]], minlength=len(sizes)), pa.int64()),
                pa.array(sums),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare)), pa.int32()), pa.array(links[~known])),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], names=[*kept, *added.names])

    inputs = aligned.select(*[F.col(quoted(c)).alias(f"_{k}") for k, c in enumerate(kept)], "links")
    summed = stored(inputs.mapInArrow(add_up, T.StructType([*[aligned.schema[c] for c in kept], *added.fields])), "common-links")
    rare = summed.select(row, F.explode("rare").alias("link")).join(counts, "link")
    rare = rare.groupBy(row).agg(F.count_if("best").alias("_best"), F.sum("times").alias("_sum"))
    total = [(F.col(c) + F.coalesce(F.col(more), F.lit(0))).alias(c) for c, more in (("n_best", "_best"), ("count_sum", "_sum"))]
    others = [F.col(quoted(c)) for c in kept if c != row]
    return summed.join(rare, row, "left").select(*others, "n_links", *total)
