"""Toxicity of texts whose abusive words may be disguised.

Words written with look-alike characters, stretched letters or separators are
read as the noisy copy of a plain word. Every written character opens a few
readings, which form a lattice, and Viterbi decoding picks the reading that a
character language model of the corpus finds likeliest. Where letters stand
apart, the lattice also decides where words end. The restored words and their
beginnings, which inflected forms share, are scored by a logistic model learnt
from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import append_columns, quoted

# Letters that a look-alike character may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
EDGES = ".,;:?!\"'()[]{}<>#%&*|$…«»“”"

CHANGE = math.log(0.5)  # a look-alike read as its letter
DROP = math.log(0.5)  # a repeat in a run of three or more letters, left out
DOUBLED = math.log(0.02)  # the second of two equal letters left out
STRANGE = math.log(1e-6)  # a character that is no letter left out
LISTED = math.log(1e-4)  # a word of the model among letters that stand apart
LONGEST = 30  # letters of a word at most, stretched ones counted three times at most; longer tokens are several words

_ALPHABET = 27  # the letters a to z, and everything else as a word's edge
_SPACED = re.compile(r"""(?<![^\s"(])(?:\S[._*-]?\s+|\S[._*-]){2,}\S(?=[.,;:!?"')]*(?:\s|$))""")
_MARKS = re.compile(r"(?:[^\w\s]|_){4,}")
_JOINTS = re.compile(r"[\W_]+"), re.compile("[^\\w" + re.escape("".join(LOOKALIKES)) + "]+|_+")
_STRETCHED = re.compile(r"(.)\1\1+")
_NUMBER = re.compile(r"[-+(#$€£]*\d[-+\d.,:/()]*[%!$€£]*")


class ToxicityModel(NamedTuple):
    """``letters[a, b, c]`` is the log probability of letter c after a and b."""

    letters: np.ndarray
    weights: dict[str, float]
    bias: float


def letter_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each letter follows each two, over every text (27 x 27 x 27).

    A task sends one row for each of the at most 19,683 combinations it met.
    """

    def count(batches):
        import pyarrow as pa

        codes = np.zeros(256, np.int64)
        codes[97:123] = codes[65:91] = np.arange(1, 27)
        total = np.zeros(_ALPHABET**3, np.int64)
        for batch in batches:
            for value in batch.column(0):
                data = codes[np.frombuffer((value.as_py() or "").encode("utf-8", "replace"), np.uint8)]
                data = np.concatenate([[0, 0], data, [0]])
                total += np.bincount((data[:-2] * _ALPHABET + data[1:-1]) * _ALPHABET + data[2:], minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["letters", "times"])

    rows = docs.select(F.col(quoted(text))).mapInArrow(count, "letters long, times long")
    counts = np.zeros(_ALPHABET**3)
    for r in rows.groupBy("letters").agg(F.sum("times").alias("times")).collect():
        counts[r["letters"]] = r["times"]
    return counts.reshape((_ALPHABET,) * 3)


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 0


def _letter_model(counts: np.ndarray, words: Sequence[str], share: float = 0.2) -> np.ndarray:
    """Log probabilities from the corpus, mixed with those of the listed words."""
    listed = np.zeros_like(counts)
    for word in words:
        ids = [0, 0, *map(_code, word), 0]
        for a, b, c in zip(ids, ids[1:], ids[2:]):
            listed[a, b, c] += 1

    def likely(n: np.ndarray) -> np.ndarray:
        pairs = (n.sum(0) + 0.1) / (n.sum((0, 2))[:, None] + 0.1 * _ALPHABET)
        return (n + 2 * pairs) / (n.sum(2, keepdims=True) + 2)

    return np.log((1 - share) * likely(counts) + share * likely(listed))


Paths = dict[tuple[int, int], tuple[float, str]]  # by the last two letters: log probability and word


def _readable(written: str) -> str:
    """Letters and look-alikes alone; no path through the lattice keeps another character."""
    return _STRETCHED.sub(r"\1\1\1", "".join(c for c in written if c.isalpha() or c in LOOKALIKES))


def _run_lengths(written: str) -> list[int]:
    return [n for _, run in groupby(written) for n in [len(list(run))] for _ in range(n)]


def _read_on(paths: Paths, char: str, run: int, letters: np.ndarray) -> Paths:
    """The paths after one more written character, which stands in a run of ``run`` equal ones."""
    if char.isalpha():
        readings = [(char, 0.0)]
    else:
        readings = [(c, CHANGE) for c in LOOKALIKES.get(char, "")]
    ahead: Paths = {}
    for (a, b), (score, word) in paths.items():
        steps = []
        for c, cost in readings:
            code = _code(c)
            steps.append(((b, code), score + cost + letters[a, b, code], word + c))
            if word.endswith(c):
                steps.append(((a, b), score + cost + (DROP if run > 2 else DOUBLED), word))
        if not char.isalpha():
            steps.append(((a, b), score + STRANGE, word))
        for state, value, text in steps:
            if state not in ahead or value > ahead[state][0]:
                ahead[state] = (value, text)
    return ahead


def restore(written: str, letters: np.ndarray) -> str:
    """The likeliest plain word behind ``written`` (lower case)."""
    paths: Paths = {(0, 0): (0.0, "")}
    for char, run in zip(written, _run_lengths(written)):
        paths = _read_on(paths, char, run, letters)
    return max((score + letters[a, b, 0], word) for (a, b), (score, word) in paths.items())[1]


def spelt_words(written: str, letters: np.ndarray, listed: Collection[str]) -> list[str]:
    """The likeliest words behind letters that stand apart, any of which may end a word.

    Time and memory grow with the number of letters, since no word is longer
    than ``LONGEST``. ``listed`` words are likelier than their letters say.
    """
    written = _readable(written.lower())
    runs = _run_lengths(written)
    best = [(0.0, 0, "")] + [(-math.inf, 0, "")] * len(written)  # up to each place: log probability, start of the last word, the word
    for start in range(len(written)):
        before = best[start][0]
        paths: Paths = {(0, 0): (before, "")}
        for end in range(start, min(start + LONGEST, len(written))):
            paths = _read_on(paths, written[end], runs[end], letters)
            for (a, b), (score, word) in paths.items():
                score += letters[a, b, 0]
                if word in listed:
                    score = max(score, before + LISTED)
                if score > best[end + 1][0]:
                    best[end + 1] = (score, start, word)
    words, place = [], len(written)
    while place:
        _, place, word = best[place]
        words.append(word)
    return words[::-1]


def readings_of(token: str, letters: np.ndarray) -> set[str]:
    """Plain words that a written token may stand for: one, unless it has marks at its edges.

    Such marks may be padding, or letters in disguise as in "$tupid". Marks
    inside may separate letters, or words as in "this,that", so the parts of
    three letters and more between them are read as well. What is too long for a
    word is read as several. Numbers stay as they are.
    """
    lower = token.lower()
    bare = lower.strip(EDGES)
    if bare.isalpha() and not _STRETCHED.search(bare):
        written = {bare}
        if lower[:1] in LOOKALIKES:
            written.add(lower[:1] + bare)
    else:
        written = {bare, lower.rstrip(EDGES), lower.lstrip(EDGES)}
        written |= {part for joint in _JOINTS for part in joint.split(bare) if len(part) > 2}
    found = set()
    for w in written:
        if w.isalpha() and not _STRETCHED.search(w) or _NUMBER.fullmatch(w):
            found.add(w)
        elif len(_readable(w)) > LONGEST:
            if any(map(str.isalnum, w)):  # else a line drawn with marks
                found.update(spelt_words(w, letters, ()))
        else:
            found.add(restore(_readable(w), letters))
    return found


MOST = 3  # a clue in more distinct words than this counts no further


def clues(words: Iterable[str]) -> set[str]:
    """The words and, marked by a hyphen, their beginnings of four to seven letters."""
    words = set(words)
    return words | {w[:n] + "-" for w in words for n in range(4, min(8, len(w) + 1))}


class _Known(dict):
    """The model's clues in each written token, worked out when first met."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.listed = {c for c, weight in model.weights.items() if weight > 0 and c.isalpha()}

    def __missing__(self, token: str) -> tuple[str, ...]:
        found = tuple(clues(readings_of(token, self.model.letters)) & self.model.weights.keys())
        self[token] = found
        return found


def found_clues(text: str | None, known: _Known) -> Counter[str]:
    """In how many distinct written words each clue of the model occurs.

    Disguised words are restored first and spelt-out ones joined. One word may
    begin like an abusive one by chance; several seldom do.
    """
    text = text or ""
    found = Counter(chain.from_iterable(filter(None, map(known.__getitem__, set(text.split())))))
    shortened = _MARKS.sub(lambda marks: marks[0][:3], text)  # long runs of marks would be searched again and again
    runs = {"".join(parts) for match in _SPACED.findall(shortened) if len(parts := match.split()) > 1}
    for word in {w for run in runs for w in spelt_words(run, known.model.letters, known.listed)}:
        found.update(clues([word]) & known.model.weights.keys())
    return found


def fit(samples: Sequence[tuple[str, int]], counts: np.ndarray, vocabulary: int = 500) -> ToxicityModel:
    """Fit on (text, label) pairs, label 1 being toxic, and the corpus' letter counts.

    The ``vocabulary`` clues that separate the classes best may get weights;
    those in fewer than three toxic texts are passed over. Unless both classes
    occur, the model knows no clue and takes every text for clean.
    """
    held = {0: Counter(), 1: Counter()}
    sizes = Counter(label for _, label in samples)
    if len(sizes) < 2:
        return ToxicityModel(_letter_model(counts, []), {}, -30.0)
    texts = [
        Counter(chain.from_iterable(clues([word]) for word in {t.strip(EDGES) for t in text.lower().split()}))
        for text, _ in samples
    ]
    for found, (_, label) in zip(texts, samples):
        held[label].update(found.keys())

    def gain(word: str) -> float:
        toxic, clean = held[1][word] / sizes[1], held[0][word] / sizes[0]
        spread = math.sqrt((held[1][word] + held[0][word] + 1) / (sizes[0] + sizes[1]))
        return (toxic - clean) / spread

    chosen = sorted((w for w, n in held[1].items() if n >= 3 and w), key=lambda w: (-gain(w), w))[:vocabulary]
    place = {w: i for i, w in enumerate(chosen)}
    x = np.zeros((len(texts), len(chosen) + 1))
    x[:, -1] = 1
    for row, found in zip(x, texts):
        for clue in found.keys() & place.keys():
            row[place[clue]] = min(found[clue], MOST)
    y = np.array([label for _, label in samples], float)
    # Classes count alike here; an L1 pull towards zero drops words that only seem to matter.
    balance = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    w, pace = np.zeros(x.shape[1]), 4 * len(y) / (balance[:, None] * x * x).sum() / 2
    momentum, before = w.copy(), 1.0
    for _ in range(600):
        p = 1 / (1 + np.exp(-np.clip(x @ momentum, -30, 30)))
        step = momentum - pace * (x.T @ (balance * (p - y))) / len(y)
        new = np.sign(step) * np.maximum(np.abs(step) - pace * 0.001, 0)
        new[-1] = step[-1]
        after = (1 + math.sqrt(1 + 4 * before**2)) / 2
        momentum, w, before = new + (before - 1) / after * (new - w), new, after
    weights = {c: float(v) for c, v in zip(chosen, w) if abs(v) > 1e-6}
    strong = [c for c, v in weights.items() if v > 0 and c.isalpha()]
    return ToxicityModel(_letter_model(counts, strong), weights, float(w[-1]))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", remembered: int = 300_000) -> DataFrame:
    """``docs`` with ``score`` (double, 0 to 1, higher: likelier toxic).

    The whole text counts; a null text counts as empty and scores as a text
    without any known word. An existing ``score`` column is replaced. Each
    task remembers up to ``remembered`` restored words.
    """

    def start():
        known = _Known(model)

        def scores(texts: list) -> list:
            out = []
            for value in texts:
                if len(known) > remembered:
                    known.clear()
                total = model.bias + sum(model.weights[c] * min(n, MOST) for c, n in found_clues(value, known).items())
                out.append(1 / (1 + math.exp(-max(-30.0, min(30.0, total)))))
            return [out]

        return scores

    return append_columns(docs, text, "score double", start)
