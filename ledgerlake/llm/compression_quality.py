"""Text quality from how well class-specific dictionaries compress a text.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text that resembles good writing gets smaller with the good
dictionary. The difference of the two compressed sizes, divided by their sum,
is turned into a probability by logistic calibration. Text that repeats itself
shrinks to almost nothing with either dictionary, so the compression ratio is
the second term of the calibration.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from ledgerlake.llm.text import append_columns

# Texts are compressed in pieces of this many bytes, each against the
# dictionary alone, so that a long text's own words do not outweigh it.
PIECE_BYTES = 2048


class CompressionModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _pieces(data: bytes, size: int = PIECE_BYTES) -> list[bytes]:
    return [data[i : i + size] for i in range(0, len(data), size)] or [b""]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    trained = zstandard.ZstdCompressionDict(dictionary)
    trained.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=trained, write_content_size=False, write_dict_id=False)


def _features(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> list[float]:
    data = (text or "").encode("utf-8", "surrogatepass")
    pieces = _pieces(data)
    with_good = sum(len(good.compress(p)) for p in pieces)
    with_bad = sum(len(bad.compress(p)) for p in pieces)
    difference = (with_bad - with_good) / (with_bad + with_good)
    ratio = np.log((with_bad + with_good) / (2 * max(len(data), 1)))
    return [1.0, 10 * difference, ratio, ratio * ratio]


def _fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1e-2) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + ridge * w
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(samples: Sequence[tuple[str, int]], dictionary_bytes: int = 65536, seed: int = 7) -> CompressionModel:
    """Fit on (text, label) pairs, label 1 being good text.

    Half of the texts make the dictionaries and the other half the
    calibration, which would otherwise see sizes that are too flattering.
    With fewer than two texts of either class nothing can be told apart, and
    the model scores every text 0.5.
    """
    drawn = random.Random(seed)
    halves: dict[int, list[list[str]]] = {}
    for label in (0, 1):
        texts = [t for t, y in samples if y == label]
        drawn.shuffle(texts)
        halves[label] = [texts[::2], texts[1::2]]
        if not texts[1:]:
            return CompressionModel(b"", b"", (0.0,) * len(_features("", _compressor(b""), _compressor(b""))))
    dictionaries = {}
    for label, (first, _) in halves.items():
        pieces = [p for t in first for p in _pieces(t.encode("utf-8", "surrogatepass"), 1024)]
        drawn.shuffle(pieces)
        # The trainer wants about 100 times the dictionary's size at most.
        pieces = pieces[: dictionary_bytes // 10]
        size = min(dictionary_bytes, max(512, sum(map(len, pieces)) // 8))
        try:
            dictionaries[label] = zstandard.train_dictionary(size, pieces).as_bytes()
        except zstandard.ZstdError:  # too few repeated strings: use the text itself
            dictionaries[label] = b"".join(pieces)[-size:]
    good, bad = _compressor(dictionaries[1]), _compressor(dictionaries[0])
    rest = [(t, label) for label, (_, second) in halves.items() for t in second]
    x = np.array([_features(t, good, bad) for t, _ in rest])
    weights = _fit_logistic(x, np.array([label for _, label in rest], float))
    return CompressionModel(dictionaries[1], dictionaries[0], tuple(map(float, weights)))


def score(docs: DataFrame, model: CompressionModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (double, 0 to 1, higher: better text).

    The whole text counts. A null text counts as empty, and an empty text gets
    the calibrated score of an incompressible one. An existing ``score``
    column is replaced.
    """

    def start():
        good, bad = _compressor(model.good), _compressor(model.bad)
        weights = np.array(model.weights)

        def scores(texts: list) -> list:
            if not texts:
                return [[]]
            x = np.array([_features(t, good, bad) for t in texts])
            return [(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))).tolist()]

        return scores

    return append_columns(docs, text, "score double", start)
