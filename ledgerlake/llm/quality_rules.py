"""Text quality rules applied as a short-circuit cascade.

A document is rejected by the first rule that fails it, so the order of the
rules decides how much work the accepted and rejected documents cost. The
order is estimated: every rule is timed and tried on a sample of the
documents, and the rules are then arranged by rejections per second among
the documents that earlier rules let through. The order changes only the
cost and which rule is named, never whether a document is kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import append_columns, quoted

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Measured:
    """One text with its measures, each computed when first asked for.

    Words are runs of characters other than ASCII white space. A missing text
    counts as empty.
    """

    def __init__(self, text: str | None):
        self.data = (text or "").encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        joined = b"".join(self.words)
        return len(joined) if joined.isascii() else len(joined.decode("utf-8", "surrogatepass"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.data.count(s) for s in SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that repeat an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur at least twice."""
        words = self.words
        if len(words) < 4:
            return 0
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        pairs = ids[:-1] * len(numbers) + ids[1:]
        if len(numbers) >= 1 << 21:  # three numbers of 21 bits fill 63 bits
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * len(numbers) + ids[2:]
        order = np.argsort(windows, kind="stable")
        ranked = windows[order]
        same = ranked[1:] == ranked[:-1]
        starts = order[np.append(same, False) | np.insert(same, 0, False)]
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[starts + shift] = True
        return int(covered.sum())

    @cached_property
    def upper_share(self) -> float:
        """Share of ASCII letters that are capitals."""
        letters = np.frombuffer(self.data, np.uint8)
        upper = int(((letters >= 65) & (letters <= 90)).sum())
        lower = int(((letters >= 97) & (letters <= 122)).sum())
        return upper / max(1, upper + lower)


class Rule(NamedTuple):
    """``fails`` is true for a text the rule rejects; base rules hold whatever else is asked."""

    name: str
    fails: Callable[[Measured], bool]
    base: bool = False


RULES = (
    Rule("few_words", lambda m: m.n_words < 50, base=True),
    Rule("repeated_words", lambda m: 100 * m.n_repeat_words > 50 * m.n_words, base=True),
    Rule("symbols", lambda m: 10 * m.n_symbols > 3 * m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.data.count(b"\n") + 1),
    Rule("capitals", lambda m: m.upper_share > 0.5),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_rows: int = 1000) -> list[Rule]:
    """``rules`` by descending rejections per second on up to ``sample_rows`` documents.

    After a rule is placed, the next is chosen by what it rejects among the
    sampled documents still left, so rules that overlap are not counted twice.
    Rules that reject nothing more come last, cheapest first.
    """
    rules = list(rules)

    def start():
        def trial(texts: list) -> list:
            seconds, failed = [], []
            for value in texts:
                took, hits = [], []
                for rule in rules:
                    began = time.perf_counter()
                    hits.append(bool(rule.fails(Measured(value))))
                    took.append(time.perf_counter() - began)
                seconds.append(took)
                failed.append(hits)
            return [seconds, failed]

        return trial

    tried = append_columns(docs.select(F.col(quoted(text)).alias("text")), "text", "seconds array<double>, failed array<boolean>", start)
    # The limit comes last, so Spark tries the rules on as many partitions as it needs and moves no text.
    rows = tried.select("seconds", "failed").limit(sample_rows).collect()
    if not rows:
        return rules
    cost = np.array([r["seconds"] for r in rows]).mean(axis=0)
    failed = np.array([r["failed"] for r in rows])
    ordered, left = [], list(range(len(rules)))
    while left:
        best = max(left, key=lambda i: (failed[:, i].sum() / cost[i], -cost[i]))
        ordered.append(rules[best])
        left.remove(best)
        failed = failed[~failed[:, best]]
    return ordered


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", measures: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (boolean) and ``rejected_by`` (the first failing rule, else null).

    ``rules`` are tried in the given order and stop at the first that fails.
    With ``measures`` the columns of ``MEASURES`` and ``base_failed`` are
    added too; they are then computed for every document. A null text counts
    as empty. Equally named columns of ``docs`` are replaced.
    """
    rules = list(rules)
    schema = "kept boolean, rejected_by string"
    if measures:
        schema += "".join(f", {name} long" for name in MEASURES) + ", base_failed boolean"

    def start():
        def judge(texts: list) -> list:
            rows = []
            for value in texts:
                m = Measured(value)
                failing = next((rule.name for rule in rules if rule.fails(m)), None)
                row = [failing is None, failing]
                if measures:
                    row += [getattr(m, name) for name in MEASURES]
                    row.append(any(rule.fails(m) for rule in rules if rule.base))
                rows.append(row)
            return [list(c) for c in zip(*rows)] if rows else [[] for _ in schema.split(",")]

        return judge

    return append_columns(docs, text, schema, start)


def quality_cascade(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", measures: bool = False, sample_rows: int = 1000) -> DataFrame:
    """:func:`apply_rules` with the rules in their estimated best order."""
    return apply_rules(docs, order_rules(docs, rules, text, sample_rows), text, measures)
