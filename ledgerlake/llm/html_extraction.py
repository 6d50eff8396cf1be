"""Main text of web pages by a graphical model over their element tree.

Block elements and the runs of text between them are nodes. Each node is all
main text, all something else (menus, adverts, comments and so on), or mixed.
A node's own words, tag and class names speak for a state, and every parent
speaks for the states of its children. Sum-product messages, passed up the tree
and down again, give the probability that a run of text is main text. Weights
are learned from labelled pages by maximum likelihood, with the same messages.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from ledgerlake.llm.text import append_columns

# Elements inside a line of text; every other element starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark meter progress q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = "script|style|template|noscript|iframe|object|svg|math|textarea|select|title"  # text inside is not page text
# An element of the key ends where one of the listed siblings begins.
ENDS_BEFORE = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "option": {"option"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "thead": {"tbody", "tfoot"},
}
DEEPEST = 500  # elements nested deeper become siblings at this depth, as in browsers
LABEL = "data-main"  # attribute of labelled pages: "yes" or "no" for all text inside an element

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

OTHER, MAIN, MIXED = range(3)


class Tree(NamedTuple):
    """Nodes of a page in page order. ``texts`` is None for elements."""

    parents: list[int]
    features: list[list[str]]
    texts: list[str | None]
    labels: list[int]


def _names(attributes: str) -> tuple[list[str], str | None]:
    """Features from the class, id and role of an element, and its label."""
    found, label = [], None
    for m in _NAMES.finditer(attributes):
        value = m[2] or m[3] or m[4] or ""
        if m[1].lower() == LABEL:
            label = value
        else:
            for word in _WORD.findall(value[:500]):
                word = word.lower()
                found += [f"name {word}", f"stem {word[:3]}"]
    return found, label


def _run_features(text: str, linked: int, tag: str, names: list[str]) -> list[str]:
    """What a run of text says about itself: its length, end, links, tag and inline names."""
    n = text.count(" ") + 1
    share = min(3, 4 * linked // max(1, len(text)))
    ended = text[-1] in ".!?…:;\"”»。！？"
    return [f"words {min(7, n.bit_length())}", f"linked {share}", f"ended {ended}", f"in {tag}", *names]


def parse(page: str) -> Tree:
    """The block elements and text runs of a page. Node 0 is the page itself."""
    tree = Tree([-1], [["tag page"]], [None], [OTHER])
    open_tags, open_nodes, said = ["page"], [0], [None]
    counts: dict[str, int] = {}
    run: list[str] = []
    names: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_run() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            tree.parents.append(open_nodes[-1])
            tree.features.append(_run_features(text, linked, open_tags[-1], names))
            tree.texts.append(text)
            tree.labels.append(MAIN if said[-1] == "yes" else OTHER)
        run.clear()
        names.clear()
        linked = 0

    def close() -> None:
        counts[open_tags.pop()] -= 1
        open_nodes.pop()
        said.pop()

    def add_text(text: str) -> None:
        nonlocal linked
        run.append(text)
        if in_link:
            linked += len(text)

    for m in _MARKUP.finditer(page):
        add_text(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not m[2]
            elif tag == "br":
                run.append(" ")
            if not m[2] and m[4]:
                names += _names(m[4])[0]
            continue
        end_run()
        if m[2]:
            in_link = False
            if counts.get(tag):
                while open_tags[-1] != tag:
                    close()
                close()
            continue
        if open_tags[-1] == "p" or tag in ENDS_BEFORE.get(open_tags[-1], ()):
            before = open_tags[-1]
            close()
            if before in ("td", "th") and tag in ENDS_BEFORE.get(open_tags[-1], ()):
                close()
        found, label = _names(m[4])
        tree.parents.append(open_nodes[-1])
        tree.features.append([f"tag {tag}", *found])
        tree.texts.append(None)
        tree.labels.append(OTHER)
        if tag not in VOID and len(open_tags) <= DEEPEST:
            open_tags.append(tag)
            open_nodes.append(len(tree.parents) - 1)
            said.append(label or said[-1])
            counts[tag] = counts.get(tag, 0) + 1
    add_text(page[at:])
    end_run()
    return tree


class Forest:
    """Trees side by side, with their nodes grouped by depth for the messages."""

    def __init__(self, trees: list[Tree], vocabulary: dict[str, int]):
        firsts = np.cumsum([0] + [len(t.parents) for t in trees])
        self.firsts = firsts
        self.parents = np.array([p + first if p >= 0 else -1 for t, first in zip(trees, firsts.tolist()) for p in t.parents])
        self.is_run = np.array([x is not None for t in trees for x in t.texts])
        known = [[vocabulary[f] for f in fs if f in vocabulary] for t in trees for fs in t.features]
        self.of = np.repeat(np.arange(len(known)), [len(k) for k in known])
        self.features = np.array([f for k in known for f in k], np.int64)
        depth = np.zeros(len(self.parents), np.int64)
        for k, p in enumerate(self.parents.tolist()):
            if p >= 0:
                depth[k] = depth[p] + 1
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)

    def marginals(self, weights: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of each node's states, and of those of each node with its parent's.

        ``pairs[r, s, t]`` speaks for state t of a child under a parent in state
        s, where r tells text runs (1) from elements (0).
        """
        own = np.stack([np.bincount(self.of, weights[self.features, s], len(self.parents)) for s in range(3)], axis=1)
        own[self.is_run, MIXED] = -1e9
        kind = self.is_run.astype(np.int64)
        up = np.zeros_like(own)
        for level in self.levels[:0:-1]:
            up[level] = np.logaddexp.reduce(own[level][:, None, :] + pairs[kind[level]], axis=2)
            np.add.at(own, self.parents[level], up[level])
        both = np.zeros((len(own), 3, 3))
        belief = own
        belief[self.levels[0]] -= np.logaddexp.reduce(belief[self.levels[0]], axis=1)[:, None]
        for level in self.levels[1:]:
            above = belief[self.parents[level]] - up[level]
            joint = above[:, :, None] + pairs[kind[level]] + own[level][:, None, :]
            joint -= np.logaddexp.reduce(joint, axis=(1, 2))[:, None, None]
            both[level] = np.exp(joint)
            belief[level] = np.logaddexp.reduce(joint, axis=1)
        return np.exp(belief), both


class PageModel(NamedTuple):
    vocabulary: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray


def fit(pages: list[str], rounds: int = 150, penalty: float = 0.3) -> PageModel:
    """Learn a model from labelled pages, whose elements carry ``data-main="yes"`` or ``"no"``.

    Text belongs to the innermost label around it, and to no main text if there
    is none.
    """
    trees = [parse(p) for p in pages]
    names = sorted({f for t in trees for fs in t.features for f in fs})
    vocabulary = {f: k for k, f in enumerate(names)}
    forest = Forest(trees, vocabulary)
    labels = np.array([x for t in trees for x in t.labels])
    # An element has the state of the text in it, or is mixed.
    held = np.zeros((len(labels), 2), bool)
    held[forest.is_run, labels[forest.is_run]] = True
    for level in forest.levels[:0:-1]:
        np.logical_or.at(held, forest.parents[level], held[level])
    states = np.where(held.all(axis=1), MIXED, np.where(held[:, MAIN], MAIN, OTHER))
    true = np.eye(3)[states]
    child = np.flatnonzero(forest.parents >= 0)
    kind = forest.is_run.astype(np.int64)
    weights, pairs = np.zeros((len(names), 3)), np.zeros((2, 3, 3))
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(pairs), np.zeros_like(pairs)]
    true_pairs = np.zeros_like(pairs)
    np.add.at(true_pairs, (kind[child], states[forest.parents[child]], states[child]), 1)
    for k in range(1, rounds + 1):
        nodes, both = forest.marginals(weights, pairs)
        missing = (true - nodes)[forest.of]
        slopes = [np.stack([np.bincount(forest.features, missing[:, s], len(names)) for s in range(3)], axis=1)]
        slopes.append(true_pairs - np.stack([both[child][kind[child] == r].sum(axis=0) for r in (0, 1)]))
        for i, (values, slope) in enumerate(zip((weights, pairs), slopes)):
            slope -= penalty * values
            mean, square = moments[2 * i], moments[2 * i + 1]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            values += 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-6)
    return PageModel(vocabulary, weights, pairs)


def main_texts(pages: list[str | None], model: PageModel) -> list[str]:
    """The main text of each page: its blocks in page order, one on a line."""
    trees = [parse(p or "") for p in pages]
    forest = Forest(trees, model.vocabulary)
    nodes, _ = forest.marginals(model.weights, model.pairs)
    is_main = (nodes[:, MAIN] >= 0.5).tolist()
    return [
        "\n".join(text for text, main in zip(tree.texts, is_main[first:]) if text is not None and main)
        for tree, first in zip(trees, forest.firsts.tolist())
    ]


def extract_main_text(pages: DataFrame, model: PageModel, source: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of every page as column ``name``.

    White space inside a block becomes one space, character references are
    decoded, and nothing is cut off. Null or empty pages, and pages without
    main text, give an empty text. A column already named ``name`` is replaced.
    """
    held = pages.sparkSession.sparkContext.broadcast(model)
    return append_columns(pages, source, f"{name} string", lambda: lambda htmls: [main_texts(htmls, held.value)], 100)
