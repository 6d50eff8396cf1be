"""Token alignment, main text and hard negatives against plain recomputations and known labels.

All texts, pages and vectors are made up for these tests.
"""

import os
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlake.llm import hard_negatives, html_extraction, page_layouts, tokenizer_alignment
from ledgerlake.llm.byte_bpe import byte_letters

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = [
    "Hello world, hello token!", "  two  blanks   here ", "漢字 and 😀😀 é́ ñ", "tabs\tand\nlines\r\n\n end", "", None, "▁ stands for a blank",
    "<|endoftext|> </s> <0x41>", "don't 12345 3.14", "a", " ", " no break", "x" * 5000, "word " * 3000, "日本語のテキスト。", "null \x00 byte",
]


def aligned_plainly(texts):
    """Whole texts, token by token."""
    first = Tokenizer.from_file(VOCABULARY)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    letters, rows, times = byte_letters(), [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + (text or "")).encode():
            rows.append(("", 0, 0, []))
            continue
        ends = [dict(zip(np.cumsum([len(t) for t in side]).tolist(), range(len(side)))) for side in (a_bytes, b_bytes)]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            m, n = ends[0][end], ends[1][end]
            groups.append(",".join(map(str, a[i : m + 1])) + "|" + ",".join(map(str, b[j : n + 1])))
            links.append((a[m], b[n]))
            i, j = m + 1, n + 1
        rows.append((";".join(groups), len(a), len(b), links))
        times.update(links)
    highest = {}
    for (_, b), n in times.items():
        highest[b] = max(highest.get(b, 0), n)
    return [
        (g, n_a, n_b, len(ls), sum(times[x] == highest[x[1]] for x in ls), sum(times[x] for x in ls)) for g, n_a, n_b, ls in rows
    ]


@pytest.mark.parametrize("common", [1_000_000, 12, 0])
def test_alignment_equals_whole_texts(spark, monkeypatch, common):
    """With few or no common links, the counts come from the join instead."""
    monkeypatch.setattr(tokenizer_alignment, "COMMON_LINKS", common)
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices("abc é漢😀 \n.,1", k=rng.randint(1, 60))) for _ in range(200)]
    rows = [(i, t, "old", i) for i, t in enumerate(texts)] + [(0, texts[0], "old", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string, _row long")
    out = tokenizer_alignment.link_strength(tokenizer_alignment.align_tokens(docs, VOCABULARY, PIECES)).collect()
    expected = aligned_plainly([r[1] for r in rows])
    found = sorted((r["doc_id"], r["_row"], r["groups"], r["n_a"], r["n_b"], r["n_links"], r["n_best"], r["count_sum"]) for r in out)
    assert found == sorted((r[0], r[3], *e) for r, e in zip(rows, expected))


def test_words_are_rarely_aligned_again():
    """A quarter of a million words stay known, though each batch of texts brings others."""
    aligner = tokenizer_alignment.WordAligner(Path(VOCABULARY).read_text("utf-8"), Path(PIECES).read_bytes())
    texts = [" ".join(f"w{i}" for i in range(k, k + 50_000)) for k in range(0, 250_000, 50_000)]
    for text in texts:
        aligner.align([text])
    known = len(aligner.groups)
    for text in texts:
        aligner.align([text])
    assert len(aligner.groups) == known == 250_000


def test_alignment_of_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenizer_alignment.link_strength(tokenizer_alignment.align_tokens(docs, VOCABULARY, PIECES)).count() == 0


def test_tokens_inside_a_character_are_placed_by_their_bytes():
    # Three tokens share one character of three bytes, as spans (1, 4) show.
    ends = tokenizer_alignment.token_ends(np.array([0, 1, 1, 1, 4]), np.array([1, 4, 4, 4, 6]), np.array([1, 1, 1, 1, 2]))
    assert ends.tolist() == [1, 2, 3, 4, 6]


WORDS = ["The storm reached the old harbour on Monday and broke the wall, said the mayor. Nobody was hurt; boats were lost."] * 20


@pytest.fixture(scope="module")
def model():
    return html_extraction.fit(page_layouts.labelled_pages(WORDS))


def test_held_out_layouts(model):
    trees = [html_extraction.parse(p) for p in page_layouts.labelled_pages(WORDS, pages=200, seed=11)]
    forest = html_extraction.Forest(trees, model.vocabulary)
    main = forest.marginals(model.weights, model.pairs)[0][:, html_extraction.MAIN] >= 0.5
    labels = np.array([x for t in trees for x in t.labels])
    assert (main == labels)[forest.is_run].mean() > 0.99


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><p>No</p>";</script></head><body>
<div class="masthead"><a href=/>No news</a></div><nav><ul><li><a href="/a">No</a><li><a href="/b">No</a></ul></nav><!-- <p>No</p> -->
<div class="cookie-bar">No, we only use small files.</div><div class=story><h1>Storm &amp; flood</h1><p>One\n  two<br>three &lt;b&gt; &eacute;.
<p>Four <b>five</b> <a href="x?a=1>2">six</a>.</p><div class="advert">No, buy boots today.</div><ul><li>Seven boats were lost<li>Eight</ul></div>
<section id="comments"><h3>No</h3><div class="comment"><p>No, I was there and it was terrible to see.</p></div></section>
<form><p>No letter each morning?</p></form><footer>&copy; No rights reserved.</footer>"""


def test_main_text_of_a_page(spark, model):
    rows = [(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "<div><nav>Home</nav>", "old"), (1, PAGE, "old")]
    out = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"), model).collect()
    article = "Storm & flood\nOne two three <b> é.\nFour five six.\nSeven boats were lost\nEight"
    assert sorted((r["page_id"], r["text"]) for r in out) == [(1, article), (1, article), (2, ""), (3, ""), (4, "")]


def test_broken_markup_takes_linear_time(model):
    start = time.monotonic()
    for part in ("<a ", "<!--", "<script>", "<p title='x", "<div>", '<a b="', "</div>", "<", "</script   ", "<li><p>"):
        html_extraction.main_texts([part * 30_000], model)
    assert time.monotonic() - start < 20


def test_marginals_equal_enumeration():
    """Messages on one small tree against the sum over all its states."""
    tree = html_extraction.parse("<div>a<p>b</p></div>")
    names = sorted({f for fs in tree.features for f in fs})
    forest = html_extraction.Forest([tree], {f: k for k, f in enumerate(names)})
    rng = np.random.default_rng(1)
    weights, pairs = rng.normal(size=(len(names), 3)), rng.normal(size=(2, 3, 3))
    found, _ = forest.marginals(weights, pairs)
    total = np.zeros((len(tree.parents), 3))
    for states in np.ndindex(*(2 if t else 3 for t in tree.texts)):
        value = sum(weights[names.index(f), s] for s, fs in zip(states, tree.features) for f in fs)
        value += sum(pairs[int(tree.texts[k] is not None), states[p], states[k]] for k, p in enumerate(tree.parents) if p >= 0)
        total[np.arange(len(states)), states] += np.exp(value)
    assert np.allclose(found, total / total.sum(axis=1, keepdims=True))


def mined_plainly(rows):
    ids, labels, vectors = (np.array(c) for c in zip(*rows))
    out = set()
    for i in np.flatnonzero(ids % 10 == 0):
        scores = vectors @ vectors[i]
        order = [k for k in np.lexsort((ids, -scores)) if k != i]
        for p in [k for k in order if labels[k] == labels[i]][:5]:
            fit = [k for k in order if labels[k] != labels[i] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            out |= {(ids[i], ids[p], r, ids[k], scores[p], scores[k]) for r, k in enumerate(fit[:3], 1)}
    return out


@pytest.mark.parametrize("shape", ["clusters", "copies", "scattered"])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, shape):
    """Several small trees and blocks; a third of the vectors may be one."""
    monkeypatch.setattr(hard_negatives, "TREE_POINTS", 300)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    rng = np.random.default_rng(5)
    n = 900
    vectors = rng.normal(size=(n, 8)) * 60
    if shape != "scattered":
        vectors = vectors[rng.integers(0, 12, n)] + rng.normal(size=(n, 8)) * (4 if shape == "clusters" else 0)
    rows = [(i, int(rng.integers(0, 4)), v) for i, v in enumerate(np.floor(vectors).astype(int).tolist())]
    odd = [(None, 1, [1] * 8), (5000, None, [1] * 8), (5010, 1, None), rows[3]]
    table = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>")
    out = hard_negatives.mine_hard_negatives(table, table["id"] % 10 == 0).collect()
    assert len(out) > 50 and len(out) == len({tuple(r) for r in out})
    assert {tuple(r) for r in out} == mined_plainly(rows)


def test_search_skips_nodes_outside_the_window():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16)) * 100
    points = np.floor(centres[np.arange(4000) % 20] + rng.normal(size=(4000, 16))).astype(np.int64)
    tree = hard_negatives.build_tree(np.arange(4000), np.zeros(4000, np.int64), points)
    search = hard_negatives.Search(tree, -1, 0, points[0], True, 3)
    scored = []
    verify = search._verify
    search._verify = lambda part, *rest: (scored.append(part.stop - part.start), verify(part, *rest))
    (scores, ids), = search.run(np.array([-(1 << 62)]), np.array([1 << 62]))
    order = np.lexsort((np.arange(4000), -(points @ points[0])))[:3]
    assert ids.tolist() == order.tolist() and sum(scored) < 1000


def test_hard_negatives_of_no_rows(spark):
    table = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert hard_negatives.mine_hard_negatives(table, table["id"] % 10 == 0).count() == 0
