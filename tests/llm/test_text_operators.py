"""Each text operator against a plain recomputation, an exact round trip or held-out labels.

The small texts are made up for these tests.
"""

import hashlib
import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from ledgerlake.llm import (
    balanced_shards,
    byte_bpe,
    compression_quality,
    exact_dedup,
    jaccard_join,
    jobs,
    line_dedup,
    packing,
    preference_format,
    quality_rules,
    toxicity,
)

SCHEMA = "doc_id long, text string, kept string, score string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: nulls, empty and very long texts, repeated rows, near copies, columns named like results."""
    rng = random.Random(5)
    base = words(rng, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), words(rng, 3), "One two", "one TWO", "", None, "   \n\n ", words(rng, 30_000),
             "x" * 20_000, "a  b \n\n c  ", "héé 日本語 ñ  don't 12 34\t\tx", "Same same same same " * 30]
    texts += [words(rng, rng.randint(1, 400)) for _ in range(30)]
    return [(i, t, "old", "old") for i, t in enumerate(texts)] + [(0, base, "old", "old"), (None, base, "old", "old")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_measures_and_verdicts_match_a_plain_count(docs, nothing):
    out = quality_rules.quality_cascade(docs, measures=True)
    assert out.columns[:3] == ["doc_id", "text", "score"]
    for r in out.collect():
        text = r["text"] or ""
        ws = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
        windows = Counter(zip(ws, ws[1:], ws[2:]))
        inside = {i + k for i, w in enumerate(zip(ws, ws[1:], ws[2:])) if windows[w] > 1 for k in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(ws), sum(map(len, ws)), len(inside))
        assert r["base_failed"] == (len(ws) < 50 or 100 * len(inside) > 50 * len(ws))
        assert not (r["kept"] and r["base_failed"]) and r["kept"] == (r["rejected_by"] is None)
    assert quality_rules.quality_cascade(nothing, measures=True).count() == 0


def test_order_of_rules_does_not_change_verdicts(docs):
    forward = {r["text"]: r["kept"] for r in quality_rules.apply_rules(docs).collect()}
    backward = {r["text"]: r["kept"] for r in quality_rules.apply_rules(docs, quality_rules.RULES[::-1]).collect()}
    assert forward == backward


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, nothing):
    library = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={}
    )
    for r in byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect():
        ids = library.encode_ordinary(r["text"] or "")
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert bytes(r["decoded"]).decode() == (r["text"] or "")
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert byte_bpe.encode(nothing, RANKS).count() == 0


def test_one_pass_round_trip_equals_encoding_and_then_decoding(docs, nothing):
    apart = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).drop("token_ids", "text")
    together = byte_bpe.round_trip(docs, RANKS).select(*apart.columns)
    assert sorted(together.collect(), key=repr) == sorted(apart.collect(), key=repr)
    assert byte_bpe.round_trip(nothing, RANKS).count() == 0


def test_replayed_merges_equal_word_by_word_merging():
    merges = byte_bpe.merge_table(byte_bpe.read_ranks(RANKS))
    rng = random.Random(3)
    found = ["".join(rng.choices("aabcht ing", k=rng.randint(1, 40))).encode() for _ in range(3000)]
    for word, ids in zip(found, byte_bpe.merge_replay(found, merges)):
        assert np.frombuffer(ids, "<u4").tolist() == byte_bpe.merge_word(word, merges)


def test_exact_duplicates(docs, nothing, rows):
    out = exact_dedup.exact_duplicates(docs).collect()
    sizes = Counter(t or "" for _, t, *_ in rows)
    largest = {}
    for i, t, *_ in rows:
        largest[t or ""] = max(largest.get(t or "", -1), -1 if i is None else i)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): t for t in sizes}
    assert len(out) == len(rows)
    for r in out:
        text = by_digest[r["text_sha256"]]
        assert (r["group_size"], r["keep_id"]) == (sizes[text], largest[text])
    assert Counter(r["text_sha256"] for r in out if r["kept"]) == Counter(by_digest.keys())
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_shards_balance_bytes_and_keep_equal_texts_together(spark, nothing):
    rng = random.Random(1)
    texts = [words(rng, rng.randint(1, 60)) for _ in range(600)]
    texts += texts[:50] + [None, "", ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    out = balanced_shards.shard_by_bytes(frame, 5, block_groups=100).collect()
    homes, loads, slots = {}, Counter(), {}
    for r in out:
        text = texts[r["doc_id"]] or ""
        assert r["size"] == len(text.encode()) + 8
        homes.setdefault(text, set()).add(r["shard"])
        loads[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(out) == len(texts) and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) <= 0.01 * max(loads.values())
    assert balanced_shards.shard_by_bytes(nothing, 5).count() == 0


def test_packing_places_every_token_once_in_order(docs, nothing, rows):
    out = packing.pack(docs, VOCABULARY, max_tokens=128, stream_tokens=5000).collect()
    library = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={}
    )
    expected = Counter(tuple(library.encode_ordinary(t or "")) + (0,) for _, t, *_ in rows)
    sequences, pieces = {}, {}
    for r in sorted(out, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
        open_piece = pieces.setdefault(r["doc_id"], [[]])
        if r["start"] == 0 and open_piece[-1]:
            open_piece.append([])
        assert r["start"] == len(open_piece[-1])
        open_piece[-1] += np.frombuffer(r["token_ids"], "<u4").tolist()
    assert Counter(tuple(ids) for found in pieces.values() for ids in found) == expected
    assert max(sequences.values()) <= 128
    assert sum(128 - n for n in sequences.values()) < 0.05 * sum(sequences.values()) + 3 * 128
    assert packing.pack(nothing, VOCABULARY).count() == 0


def test_cuts_cost_no_more_than_any_other_choice():
    rng = random.Random(2)
    for _ in range(50):
        places = np.array(sorted({0, *rng.sample(range(1, 40), 12), 40}))
        places = np.union1d(places, np.arange(0, 41, 8))
        fees = np.array([rng.randint(0, 6) for _ in places])
        least = [0]
        for j in range(1, len(places)):
            least.append(min(least[i] + fees[j] + 10 - places[j] + places[i] for i in range(j) if places[j] - places[i] <= 10))
        cuts = packing.best_cuts(places, fees, 10)
        ends = places[cuts]
        assert sum(fees[cuts]) + sum(10 - np.diff([0, *ends])) == least[-1] and max(np.diff([0, *ends])) <= 10


def test_similarity_components_equal_brute_force(spark, docs, nothing):
    rng = random.Random(9)
    base = words(rng, 200).split()
    texts = []
    for _ in range(80):  # copies of copies: chains whose ends are not similar
        base[rng.randrange(200)] = words(rng, 1)
        texts.append(" ".join(base))
    texts += [words(rng, 50) for _ in range(40)] + ["One two", "one TWO", "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in [(t or "").lower().split() for t in texts]]
    home = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(home[i], home[j]), min(home[i], home[j])
                home = [new if h == old else h for h in home]
    out = jaccard_join.similarity_components(frame).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in out) == [
        (i, len(s), home[i]) for i, s in enumerate(sets)
    ]
    assert jaccard_join.similarity_components(docs).count() == docs.count()
    assert jaccard_join.similarity_components(nothing).count() == 0


def test_repeats_are_counted_without_copies_of_all_values():
    values = np.random.default_rng(1).integers(0, 2**62, 1_000_000).astype(np.uint64)
    values[:10], values[10:12], values[12:15] = 7, 8, 9
    tracemalloc.start()
    found, times = jaccard_join.repeats(values, 3)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found.tolist(), times.tolist()) == ([7, 9], [10, 3])
    assert most < values.nbytes / 2
    assert [len(x) for x in jaccard_join.repeats(values[:0], 3)] == [0, 0]


def test_repeated_passages_go_and_all_else_stays(spark, docs, nothing):
    rng = random.Random(4)
    shared = [words(rng, 14) + "." for _ in range(4)]
    own = [[words(rng, 8) + "." for _ in range(6)] for _ in range(6)]
    texts = ["\n".join(o[:3] + shared + o[3:]) for o in own[:3]]
    texts.append(" ".join(own[3][:3] + shared + own[3][3:]))  # the same passage without line breaks
    texts.append("\n\n".join(own[4][:3] + shared[1:3] + own[4][3:]))  # two of its lines, set apart by blank ones
    texts.append("\n".join(own[5] + shared[:1]))  # one line alone is no passage
    texts.append("\n".join(shared))  # nothing else to say
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    out = {r["doc_id"]: r for r in line_dedup.remove_repeated_passages(frame).collect()}
    left = ["\n".join(own[1]), "\n".join(own[2]), " ".join(own[3]), "\n\n".join(own[4])]
    assert [out[i]["text"] for i in range(7)] == [texts[0], *left, texts[5], ""]
    assert [out[i]["removed_passages"] for i in range(7)] == [0, 1, 1, 1, 1, 0, 1]
    assert all(out[i]["removed_chars"] == len(texts[i]) - len(out[i]["text"]) for i in range(7))
    assert line_dedup.remove_repeated_passages(docs).count() == docs.count()
    assert line_dedup.remove_repeated_passages(nothing).count() == 0


def test_hashes_that_occur_once_are_passed_over_before_they_are_moved(spark, tmp_path):
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63, 60_000)
    spark.createDataFrame([(int(h),) for h in hashes[:5_000]], "pair long").write.parquet(str(tmp_path / "held"))
    bits = line_dedup.hash_filter(spark.read.parquet(str(tmp_path / "held")), "pair")
    assert line_dedup.may_hold(bits, hashes[:5_000]).all()
    assert line_dedup.may_hold(bits, hashes[5_000:]).mean() < 0.1


def test_copies_without_whole_sentences_go(spark):
    rng = random.Random(11)
    letters = "".join(map(chr, range(0x4E00, 0x5200)))
    spell = lambda n: "".join(rng.choices(letters, k=n))
    cases = [(words, " ", 50), (words, " | ", 50), (spell, "", 100)]  # amid a sentence, in a table row, without spaces
    for say, gap, size in cases * 5:
        shared = say(rng, size) if say is words else say(size)
        own = [words(rng, 30) if say is words else say(60) for _ in range(4)]
        texts = [own[0] + gap + shared + gap + own[1], own[2] + gap + shared + gap + own[3]]
        said = [line_dedup.said_lines(t.encode()) for t in texts]
        first, second = (line_dedup.rolling_hashes(lines) for lines in said)
        repeats = np.flatnonzero(np.isin(second, first)).tolist()
        left, removed = line_dedup.without_passages(texts[1].encode(), repeats, 25)
        assert removed == 1 and left.decode().startswith(own[2]) and left.decode().endswith(own[3])
        assert len(left) < len(texts[1].encode()) - len(shared.encode()) / 2
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(frame).collect()}
    assert out == {0: texts[0], 1: left.decode()}


def test_fifty_shared_words_hold_enough_whole_lines():
    rng = random.Random(13)
    for _ in range(300):
        said = words(rng, 50).split()
        for place in rng.sample(range(50), rng.randint(0, 5)):  # sentences end at any of them
            said[place] += "."
        texts = [f"{words(rng, 20)} {' '.join(said)} {words(rng, 20)}".encode() for _ in range(2)]
        first, second = (line_dedup.rolling_hashes(line_dedup.said_lines(t)) for t in texts)
        repeats = np.flatnonzero(np.isin(second, first)).tolist()
        left, removed = line_dedup.without_passages(texts[1], repeats, 25)
        assert removed == 1 and len(left.split()) <= 90 - 25


def test_first_occurrence_of_every_line_stays():
    rng = random.Random(7)
    for _ in range(200):
        said = [rng.choice([b"a.", b"b.", b"c."]) for _ in range(12)]
        text = b"".join(line + rng.choice([b" ", b"\n", b"\n\n"]) for line in said)
        assert b"".join(line_dedup.split_lines(text)) == text and line_dedup.said_lines(text) == said
        pairs = list(zip(said, said[1:]))
        repeats = [i for i, p in enumerate(pairs) if p in pairs[:i]]
        gone = {k for i in repeats for k in (i, i + 1)}
        left = line_dedup.without_passages(text, repeats, 1)[0] if repeats else text
        assert line_dedup.said_lines(left) == [s for k, s in enumerate(said) if k not in gone]
        assert set(line_dedup.said_lines(left)) == set(said)


def test_preferences_share_a_prompt_and_mask_the_rest(spark):
    turns = "array<struct<role:string,text:string>>"
    ask, good, bad = ("user", "Why?"), ("assistant", "Because."), ("assistant", "No.")
    pairs = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, []), (4, [ask, good, ask, bad], [ask, good]),
             (5, [(None, None), good], [bad])]
    frame = spark.createDataFrame(pairs, f"pair_id int, chosen {turns}, rejected {turns}")
    out = {r["pair_id"]: r for r in preference_format.format_preferences(frame).collect()}
    assert out[1]["prompt"] == "<|user|>\nWhy?<|end|>\n" and out[1]["usable"]
    for side, said in (("chosen", "Because."), ("rejected", "No.")):
        (span,) = out[1][f"{side}_spans"]
        assert out[1][f"{side}_text"][span["start"] : span["end"]] == f"{said}<|end|>\n"
    assert [out[i]["usable"] for i in (2, 3, 4, 5)] == [False, False, False, True]
    assert [out[i]["prompt_turns"] for i in (2, 3, 4, 5)] == [2, 0, 2, 0]


def test_conversations_are_ordered_and_repeated_turns_count_once(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, None, None), (None, 0, "user", "x")]
    out = preference_format.conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in out.collect()} == {
        1: [("user", "a"), ("assistant", "b")], 2: [("", "")]
    }


def test_quality_score_tells_junk_from_prose(spark, docs):
    rng = random.Random(8)
    prose = lambda: words(rng, 150)
    junk = lambda: " ".join(w + rng.choice(["###", "%%%", "$$$"]) for w in words(rng, 150).split())
    model = compression_quality.fit([(prose(), 1) for _ in range(60)] + [(junk(), 0) for _ in range(60)])
    fresh = spark.createDataFrame([(prose(), 1) for _ in range(30)] + [(junk(), 0) for _ in range(30)], "text string, label int")
    assert sum((r["score"] >= 0.5) == r["label"] for r in compression_quality.score(fresh, model).collect()) >= 57
    assert all(0 <= r["score"] <= 1 for r in compression_quality.score(docs, model).collect())
    unknown = compression_quality.score(fresh, compression_quality.fit([("only", 1)]))
    assert {r["score"] for r in unknown.collect()} == {0.5}


def test_disguised_insults_are_restored_and_scored(spark, docs):
    rng = random.Random(6)
    insults = ["idiot", "loser", "stupid"]
    clean = lambda: words(rng, 60)
    toxic = lambda: " ".join([words(rng, 30), *rng.sample(insults, 2), words(rng, 30)])
    samples = [(clean(), 0) for _ in range(150)] + [(toxic(), 1) for _ in range(80)]
    frame = spark.createDataFrame([(t,) for t, _ in samples], "text string")
    model = toxicity.fit(samples, toxicity.letter_counts(frame))
    for written, plain in {"1d10t": "idiot", "l.o.s.e.r": "loser", "stuuupid": "stupid", "$tupid": "stupid"}.items():
        assert plain in toxicity.readings_of(written, model.letters)
    cases = [("you 1d10t and $tup1d lo0ser", 1), ("i d i o t says the s t u p i d", 1), (clean(), 0), ("", 0), (None, 0)]
    out = toxicity.score(spark.createDataFrame(cases, "text string, label int"), model)
    assert all((r["score"] >= 0.5) == r["label"] for r in out.collect())
    assert toxicity.score(docs, model).count() == docs.count()


def insult_model(spark):
    """Fitted on sentences made up for the test, some with an insult."""
    rng = random.Random(12)
    plain = "what you are is that a good day and the dog was in my house so we said it to them".split()
    clean = lambda: " ".join(rng.choices(plain, k=40))
    samples = [(clean(), 0) for _ in range(150)]
    samples += [(" ".join([clean(), *rng.sample(["idiot", "moron", "stupid"], 2), clean()]), 1) for _ in range(80)]
    return toxicity.fit(samples, toxicity.letter_counts(spark.createDataFrame([(t,) for t, _ in samples], "text string")))


def test_words_end_among_letters_that_stand_apart(spark):
    known = toxicity._Known(insult_model(spark))
    sentence = " ".join("youareastupididiotandamoron")
    cases = {"what a m o r o n": ["moron"], "a s t u p i d": ["stupid"], "I  d.i o t!": ["idiot"], sentence: ["stupid", "idiot", "moron"],
             " ".join("whatagoodday" * 50 + "moron"): ["moron"], "a b c d e f g": []}  # disguises made up for the test
    for text, insults in cases.items():
        assert sorted(c for c in toxicity.found_clues(text, known) if c in ("idiot", "moron", "stupid")) == sorted(insults)


def test_long_and_letter_poor_disguises_are_restored(spark):
    letters = insult_model(spark).letters
    cases = {"st" + "u" * 40 + "pid": "stupid", "1d107": "idiot", "i...d...i...o...t": "idiot", "m" + "-" * 40 + "0r0n": "moron",
             "2,014.50": "2,014.50"}  # disguises made up for the test
    for written, plain in cases.items():
        assert plain in toxicity.readings_of(written, letters)


def test_words_joined_by_marks_and_very_long_tokens(spark):
    known = toxicity._Known(insult_model(spark))
    cases = {"you idiot/moron": 2, "you...idiot": 1, "you,idiot": 1, "you-m0ron!": 1, "this,that": 0, "x1" * 40 + "st0pid-mor0n": 1}
    for text, insults in cases.items():  # disguises made up for the test
        assert len({"idiot", "moron"} & toxicity.found_clues(text, known).keys()) == insults
    start = time.monotonic()
    for marks in ("." * 1_000_000, ".-" * 100_000, "a." * 50_000):
        toxicity.found_clues(marks + " you", known)
    assert time.monotonic() - start < 5


def test_extra_columns_keep_their_names_and_values(spark):
    names = ["_text", "_size", "_group", "gone", "_source", "_row", "_doc", "_bin", "a.b", "text_"]
    rows = [(i, "one two three " * (i % 3), *[f"{n}{i}" for n in names]) for i in range(9)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    results = [
        exact_dedup.exact_duplicates(docs),
        balanced_shards.shard_by_bytes(docs, 2),
        line_dedup.remove_repeated_passages(docs),
        quality_rules.quality_cascade(docs),
        toxicity.score(docs, toxicity.fit([], np.zeros((27, 27, 27)))),
    ]
    for result in results:
        found = {r["doc_id"]: tuple(r[n] for n in names) for r in result.collect()}
        assert found == {r[0]: r[2:] for r in rows}


def test_jobs_on_empty_tables(spark, tmp_path):
    tables = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
        "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int",
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (
        jobs.text_quality_rules, jobs.text_quality_scores, jobs.text_toxicity_scores, jobs.text_shards, jobs.text_token_digests,
        jobs.exact_text_duplicates, jobs.packed_sequences, jobs.similar_texts, jobs.texts_without_repeats,
        jobs.embedding_hard_negatives, jobs.tokenizer_alignment_counts, jobs.page_main_text, corpus_pipeline.run,
    ):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_lines_are_the_same_when_texts_are_split_together():
    rng = random.Random(3)
    texts = ["", " \n", "a b", "没有空格的长句子" * 9]
    texts += [" ".join(rng.choice(["so", "it", "goes.", "on\n", "。", "and"]) for _ in range(n)) for n in range(60)]
    texts = [t.encode() for t in texts]
    for size in (1, 300, 100_000):
        assert list(line_dedup.split_texts(texts, size)) == [line_dedup.split_lines(t) for t in texts]
