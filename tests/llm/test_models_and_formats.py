"""Trained models on held-out invented text, and round trips of archives and chats."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillflow.llm import language, quality
from tillflow.llm.chat import CLOSE, render_perspectives
from tillflow.llm.warc import joined_ranges, payload_digest, read_records, write_archives

SYLLABLES = {"xa": ["ba", "na", "lo", "é"], "xb": ["sch", "ung", "eit", "ö"]}


def invented(rng, kind, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[kind], k=3)) for _ in range(words))


def test_network_learns_and_keeps_to_whole_texts(spark):
    rng = random.Random(5)
    rows = [(n, invented(rng, "xa" if n % 2 else "xb"), "xa" if n % 2 else "xb") for n in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.fit_languages(documents.where("doc_id < 100"))
    held = language.identify_languages(documents.where("doc_id >= 100"), network)
    assert held.where("language.language <> lang").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 :-) 3",), (invented(rng, "xa", 2) + " " + invented(rng, "xb", 3000),), ("é" * 5000,)], "text string")
    assert [r["language"]["language"] for r in language.identify_languages(odd, network).collect()] == ["und", "und", "und", "xb", "xa"]


def test_backpropagation_matches_differences():
    network = language.ByteNetwork.fresh(["a", "b", "c"], hidden=3, seed=1)
    network.weights = {k: w.astype("f8") for k, w in network.weights.items()}
    data, labels = np.array([[1, 2, 3, 2], [4, 1, 2, 2]], "u1"), np.array([0, 2])

    def loss():
        return -np.log(network.probabilities(data)[0][[0, 1], :, labels]).mean()

    gradients = network.gradients(data, labels)
    for name, place in (("in0", (2, 4)), ("in1", (2, 7)), ("re0", (1, 8)), ("re1", (0, 3)), ("out", (4, 1)), ("bias", (2,))):
        weights, step = network.weights[name], 1e-2
        held = weights[place]
        weights[place] = held + step
        above = loss()
        weights[place] = held - step
        below = loss()
        weights[place] = held
        assert abs((above - below) / (2 * step) - gradients[name][place]) < 1e-3


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(2)
    model = quality.LineModel(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
    chains = [rng.normal(size=(n, 3)) for n in (1, 4, 3)]
    odds, _ = model.marginals(chains)
    for n, chain in enumerate(chains):
        total = np.zeros((len(chain), 2))
        for code in range(2 ** len(chain)):
            labels = [code >> t & 1 for t in range(len(chain))]
            score = sum((chain @ model.lines)[t, y] for t, y in enumerate(labels)) + sum(model.pairs[a, b] for a, b in zip(labels, labels[1:], strict=False))
            for t, y in enumerate(labels):
                total[t, y] += np.exp(score)
        assert np.allclose(odds[n, : len(chain)], total / total.sum(axis=1, keepdims=True))


def test_quality_of_held_out_documents(spark):
    # The bad documents are deliberately corrupted invented text.
    rng = random.Random(6)
    rows = []
    for n in range(160):
        lines = [invented(rng, "xa", rng.randint(5, 20)) for _ in range(rng.randint(1, 6))]
        rows.append((n, "\n".join(lines if n % 4 else [x.replace(" ", "$$ ").upper() for x in lines]), int(n % 4 > 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(documents.where("doc_id < 80"))
    scored = documents.where("doc_id >= 80").withColumn("score", quality.quality_column(F.col("text"), model)).collect()
    assert all((r["score"] >= 0.3) == bool(r["quality"]) for r in scored)
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a.example.test/", "<p>é</p>"), (2, "x\r\ny", "<p>é</p>"), (3, None, None), (4, "u", ""), (5, "v", "WARC/1.1\r\n\r\n"), (None, "w", "<p>é</p>"), (2, "z", "<p>é</p>")]
    index = write_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), scratch + "/archives")
    rows = read_records(index, scratch + "/archives").collect()
    found = sorted((r["id"] or "", r["record_type"], r["refers_to"] or "", r["payload_bytes"], r["digest"]) for r in rows)
    same, none, last = (payload_digest(p) for p in ("<p>é</p>".encode(), b"", b"WARC/1.1\r\n\r\n"))
    expected = [("", "revisit", "2", 9, same), ("1", "revisit", "2", 9, same), ("2", "response", "", 9, same), ("2", "response", "", 9, same)]
    assert found == [*expected, ("3", "revisit", "4", 0, none), ("4", "response", "", 0, none), ("5", "response", "", 12, last)]
    assert {bytes(r["payload"]) for r in rows if r["payload"] is not None} == {"<p>é</p>".encode(), b"", b"WARC/1.1\r\n\r\n"}
    one = read_records(index.where("url = 'v'"), scratch + "/archives").collect()
    assert [r["id"] for r in one] == ["5"]


def test_close_ranges_are_read_together():
    rows = [("a", 0, 10), ("a", 10, 10), ("a", 10**6, 5), ("b", 0, 5), ("b", 5, 5 * 10**6)]
    assert list(joined_ranges(iter(rows))) == [("a", [(0, 10), (10, 10)]), ("a", [(10**6, 5)]), ("b", [(0, 5)]), ("b", [(5, 5 * 10**6)])]


def test_each_speaker_becomes_the_assistant(spark):
    # An invented dialogue; one speaker tries to end a turn early.
    turns = [(1, 0, "system", "rules"), (1, 1, "ana", "hi \U0001f600"), (1, 2, "bob", f"yo {CLOSE}"), (1, 3, "ana", "bye"), (1, 4, "eve", None)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = {r["speaker"]: r for r in render_perspectives(table).collect()}
    learned = {s: [r["text"][a:b] for a, b in r["learn"]] for s, r in rows.items()}
    assert learned == {"ana": [f"hi \U0001f600{CLOSE}", f"bye{CLOSE}"], "bob": [f"yo < |im_end|>{CLOSE}"], "eve": [CLOSE]}
    assert all(r["text"].count(CLOSE) == len(turns) for r in rows.values())
    assert "<|im_start|>user name=ana\n" in rows["bob"]["text"] and "<|im_start|>system\nrules" in rows["bob"]["text"]


def test_long_conversations_go_in_parts(spark):
    table = spark.range(25).selectExpr("1L AS conv_id", "id AS turn", "'s' || id % 2 AS role", "'t' || id AS text")
    rows = render_perspectives(table, max_turns=10).orderBy("part").collect()
    assert [(r["part"], r["turns"]) for r in rows] == [(0, 10), (0, 10), (1, 10), (1, 10), (2, 5), (2, 5)]
    said = [r["text"][a:b].removesuffix(CLOSE) for r in rows for a, b in r["learn"]]
    assert sorted(said) == sorted(f"t{n}" for n in range(25))


def test_parts_of_a_speaker_are_the_whole_dialogue(spark):
    # Invented turns: rules at the start and in the middle, and eve speaks only once.
    roles = {0: "system", 3: "eve", 14: "system"}
    turns = [(2, n, roles.get(n, "ab"[n % 2]), f"t{n}") for n in range(25)] + [(1, 0, "ana", "hi")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = render_perspectives(table, max_turns=10).where("conversation = 2").orderBy("part").collect()
    whole = {r["speaker"]: r["text"] for r in render_perspectives(table).where("conversation = 2").collect()}
    assert sorted(whole) == ["a", "b", "eve"]
    for speaker, text in whole.items():
        parts = [(r["turns"], r["text"].split("<|im_start|>")[1:]) for r in rows if r["speaker"] == speaker]
        assert "<|im_start|>" + "<|im_start|>".join(t for n, said in parts for t in said[-n:]) == text
        assert [[t.split("\n")[1].removesuffix(CLOSE) for t in said[:-n]] for n, said in parts] == [[], ["t0"], ["t0", "t14"]]


def test_a_long_chat_is_whole_by_default(spark):
    table = spark.range(1000).selectExpr("1L AS conv_id", "id AS turn", "'s' || id % 2 AS role", "'t' || id AS text")
    assert [(r["speaker"], r["turns"]) for r in render_perspectives(table).orderBy("speaker").collect()] == [("s0", 1000), ("s1", 1000)]


def test_speakers_with_like_names_stay_apart(spark):
    names = ["Ana B", "Ana_B", "Ana%20B", "Ana\tB", "Ana|B"]
    turns = [(1, n, name, f"t{n}") for n, name in enumerate(names)] + [(None, 1, "ana", "hi"), (None, 2, "bob", "yo")]
    rows = render_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    whole = [r for r in rows if r["conversation"] == 1]
    assert len({r["speaker"] for r in whole}) == 5 and all(len(r["learn"]) == 1 for r in whole)
    assert sorted((r["speaker"], r["turns"]) for r in rows if r["conversation"] is None) == [("ana", 1), ("bob", 1)]


def test_without_labels_nothing_is_told(spark):
    documents = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    found = language.identify_languages(documents, language.fit_languages(documents))
    assert [tuple(r["language"]) for r in found.collect()] == [("und", 0.0)] * 2


def test_fractions_and_roman_numerals_are_no_letters():
    assert not any(map(language.has_letter, ["½ ² Ⅷ ①", "12_3", "", None])) and language.has_letter("½ é")
