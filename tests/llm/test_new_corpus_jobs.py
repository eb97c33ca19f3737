"""Subword encoding, filter audit and phrase mining against brute-force versions on small invented rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from functools import reduce
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import jobs, phrases
from tillflow.llm.filter_audit import potentials
from tillflow.llm.phrases import mine_phrases
from tillflow.llm.subwords import SPACE, encode_texts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture()
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


ODD_TEXTS = [None, "", " ", "\n\n", "  two  spaces  ", "a\tb\r\nc", "ça va, 漢字 😀 \x00\x01", "▁under▁", "x" * 3000, "ab " * 2000, "</s> <s> <unk> <0x41>", "0123456789 __init__", "é", "́​﻿�"]


def test_subword_tokens_are_those_of_the_library(spark, scratch, vocabulary):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(5)
    letters = "etaoin shrdlu  ETA.,-\néß漢▁😀0"
    texts = ODD_TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(150)]
    write(spark, scratch, "documents", [(n, t, "en", "a", 1) for n, t in enumerate(texts)], DOCS)
    library = SentencePieceProcessor(model_file=vocabulary)
    rows = jobs.subword_tokens(spark, scratch, vocabulary)
    assert rows.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    for row in rows.collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_eos=True)
        assert tuple(row)[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))


def test_subwords_stop_at_a_difference(spark, vocabulary, monkeypatch):
    from tillflow.llm.subwords import PieceEncoder

    encoder = PieceEncoder(open(vocabulary, "rb").read())
    assert len(encoder.encode_batch(["some words"])) == 1
    monkeypatch.setattr(encoder, "known_part", lambda word: (5,))
    with pytest.raises(ValueError, match="differently"):
        encoder.encode_batch(["other words"])


def test_new_words_are_joined_together(vocabulary, monkeypatch):
    from tillflow.llm.subwords import LONGEST_KNOWN, PieceEncoder

    rng = random.Random(6)
    letters = "etaoinshrdluxxx.,-\nß漢😀" + SPACE * 2
    words = ["".join(rng.choices(letters, k=rng.randint(1, LONGEST_KNOWN - 1))) for _ in range(500)] + ["x" * n for n in range(1, LONGEST_KNOWN)]
    encoder = PieceEncoder(open(vocabulary, "rb").read())
    assert encoder.merge_together(words) == [encoder.merge(word) for word in words]
    monkeypatch.setattr(PieceEncoder, "merge", lambda self, word: pytest.fail("a short word was joined on its own"))
    text = " ".join(words).replace(SPACE, " ")
    ids = encoder.library.encode(text, add_eos=True)
    assert [list(found) for found in PieceEncoder(open(vocabulary, "rb").read()).encode_batch([text])] == [ids]


def test_potentials_give_the_mean_over_all_orders():
    rng = random.Random(2)
    value = [0, *[rng.randint(0, 50) for _ in range(15)]]
    found = potentials(value)
    for player in range(4):
        total = 0
        for order in permutations(range(4)):
            before = sum(1 << p for p in order[: order.index(player)])
            total += value[before | 1 << player] - value[before]
        assert found[15] - found[15 ^ 1 << player] == total


def test_filter_interactions_match_filters_run_in_each_order(spark, scratch):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(200)] + ["LOUD", "#tag"]
    texts = [" ".join(rng.choices(words[: rng.choice([60, 150, 202])], k=rng.choice([5, 90, 100, 140]))) for _ in range(60)]
    texts = [rng.choice([t, t, texts[rng.randrange(20)], t.upper()]) for t in texts] + [None, "", ""]
    rows = [(n, t, rng.choice(["en", "fr", None, ""]), "a", 1) for n, t in enumerate(texts)]
    labels = [(n, rng.choice([0, 1, None]), rng.choice([0, 1])) for n in range(0, len(rows), 2)]
    write(spark, scratch, "documents", rows, DOCS)
    write(spark, scratch, "labels", labels, "doc_id long, quality int, toxic int")

    first, quality, toxic = {}, {n: q for n, q, _ in labels}, {n: t for n, _, t in labels}
    failed = {}
    for n, text, *_ in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = (len(found) < 100, 100 * len(set(found)) < 80 * len(found), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text), first.setdefault(text, n) != n)
        failed[n] = {name for name, fails in zip("ABCDE", checks, strict=True) if fails}
    expected = {}
    parts = defaultdict(list)
    for n, _, lang, *_ in rows:
        parts[lang or ""].append(n)
    for part, members in parts.items():
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone = [n for n in left if name in failed[n]]
                left = [n for n in left if name not in failed[n]]
                total[name] += len(gone)
                redundant = sum(name in failed[n] for n in members) - len(gone)
                alone = sum(failed[n] == {name} for n in members)
                expected[part, order, step] = [len(left), len(gone), redundant, alone, sum(quality.get(n) == 1 for n in gone), sum(toxic.get(n) == 1 for n in gone)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(total[order[step - 1]])
    rows = jobs.filter_interactions(spark, scratch).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == expected and len(rows) == 600 * len(parts)


def plain_phrases(texts, longest, least, percent, top):
    """What :func:`mine_phrases` returns for one part, by counting every phrase."""
    counts, n = Counter(), 0
    for text in texts:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n += len(words)
            counts.update(" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if a >= least and " " in p}
    found = []
    for phrase, a in often.items():
        if any(f" {phrase} " in f" {other} " and other != phrase and 100 * b >= percent * a for other, b in often.items()):
            continue
        words = phrase.split(" ")
        cuts = [(counts[" ".join(words[:k])], counts[" ".join(words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((10**6 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.append((-score, -a, phrase.encode(), left, right))
    return [(rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("group", [1_000_000, 40])
def test_phrases_match_plain_counts(spark, group):
    rng = random.Random(3)
    words = ["the", "The", "red", "fox", "a\x01", "a", "ran", "Éa", "new york", "home"]
    weights = [30, 10, 8, 8, 2, 9, 5, 3, 2, 4]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "! "]
    made = ["".join(w + rng.choice(marks) for w in rng.choices(words, weights, k=rng.randint(0, 60))) for _ in range(80)]
    rows = [(t, rng.choice(["en", "fr"])) for t in made] + [(None, "en"), ("", None), ("so it is " * 12, None), ("odd odd odd odd " * 5, "und")]
    for top in (2000, 7):
        found = mine_phrases(spark.createDataFrame(rows, "text string, lang string"), part=F.col("lang"), min_count=5, top=top, group_suffixes=group).collect()
        by_part = defaultdict(list)
        for r in found:
            by_part[r["part"]].append(tuple(r)[1:])
        expected = {p: plain_phrases([t for t, lang in rows if (lang or "und") == p], 3, 5, 50, top) for p in ("en", "fr", "und")}
        assert {p: sorted(v) for p, v in by_part.items()} == {p: v for p, v in expected.items() if v}


def test_suffixes_counted_in_steps_are_the_same(monkeypatch):
    text = " ".join(random.Random(1).choices("a b c \n", k=500)).encode()

    def counts():
        total = Counter()
        for suffixes, n in phrases.count_suffixes(text, 3):
            total.update(dict(zip(suffixes.to_pylist(), n.tolist(), strict=True)))
        return total

    whole = counts()
    monkeypatch.setattr(phrases, "SUFFIXES", 7)
    assert counts() == whole and whole.total() == len(text.split())


def test_suffixes_of_a_group_travel_in_one_row():
    text = " ".join(random.Random(1).choices("a b c d \n", k=3000)).encode()
    crowded = reduce(phrases.extend, phrases.hashes(["en", "a", "b"]).reshape(-1, 1))
    rows = [r for batch in phrases.group_suffixes_of("en", text, 3, 4, crowded) for r in batch.to_pylist()]
    assert len(rows) == len({(r["group"], r["prefix"]) for r in rows}) <= 8
    found = {p: (n, r["prefix"]) for r in rows for p, n in zip(r["phrases"].split("\n"), np.frombuffer(r["counts"], "i4").tolist(), strict=True)}
    plain = {p: n for part, counts in phrases.count_suffixes(text, 3) for p, n in zip(part.to_pylist(), counts.tolist(), strict=True) if " " in p}
    assert found == {p: (n, 3 if p.startswith("a b") else 2) for p, n in plain.items()}


def test_new_jobs_on_empty_tables(spark, scratch, vocabulary):
    write(spark, scratch, "documents", [], DOCS)
    write(spark, scratch, "labels", [], "doc_id long, quality int, toxic int")
    for job in (jobs.subword_tokens, jobs.filter_interactions, jobs.collocations):
        assert job(spark, scratch).collect() == []


def test_subword_columns_and_repeated_rows_stay(documents, vocabulary):
    found = encode_texts(documents.withColumn("tokens", F.lit(1)), open(vocabulary, "rb").read())
    assert found.columns == [*documents.columns, "tokens"]
    assert found.where("doc_id = 2").select(F.to_json("tokens")).distinct().count() == 1 and found.count() == documents.count()
