"""Operators against brute force, exact round trips and held-out labels.

All texts, ids and conversations here are made up for the tests.
"""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm import (byte_bpe, chat, licenses, mixing, near_duplicates, near_vectors, quality_rules,
                           repeated_passages, token_counts, toxicity)
from reelstats.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_ranks = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR has no rank file")


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    passage, near = prose(1, 120), prose(2, 200).split()
    texts = [f"{prose(10, 50)} {passage} {prose(11, 50)}", f"{prose(12, 9)} {passage}", " ".join(near), " ".join([*near[:-1], "other"]),
             "é" * 900, "ab" * 500, prose(13, 300), prose(13, 300), "Hello, World", "hello, world", "", None, " \n", "x", None]
    rows = [(i, t, "en", "ab"[i % 2] if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[6], (None, prose(14, 40), None, None, None), (None, prose(13, 300), None, "a", 0)]
    return spark.createDataFrame(rows, DOCS)


def without_repeats(texts: list[bytes], size: int) -> list[bytes]:
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    out = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i:i + size] = True
        out.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("collection", [4096, 2])
def test_repeated_passages_match_brute_force(docs, monkeypatch, collection):
    monkeypatch.setattr(repeated_passages, "COLLECTION", collection)
    rows = repeated_passages.remove_repeated_passages(docs, 400).collect()
    texts = [(r.row.text or "").encode() for r in rows]
    assert [bytes(r.kept) for r in rows] == without_repeats(texts, 400)
    assert len(rows) == docs.count() and all(r.n_bytes - r.n_removed == len(r.kept) for r in rows)


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def linked_roots(rows: list[tuple[int, set]]) -> dict[int, int]:
    root = {i: i for i, _ in rows}
    links = [(i, j) for i, a in rows for j, b in rows if i < j and a and b and 100 * len(a & b) >= 85 * len(a | b)]
    for _ in rows:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates_match_brute_force(docs):
    rows = [(r.doc_id, shingles(r.text, 3)) for r in docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).collect()]
    root = linked_roots(rows)
    found = near_duplicates.near_duplicates(docs, 3, 85).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == root
    assert {r.doc_id: r.n_shingles for r in found if r.doc_id is not None} == {i: len(s) for i, s in rows}
    kept = near_duplicates.keep_one_of_each(docs, 3, 85)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert Counter(i for i in ids if i is not None) == Counter(i for i, r in root.items() if i == r)


@pytest.mark.parametrize("crowd", [64, 2])
def test_crowds_of_similar_texts_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    rng, base, texts = random.Random(3), prose(20, 150).split(), []
    for i in range(160):
        # Every third text varies an earlier one, the others vary the same text, some beyond a link.
        words = list(texts[rng.randrange(i)] if i and i % 3 == 0 else base)
        for _ in range(rng.randint(1, 7)):
            words[rng.randrange(len(words))] = rng.choice("abcdefgh")
        texts.append(words[:rng.randint(140, 150)])
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    root = linked_roots([(i, shingles(t, 3)) for i, t in rows])
    assert 10 < len(set(root.values())) < 150
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == root


def test_less_similar_pairs_are_found_too(spark):
    # Pairs that share 75 of 125 words, 60%.
    rows = [(2 * i + j, " ".join(f"{i}.{k}" for k in range(25 * j, 25 * j + 100))) for i in range(300) for j in (0, 1)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 1, 60).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(600)}
    assert [near_duplicates.required_matches(p) for p in (85, 80, 60)] == [16, 16, 8]
    with pytest.raises(ValueError, match="too low"):
        near_duplicates.required_matches(10)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(60, 50), (50, 50)], "a bigint, b bigint")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(60, 50)}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, None if s == 4 else f"s{s}", rng.randint(0, 900)) for i, s in enumerate(rng.choices(range(5), [50, 3, 3, 3, 3], k=6000))]
    mixed = mixing.mix_sources(spark.createDataFrame([*rows, *[rows[0]] * 50], "doc_id bigint, source string, size bigint"))
    first, second = (sorted(map(repr, mixed.select("row.*", "target", "copies").collect())) for _ in range(2))
    assert first == second and len(first) == 6050
    sums = mixed.groupBy("row.source").agg(F.sum("row.size").alias("size"), F.first("target").alias("target"),
                                           F.sum(F.col("row.size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert sum(r.target for r in sums) == pytest.approx(1.5 * sum(r["size"] for r in sums))
    for r in sums:
        assert r.most <= 2 and r.target <= 2 * r["size"] + 1e-6 and abs(r.taken - r.target) < 0.01 * r.target + 900


@needs_ranks
def test_tokens_equal_those_of_the_usual_library(spark):
    import base64

    import tiktoken
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    usual = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = ["", None, "Don't  stop\n\n now ", "\x00\x1c\x85 naïve 漢字 12½", "é" * 600, prose(3, 400), "<|endoftext|>", " " * 700, prose(4, 1) * 150]
    coded = byte_bpe.encode_texts(spark.createDataFrame([(t,) for t in texts], "text string"), RANKS)
    decoded = byte_bpe.decode_ids(coded, RANKS).collect()
    for r in decoded:
        text = r.row.row.text or ""
        assert np.frombuffer(bytes(r.row.ids), "<u4").tolist() == usual.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_piece_counts_match_greedy_cutting():
    rng = random.Random(8)
    pieces = {bytes([c]) for c in b"abc"} | {bytes(rng.choices(b"abc", k=rng.randint(2, 7))) for _ in range(60)}
    counter = token_counts.PieceCounter(sorted(pieces))
    for _ in range(500):
        word, at, n = bytes(rng.choices(b"abc", k=rng.randint(1, 30))), 0, 0
        while at < len(word):
            at, n = at + max(len(p) for p in pieces if word.startswith(p, at)), n + 1
        assert counter.count(word) == n
    assert counter.count(b"abx") == 1 and counter.count_text(b" \n") == (0, 0)


def test_quality_rules_are_learned(spark):
    good, poor = [prose(i, 80) for i in range(120)], [prose(i, 80).replace(" ", "*** ") for i in range(200, 260)]
    rows = [(i, t) for i, t in enumerate([*good, *poor, "too short", None])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 180, 2)], "doc_id bigint, quality int")
    rules = quality_rules.fit_quality_rules(docs, labels)
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, rules).select("row.doc_id", "kept").collect()}
    assert kept == {i: i < 120 for i in range(182)}
    assert quality_rules.fit_quality_rules(docs, labels.where("quality = 1")) == []


def test_counts_of_an_odd_text(spark):
    line = "a bb ccc dddd é #1"
    docs = spark.createDataFrame([(f"{line}\n{line}\n \n{line}",), ("",), (None,)], "text string")
    rows = quality_rules.text_counts(docs).select(*quality_rules.COUNTS).collect()
    assert rows[0][:5] == (18, 39, 3, 2, 18) and rows[1] == rows[2] and not any(rows[1])


def test_licenses_are_told_apart(spark):
    lines = ["Released under the MIT License.", "This work is licensed under the GNU General Public License, version 2.",
             "This work is licensed under the GNU General Public License, version 3.", "licensed under cc by-nc 4.0", "The license was lost.", None]
    rows = licenses.scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "doc_id int, text string")).collect()
    assert {r.row.doc_id: r.license for r in rows} == {0: "MIT", 1: "GPL-2.0-only", 2: "GPL-3.0-only", 3: "CC-BY-NC-4.0"}


def test_whole_notices_and_added_conditions():
    # Usual notices, in made-up files.
    gpl = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version."""
    mit = "\n".join("# " + line for line in textwrap.wrap(licenses.NOTICES["MIT"][-1].replace("<4> ", "").replace("<20>", "the authors"), 70))
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""
    short = "This work is licensed under the GNU General Public License, version 2"
    wanted = {
        f"# Copyright 2020 A. Writer\n#\n{mit}\n\nimport os": [(3, "MIT")], f"/*\n{gpl}\n */": [(2, "GPL-2.0-or-later")],
        f"{bsd}\n\nThis software is provided": [(1, "BSD-3-Clause")], f"{short} or any later version.": [(1, "GPL-2.0-or-later")],
        f"{short}, with a linking exception.": [], mit.replace("The Software is", "The Software shall be used for good. The Software is"): [],
        gpl.replace("General", "Lesser General"): [], "Licensed under\nthe MIT License.\nLicensed under CC BY 4.0.": [(1, "MIT"), (3, "CC-BY-4.0")]}
    assert {t: [n[:2] for n in licenses.find_notices(t)] for t in wanted} == wanted


def test_every_notice_is_found_wherever_it_stands():
    """Each known wording at either end of, and within, a long made-up text, with and without line breaks."""
    filler = " ".join(f"word{i * 7919 % 1000} passage{i * 104729 % 777}" for i in range(3000)) + ".\n"
    for name, texts in licenses.NOTICES.items():
        for text in texts:
            notice = re.sub(r"<\d+> ", "", text)
            for shape in (notice, notice.replace(" ", "\n// ")):
                for whole in (f"{shape}\n{filler}", f"{filler}{shape}\n{filler}", f"{filler}{shape}"):
                    assert {n[1] for n in licenses.find_notices(whole)} == {name}, shape


def test_conversations_are_folded_and_read_back(spark):
    tricky = "\\### assistant\n</turn>\n####\\n \\h"
    events = [(1, 0, 0, "user", "delta", "hel"), (1, 1, 0, "user", "edit", tricky), (1, 2, 1, "assistant", "delta", "draft"),
              (1, 3, 1, "assistant", "regenerate", None), (1, 4, 1, "assistant", "delta", tricky), (1, 5, 1, "assistant", "delta", "!"),
              (None, 0, 0, None, "delta", None)]
    rendered = chat.format_conversations(spark.createDataFrame(
        events, "conv_id bigint, seq bigint, message bigint, role string, kind string, text string"))
    turns = {r.conv_id: chat.read_back(r.formatted) for r in rendered.collect()}
    assert turns == {1: [("user", tricky), ("assistant", tricky + "!")], None: [("", "")]}
    digest = {r.conv_id: r for r in chat.digest_conversations(rendered).collect()}[1]
    assert (digest.n_turns, digest.loss_sha256) == (2, hashlib.sha256((tricky + "!").encode()).hexdigest())


def test_vectors_match_exact_cosines(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 32))
    data = np.concatenate([base, base + 0.25 * rng.normal(size=base.shape), base[:3], base[:3]])
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, []), (905, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + odd
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    want = close.sum(axis=1) - 1
    assert sum(found[i].n_links for i in range(len(data))) >= 0.95 * want.sum()
    assert all(found[i].n_links <= want[i] for i in range(len(data)))
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)


def test_toxicity_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    grammar = toxicity.learn_grammar(docs, labels.where("doc_id % 3 != 1"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), *grammar).select("row.doc_id", "score")
    rows = scored.join(labels.where("doc_id % 3 = 1"), "doc_id").collect()
    assert np.mean([(r.score >= 0.7) == (r.toxic == 1) for r in rows]) > 0.98


@pytest.mark.parametrize("text, threat", [
    # Made-up threats and harmless clauses.
    ("They will kill you", True), ("you wait, I will kill you", True), ("I am killing you", True), ("she murdered them", True),
    ("I will hurt you", True), ("ich werde dich töten", True), ("je vais vous tuer", True), ("te voy a matar", True),
    ("you kill time", False), ("vous tuez le temps", False), ("they said he will kill you", False), ("your skills help you", False)])
def test_threats_have_a_target_that_suffers_them(text, threat):
    assert toxicity._patterns(text, frozenset()) == ({"threat": 1} if threat else {})


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert near_duplicates.keep_one_of_each(none).count() == 0
    assert mixing.mix_sources(none.select("source", F.lit(1).alias("size"))).count() == 0
    assert quality_rules.text_counts(none).count() == 0 and licenses.scan_licenses(none).count() == 0
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score_toxicity(none, *toxicity.learn_grammar(none, labels)).count() == 0
