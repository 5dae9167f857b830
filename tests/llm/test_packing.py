"""Packing: every token once, little padding, and ids as the tokenizer gives them."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelstats.llm import packing
from reelstats.llm.cutting_stock import fill_patterns, padded
from reelstats.llm.packing import pack_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, length int, ids string, task int"


def texts():
    """Texts made up for the test: empty, repeated, odd characters, control strings and one very long text."""
    words = random.Random(3)
    made = [" ".join(words.choice(["river", "stone", "Ärger", "42", "don't", "\n\n", "==", "日本"]) for _ in range(words.randint(1, 900)))
            for _ in range(150)]
    return [None, "", "<|endoftext|> is text", " \t ", "=" * 3000, made[0], made[0], "mist and more rain " * 90_000, *made]


def packed(spark, docs, capacity=1024):
    expected = {}
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    for i, text in docs:
        expected[i] = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    frame = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in docs], SCHEMA).repartition(4)
    return expected, pack_documents(frame, FILE, capacity).collect()


def check(expected, pieces, capacity):
    documents, sequences = {}, {}
    for r in pieces:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        documents.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    found = {}
    for i, parts in documents.items():
        found[i] = []
        for start, ids, tokens in sorted(parts):
            assert start == len(found[i]) and tokens == len(expected[i])
            found[i] += ids
    assert found == expected
    padding = 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
        padding += int(padded(np.array(end), capacity)) - end
    return padding


@pytest.mark.parametrize("capacity", [1024, 100])
def test_every_token_once_with_little_padding(spark, capacity):
    expected, pieces = packed(spark, list(enumerate(texts())), capacity)
    padding = check(expected, pieces, capacity)
    assert padding <= 0.001 * sum(map(len, expected.values())) + capacity


def test_long_texts_are_encoded_in_sections(spark, monkeypatch):
    monkeypatch.setattr(packing, "_SECTION", 50)
    text = "A dog, two cats;  and  three\n birds' nests " * 20
    sections = list(packing._sections(text))
    assert len(sections) > 10 and "".join(sections) == text
    encoder = packing._encoder(FILE)
    assert [i for s in sections for i in encoder.encode_ordinary(s)] == encoder.encode_ordinary(text)


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), FILE).collect() == []


def test_one_length_that_never_fits(spark):
    """Documents of 600 tokens can't share a sequence uncut."""
    expected, pieces = packed(spark, [(i, " dog" * 599) for i in range(40)])
    assert check(expected, pieces, 1024) == 0


@pytest.mark.parametrize("seed", range(3))
def test_patterns_place_what_they_say(seed):
    """The lengths come from full sequences cut at random places, so a solution without padding exists."""
    cuts = np.random.Generator(np.random.PCG64(seed)).integers(1, 64, (200, 2))
    demand = np.bincount(np.diff(np.sort(cuts, axis=1), axis=1, prepend=0, append=64).ravel(), minlength=65)
    demand[0] = 0
    patterns, left = fill_patterns(demand)
    placed = Counter()
    for pattern in patterns:
        assert sum(length * n for length, n in pattern.pieces) <= 64
        for length, n in pattern.pieces:
            placed[length] += n * pattern.sequences
    assert [placed[n] + left[n] for n in range(65)] == demand.tolist()
    assert left @ np.arange(65) < 0.1 * (demand @ np.arange(65))
