"""Passages measured in words, very long words, and what each pipeline stage keeps."""

import base64
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from reelstats.llm import byte_bpe
from reelstats.llm.packing import _STRETCH
from reelstats.llm.repeated_passages import cut_repeated_words

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def prose(seed, words):
    rng = random.Random(seed)
    return [rng.choice(["tide", "bell", "Öl", "fog", "17", "a"]) + str(rng.randint(0, 500)) for _ in range(words)]


def texts():
    """Made-up texts that share passages of 12 to 90 words, with odd white space, repeats within a text and copies."""
    shared = [prose(1, 90), prose(2, 20), prose(3, 19), prose(4, 12)]
    made = [" ".join(prose(10 + i, 30) + shared[i % 4] + prose(50 + i, i * 7)) for i in range(9)]
    made += ["  \n".join(shared[0]) + " end", " ".join(prose(7, 25) * 2), "x " * 70, " ".join(prose(5, 40)), " ".join(prose(5, 40)), "", None, " \t", "one"]
    return made


def without_repeats(texts, size):
    """The words that are left, by counting every run of ``size`` words."""
    split = [[w for w in (t or "").replace("\n", " ").replace("\t", " ").split(" ") if w] for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    for words in split:
        gone = {i + k for i in range(len(words) - size + 1) if seen[tuple(words[i:i + size])] > 1 for k in range(size)}
        yield [w for i, w in enumerate(words) if i not in gone]


@pytest.mark.parametrize("words", [16, 20, 50])
def test_repeated_words_equal_plain_counting(spark, words):
    docs = spark.createDataFrame([(i, t, "row", 3) for i, t in enumerate(texts())], "doc_id long, text string, row string, start int").repartition(3)
    cut = {r.doc_id: r for r in cut_repeated_words(docs, words).collect()}
    assert len(cut) == len(texts()) and cut[0].asDict().keys() == {"doc_id", "text", "row", "start"}
    for i, expected in enumerate(without_repeats(texts(), words)):
        left = cut[i].text
        assert [w for w in (left or "").replace("\n", " ").replace("\t", " ").split(" ") if w] == expected
        if len(expected) == len((texts()[i] or "").split()):
            assert left == texts()[i]
    assert cut_repeated_words(docs.limit(0)).collect() == []


@pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR has no rank file")
def test_long_words_get_the_usual_ids():
    """Made-up words far longer than prose has: runs of one character, runs of several, and random letters."""
    with open(RANKS, "rb") as file:
        ranks = file.read()
    usual = tiktoken.Encoding("own", pat_str=_STRETCH, special_tokens={},
                              mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    rng, codec = random.Random(2), byte_bpe.Codec(ranks)
    odd = ["=" * 8001, "a" * 4000, "".join(rng.choice("aehno") * rng.randint(1, 90) for _ in range(300)),
           "".join(rng.choice("abcdefgh") for _ in range(5000)), "x" + " " * 3000 + "y"]
    ids = codec.encode(odd)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [usual.encode_ordinary(t) for t in odd]
    assert codec.decode(ids) == [t.encode() for t in odd]


@pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR has no rank file")
def test_short_words_need_no_database():
    """Made-up words of up to 512 bytes get their usual ids from arrays alone, without opening a database."""
    with open(RANKS, "rb") as file:
        ranks = file.read()
    usual = tiktoken.Encoding("own", pat_str=_STRETCH, special_tokens={},
                              mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())})
    rng, codec = random.Random(3), byte_bpe.Codec(ranks)
    texts = [" ".join("".join(rng.choice("aehnost\u00e9\u4e2d") for _ in range(rng.choice([1, 2, 5, 9, 120]))) for _ in range(50)) for _ in range(40)]
    ids = codec.encode([*texts, "", "a", " "])
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [usual.encode_ordinary(t) for t in [*texts, "", "a", " "]]
    assert codec.decode(ids) == [t.encode() for t in [*texts, "", "a", " "]]
    assert codec.db is None


def test_stages_keep_columns_and_take_odd_rows(spark, data_root):
    """Each stage over a table with nulls, repeated rows and empty texts, and over none at all."""
    folder = f"{data_root}/odd"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents.unionByName(documents.limit(3)).cache()
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        nothing = stage(spark, docs.limit(0), folder)
        if name != "token_ids":
            assert kept.columns == docs.columns == nothing.columns
        assert 0 < kept.count() <= 2 * docs.count()
        assert nothing.count() == 0


def test_passages_stage_leaves_short_repeats(spark):
    """Only passages of 50 words or more go; n_chars follows the text."""
    long, short = " ".join(prose(1, 50)), " ".join(prose(2, 49))
    docs = spark.createDataFrame([(i, f"{a} {t} {b}", 0) for i, (a, t, b) in enumerate(
        [("one", long, "two"), ("three", long, "four"), ("five", short, "six"), ("seven", short, "eight")])], "doc_id long, text string, n_chars long")
    rows = corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text.split() for r in rows[:2]] == [["one", "two"], ["three", "four"]]
    assert [r.text for r in rows[2:]] == [f"five {short} six", f"seven {short} eight"]
    assert all(r.n_chars == len(r.text) for r in rows)
