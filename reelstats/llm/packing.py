"""Packing of documents into training sequences of one capacity, with little padding.

Documents are encoded and cut into pieces of at most the capacity: full ones,
and a rest. Patterns (see ``cutting_stock``) say which lengths share a sequence.
The pieces of each length are ranked, and every pattern takes its share of the
ranks, so a piece finds its sequence and place from its length and rank alone.
The few pieces that no pattern takes are laid end to end and cut where a
sequence is full; the last sequence is cut at powers of two, which need no
padding.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.cutting_stock import fill_patterns
from reelstats.llm.storage import stored

# How the tokenizer cuts text before it merges bytes.
_STRETCH = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters encoded at a time, and tokens returned at a time.
_SECTION, _BATCH = 1 << 20, 1 << 21


@cache
def _encoder(tokenizer: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a byte-level tokenizer file.

    The ids of such a file are numbered in the order of its merges, so they are
    the ranks by which this faster encoder merges, to the same ids.
    """
    # A file names bytes by characters: printable ones by themselves, the others by those from 256 on, in order.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    with open(tokenizer, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte level", pat_str=_STRETCH, mergeable_ranks=ranks, special_tokens={})


def _sections(text: str) -> Iterator[str]:
    """Cut a long text before single spaces between other characters, where no token can lie across."""
    begin = 0
    while len(text) - begin > _SECTION:
        end = begin + _SECTION
        while end < len(text) and not (text[end] == " " and not text[end - 1].isspace() and not text[end + 1:end + 2].isspace()):
            end += 1
        yield text[begin:end]
        begin = end
    yield text[begin:]


def _token_pieces(tokenizer: str, capacity: int):
    def encode(text: str) -> np.ndarray:
        encoder = _encoder(tokenizer)
        return np.concatenate([np.asarray(encoder.encode_ordinary(s), "<u4") for s in _sections(text)] + [np.zeros(1, "<u4")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows, held = [], 0
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((i, start, len(piece), len(ids), piece.tobytes(), task, int(seen[len(piece)])))
                    seen[len(piece)] += 1
                held += len(ids)
                if held >= _BATCH or i == len(batch) - 1:
                    columns = list(zip(*rows, strict=True))
                    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(columns[0]))] + [pa.array(c, t) for c, t in zip(columns[1:], kinds, strict=True)],
                        ["doc_id", "start", "length", "doc_tokens", "ids", "task", "nth"])
                    rows, held = [], 0
    return run


def _places(demand: np.ndarray, spark) -> tuple[DataFrame, np.ndarray, int]:
    """For each pattern and length in it: the ranks it takes, and where they go.

    Also returns how many pieces of each length no pattern takes (the last
    ranks), and the number of sequences so far.
    """
    patterns, left = fill_patterns(demand)
    rows, taken, sequence = [], np.zeros(len(demand), np.int64), 0
    for pattern in patterns:
        offset = 0
        for length, number in pattern.pieces:
            rows.append((length, int(taken[length]), int(taken[length]) + number * pattern.sequences, number, sequence, offset))
            taken[length] += number * pattern.sequences
            offset += length * number
        sequence += pattern.sequences
    schema = "length long, first_rank long, next_rank long, number long, sequence long, at long"
    return spark.createDataFrame(rows, schema), left, sequence


def _row_ends(total: int, capacity: int) -> list[int]:
    """Where to cut what follows the last full sequence of ``total`` tokens: the powers of two that add up to it."""
    ends, at = [total // capacity * capacity], total // capacity * capacity
    for k in reversed(range(capacity.bit_length())):
        if (total - at) >> k:
            at += 1 << k
            ends.append(at)
    return ends


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.
    ``tokenizer`` is the file of a byte-level tokenizer. A document is its
    text's ids, special tokens read as ordinary text, and then id 0; a null or
    empty text is id 0 alone. Repeated rows are packed each, and a null
    ``doc_id`` is kept.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (tokens
    before it in the sequence) and ``ids``, little-endian unsigned 32-bit
    integers. Sequences whose length is a power of two are meant to stay as
    they are, all others to be padded to ``capacity``.
    """
    spark = docs.sparkSession
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_token_pieces(tokenizer, capacity), (
        docs.select("doc_id").schema.add("start", "long").add("length", "long").add("doc_tokens", "long")
        .add("ids", "binary").add("task", "integer").add("nth", "long"))), "token_pieces")
    # Ranks go on from task to task: one small array of first ranks for each.
    counts = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    firsts = (counts.withColumn("before", before).groupBy("task")
              .agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before")))
    ranked = pieces.join(firsts, "task").withColumn("rank", F.col("before")[F.col("length")] + F.col("nth")).drop("before", "task", "nth")

    # One number for every length up to the capacity.
    demand = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        demand[length] = n
    places, left, sequences = _places(demand, spark)
    rest = np.concatenate([[0], np.cumsum(left * np.arange(capacity + 1))])
    rows = [(n, int(demand[n] - left[n]), int(rest[n])) for n in range(1, capacity + 1) if left[n]]
    loose = spark.createDataFrame(rows, "length long, first_rank long, at long")
    result = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    # Both tables hold a few rows for every length up to the capacity.
    place = F.broadcast(places)
    placed = ranked.join(place, (ranked.length == place.length) & (ranked["rank"] >= place.first_rank) & (ranked["rank"] < place.next_rank))
    nth = F.col("rank") - F.col("first_rank")
    placed = placed.select("doc_id", "start", ranked.length, "doc_tokens",
                           (F.col("sequence") + F.floor(nth / F.col("number"))).alias("sequence_id"),
                           (F.col("at") + nth % F.col("number") * ranked.length).alias("offset"), "ids")

    ends = _row_ends(int(rest[-1]), capacity)
    full = ends[0] // capacity
    loose = F.broadcast(loose)
    begin = F.col("at") + (F.col("rank") - F.col("first_rank")) * ranked.length
    laid = (ranked.join(loose, (ranked.length == loose.length) & (ranked["rank"] >= loose.first_rank))
            .select("doc_id", "start", ranked.length, "doc_tokens", "ids", begin.alias("begin")))
    end = F.col("begin") + F.col("length")
    # A piece is no longer than a sequence, so it crosses at most one end of a full one.
    next_full = (F.floor(F.col("begin") / capacity) + 1) * capacity
    cuts = F.array_sort(F.array_distinct(F.filter(
        F.concat(F.array("begin", F.least(next_full, end), end), F.array(*[F.lit(e).cast("long") for e in ends])),
        lambda c: (c >= F.col("begin")) & (c <= end))))
    part = F.explode(F.transform(F.slice(cuts, 1, F.size(cuts) - 1), lambda c, i: F.struct(c.alias("from"), F.get(cuts, i + 1).alias("to"))))
    laid = laid.select("*", part.alias("part")).select("*", "part.*").drop("part")
    # Full sequences first, then those that end at the cuts of the last one.
    last = sum((F.when(F.col("from") >= e, 1).otherwise(0) for e in ends[1:]), F.lit(0))
    row_begin = F.lit(0).cast("long")
    for e in ends:
        row_begin = F.when(F.col("from") >= e, F.lit(e).cast("long")).otherwise(row_begin)
    in_last = F.col("from") >= ends[0]
    skipped = F.col("from") - F.col("begin")
    laid = laid.select(
        "doc_id", (F.col("start") + skipped).alias("start"), (F.col("to") - F.col("from")).alias("length"), "doc_tokens",
        (sequences + F.when(in_last, full + last).otherwise(F.floor(F.col("from") / capacity))).alias("sequence_id"),
        F.when(in_last, F.col("from") - row_begin).otherwise(F.col("from") % capacity).alias("offset"),
        F.substring("ids", (4 * skipped + 1).cast("int"), (4 * (F.col("to") - F.col("from"))).cast("int")).alias("ids"))
    return placed.select(result).unionByName(laid.select(result))
