"""Byte-level BPE encoding and decoding with a rank file.

Words that a task has not met yet are contracted together, each at its leftmost
pair of the lowest rank, until no pair is left, and then remembered. Very long
words, such as runs of one character, are contracted at many places at once by
a query over their tokens.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unicode white space, as \s has it in the pattern that the ranks were made for.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    + rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Every word lies within one of these stretches, whatever surrounds them.
_STRETCH = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

# Texts are handled in groups of about this many characters.
_GROUP = 500_000
# Encoded stretches and words that a task remembers.
_REMEMBERED = 200_000
# In longer words, all pairs that are the best within _REACH tokens on either
# side are contracted at once: no token has more bytes, so what becomes of one
# pair cannot touch another. Of pairs that overlap, as in a run of one
# character, every other one is taken from the left, once nothing before can
# change where they begin.
_LONG, _REACH = 512, 128
# Ids decoded at a time.
_DECODED = 500_000
# Rank of two neighbours that make no token.
_NO_TOKEN = 1 << 32

_CONTRACT = f"""
CREATE OR REPLACE TABLE long_word AS
WITH pairs AS (
  SELECT pos, token, made
  FROM (SELECT pos, token, lead(token) OVER (ORDER BY pos) AS next FROM long_word) LEFT JOIN merges ON pair = token << 32 | next),
numbered AS (
  SELECT pos, token, made, row_number() OVER (ORDER BY pos) AS place, lag(made) OVER (ORDER BY pos) AS made_before,
    made > min(made) OVER (ORDER BY pos ROWS BETWEEN {_REACH} PRECEDING AND {_REACH} FOLLOWING) AS waits
  FROM pairs),
runs AS (
  SELECT *, max(CASE WHEN made IS DISTINCT FROM made_before THEN place END) OVER (ORDER BY pos) AS run FROM numbered),
chosen AS (
  SELECT pos, token, made, made IS NOT NULL AND (place - run) % 2 = 0
    AND NOT bool_or(waits) OVER (PARTITION BY run ORDER BY pos) AS taken
  FROM runs)
SELECT pos, CASE WHEN taken THEN made ELSE token END AS token
FROM (SELECT *, lag(taken) OVER (ORDER BY pos) AS eaten FROM chosen)
WHERE eaten IS NOT TRUE
"""


class Codec:
    """Encodes and decodes texts within one task."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        if max(map(len, self.ranks)) > _REACH:
            raise ValueError(f"tokens may have {_REACH} bytes at most")
        self.pieces = {rank: token for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        pairs, made = array("q"), array("q")
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                if token[:i] in self.ranks and token[i:] in self.ranks:
                    pairs.append(self.ranks[token[:i]] << 32 | self.ranks[token[i:]])
                    made.append(rank)
        order = np.argsort(pairs)
        self.pairs, self.made = np.array(pairs, np.int64)[order], np.array(made, np.int64)[order]
        self.stretches: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.db: duckdb.DuckDBPyConnection | None = None  # opened for the first long word

    def _put(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _encode_long(self, word: bytes) -> bytes:
        if self.db is None:
            self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
            self._put("merges", {"pair": self.pairs, "made": self.made})
        self._put("long_word", {"pos": np.arange(len(word)), "token": self.single[np.frombuffer(word, np.uint8)]})
        size, before = len(word), 0
        while size != before:
            self.db.execute(_CONTRACT)
            size, before = self.db.execute("SELECT count(*) FROM long_word").fetchall()[0][0], size
        tokens = self.db.execute("SELECT token FROM long_word ORDER BY pos").to_arrow_table().column(0)
        return tokens.to_numpy().astype("<u4").tobytes()

    def _encode_short(self, words: list[bytes]) -> list[bytes]:
        sizes = np.array([len(w) for w in words], np.int64)
        word, token = np.repeat(np.arange(len(words)), sizes), self.single[np.frombuffer(b"".join(words), np.uint8)]
        finished = []
        while len(word):
            pair = token << 32 | np.append(token[1:], 0)
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            follows = np.append(word[1:] == word[:-1], False)
            made = np.where(follows & (self.pairs[at] == pair), self.made[at], _NO_TOKEN)
            # The lowest rank of each word and, among equal ones, the first place.
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.minimum.reduceat(made * len(word) + np.arange(len(word)), starts)
            rank, place = np.divmod(best, len(word))
            goes_on = rank != _NO_TOKEN
            token[place[goes_on]] = rank[goes_on]
            left = np.ones(len(word), bool)
            left[place[goes_on] + 1] = False
            active = np.repeat(goes_on, np.diff(starts, append=len(word)))
            finished.append((word[~active], token[~active]))
            word, token = word[active & left], token[active & left]
        word, token = (np.concatenate(c) for c in zip(*finished, strict=True))
        ids = token[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids, as little-endian 32-bit integers."""
        short = []
        for word in words:
            data = word.encode()
            if data in self.ranks:
                yield word, self.ranks[data].to_bytes(4, "little")
            elif len(data) > _LONG:
                yield word, self._encode_long(data)
            else:
                short.append((word, data))
        if short:
            names, data = zip(*short, strict=True)
            yield from zip(names, self._encode_short(data), strict=True)

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [_STRETCH.findall(t) for t in texts]
        seen = set().union(*cut)
        # Most stretches are plain words, which need no further look.
        split = {s: [s] if s.isascii() and s.lstrip(" ").isalpha() else _WORD.findall(s) for s in seen if s not in self.stretches}
        needed = set().union(*split.values())
        new = [w for w in needed if w not in self.words]
        for i in range(0, len(new), 20_000):
            self.words.update(self._encode_words(new[i:i + 20_000]))
        self.stretches.update((s, b"".join([self.words[w] for w in words])) for s, words in split.items())
        out = [b"".join(map(self.stretches.__getitem__, stretches)) for stretches in cut]
        if len(self.stretches) > _REMEMBERED:
            self.stretches = {s: self.stretches[s] for s in seen} if len(seen) < _REMEMBERED else {}
        if len(self.words) > _REMEMBERED:
            self.words = {w: self.words[w] for w in needed} if len(needed) < _REMEMBERED else {}
        return out

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """Bytes of each text, from ids as little-endian 32-bit integers."""
        step, piece = 4 * _DECODED, self.pieces.__getitem__
        return [b"".join([b"".join(map(piece, np.frombuffer(t[i:i + step], "<u4").tolist())) for i in range(0, len(t), step)])
                for t in texts]


def _groups(values: pa.Array, limit: int) -> Iterator[list]:
    """Consecutive values of about ``limit`` characters or bytes; null as empty."""
    group, size = [], 0
    empty = b"" if pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type) else ""
    for value in values:
        value = value.as_py() or empty
        if group and size + len(value) > limit:
            yield group
            group, size = [], 0
        group.append(value)
        size += len(value)
    if group:
        yield group


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _mapped(df: DataFrame, column: str, path: str, names: list[str], work) -> DataFrame:
    """``row`` and what ``work`` makes of a column; only that column goes through Python."""
    ranks = df.sparkSession.sparkContext.broadcast(_read(path))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # One codec for each task: workers stay for later tasks, and what a codec remembers should not.
        codec = Codec(ranks.value)
        for given in batches:
            parts = [pa.StructArray.from_arrays([pa.array(c, pa.binary()) for c in work(codec, group)], names) for group in _groups(given, _GROUP)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([(n, pa.binary()) for n in names]))

    made = F.arrow_udf(run, ", ".join(f"{n} binary" for n in names))
    return df.select(F.struct("*").alias("row"), made(column).alias("made")).select("row", "made.*")


def encode_texts(docs: DataFrame, ranks: str, decode: bool = False) -> DataFrame:
    """Encode every whole ``text`` with the rank file at path ``ranks``.

    Returns ``row`` (the input columns as a struct) and ``ids``, little-endian
    unsigned 32-bit integers; with ``decode`` also ``decoded``, the bytes that
    the ids stand for. Null is an empty text. No string is a special token.
    """
    if decode:
        def both(codec: Codec, texts: list[str]) -> list:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)]
        return _mapped(docs, "text", ranks, ["ids", "decoded"], both)
    return _mapped(docs, "text", ranks, ["ids"], lambda codec, texts: [codec.encode(texts)])


def decode_ids(tokens: DataFrame, ranks: str) -> DataFrame:
    """Decode ``ids`` as made by encode_texts: ``row`` and ``decoded`` (bytes)."""
    return _mapped(tokens, "ids", ranks, ["decoded"], lambda codec, ids: [codec.decode(ids)])
