"""Removal of long passages that occur more than once in a collection.

Every string of ``length`` bytes is filed under the smallest hash among its
grams (shorter strings within it), so equal strings are always filed together. Neighbouring
strings of a text with the same smallest gram form a piece; pieces are counted
by content first, which settles copies of any number. Where different pieces
share a gram, they are lined up on it and read as a multi-document collection,
column by column: each round appends one byte per piece, updating the
collection's Burrows-Wheeler order (pieces sorted by what they just read
backwards) and the common length with the piece before. A common length of
``length`` marks a repeated string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.storage import stored
from reelstats.llm.words import hash_words, mix, text_blocks

GRAM = 64
# Pieces of one gram that a collection holds at most; more are split, see _repeated.
COLLECTION = 4096
_BLOCK = 1 << 18

_PIECE = "text_a bigint, text_b bigint, base int, start int, starts int, anchor int, gram bigint, digest bigint"
_SPAN = "text_a bigint, text_b bigint, start int, starts int"
_TEXT = ["text_a", "text_b"]


_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 257, dtype=np.uint64)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from every position."""
    hashes, factor, span = _CODES[data], _CODES[256:] | np.uint64(1), 1
    while 2 * span <= gram:
        hashes = hashes[:-span] * factor + hashes[span:]
        factor, span = factor * factor, 2 * span
    # Two overlapping halves cover a gram of any size.
    return mix(hashes[:len(data) - gram + 1] * factor + hashes[gram - span:])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    out = values
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[:len(values) - width + 1], out[width - span:])


def _cut(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Pieces of consecutive texts: text number, first start, starts, anchor, gram."""
    width = length - gram + 1
    grams = _gram_hashes(data, gram)
    least = _sliding_least(grams, width)
    # A piece begins where a text does and where the leftmost smallest gram moves on.
    begins = np.ones(len(least), bool)
    begins[1:] = (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1])
    full = offsets[:-1][np.diff(offsets) >= length]
    begins[full] = True
    begins = np.flatnonzero(begins)
    text = np.searchsorted(offsets, begins, "right") - 1
    last = offsets[text + 1] - length
    ends = np.minimum(np.append(begins[1:], len(least)) - 1, last)
    keep = ends >= begins
    begins, ends, text = begins[keep], ends[keep], text[keep]
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    anchors = np.concatenate([windows[begins[i:i + 512]].argmin(axis=1) for i in range(0, len(begins), 512)]
                             or [np.zeros(0, np.int64)])
    return text, begins, ends - begins + 1, anchors, least[begins]


def _pieces(length: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("text_a", "text_b", "base")]
            for block in text_blocks(batch.column("text"), _BLOCK):
                if len(block.data) < length:
                    continue
                text, begins, starts, anchors, grams = _cut(block.data, block.offsets, length, gram)
                view = memoryview(np.ascontiguousarray(block.data))
                digests = [xxhash.xxh3_64_intdigest(view[b:e]) for b, e in
                           zip(begins.tolist(), (begins + starts + length - 1).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c[block.first + text]) for c in ids]
                    + [pa.array((begins - block.offsets[text]).astype(np.int32)), pa.array(starts.astype(np.int32)),
                       pa.array(anchors.astype(np.int32)), pa.array(grams.view(np.int64)),
                       pa.array(np.array(digests, np.uint64).view(np.int64))],
                    ["text_a", "text_b", "base", "start", "starts", "anchor", "gram", "digest"])
    return run


def _columnwise(rows: np.ndarray, begins: np.ndarray, ends: np.ndarray, groups: np.ndarray,
                length: int) -> tuple[np.ndarray, np.ndarray]:
    """Mark, per row, the columns where a string starts that another row of its group has in the same columns.

    ``rows`` are bytes lined up in columns; row i holds text in columns
    ``begins[i]:ends[i]``. The second result marks one row of every set of
    rows that have the same string.
    """
    n, columns = rows.shape
    order, common = np.argsort(groups, kind="stable"), np.zeros(n + 1, np.int32)
    repeated = np.zeros((n, columns - length + 1), bool)
    first = repeated.copy()
    for column in range(columns):
        read = rows[order, column].astype(np.int64)
        active = (begins[order] <= column) & (column < ends[order])
        keys = groups[order] * 257 + np.where(active, read, 256)
        sort = np.argsort(keys, kind="stable")
        keys, active = keys[sort], active[sort]
        # Rows that read the same byte share one more than the least common
        # length between them in the order so far.
        same = np.flatnonzero((keys[1:] == keys[:-1]) & active[1:])
        between = np.stack([sort[same] + 1, sort[same + 1] + 1], axis=1).ravel()
        new = np.zeros(n + 1, np.int32)
        if len(same):
            new[same + 1] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[sort], new
        if column >= length - 1:
            hits = np.flatnonzero(common[:n] >= length)
            repeated[order[hits], column - length + 1] = True
            repeated[order[hits - 1], column - length + 1] = True
            heads = hits[common[hits - 1] < length] - 1
            first[order[heads], column - length + 1] = True
    return repeated, first


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first column and length of every run of true values."""
    edges = np.diff(np.pad(marks, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, begin = np.nonzero(edges == 1)
    return row, begin, np.nonzero(edges == -1)[1] - begin


def _collections(length: int, gram: int):
    """Read pieces, sorted by group, as collections; return the runs of repeated strings.

    Of a group that is one part of several, also return one run of every
    different string, with its bytes, to be compared across parts.
    """
    reach = length - gram

    def read(table: dict) -> pa.RecordBatch:
        anchor, starts = np.array(table["anchor"]), np.array(table["starts"])
        begins = reach - anchor
        ends = begins + starts + length - 1
        rows = np.zeros((len(begins), reach + length), np.uint8)
        for row, at, data in zip(rows, begins, table["bytes"], strict=True):
            row[at:at + len(data)] = np.frombuffer(data, np.uint8)
        groups = np.unique(np.stack([table["gram"], table["part"]], axis=1), axis=0, return_inverse=True)[1].ravel()
        repeated, first = _columnwise(rows, begins, ends, groups, length)
        column = np.arange(repeated.shape[1])
        own = (column >= begins[:, None]) & (column < (begins + starts)[:, None])
        split = np.array(table["parts"]) > 1
        out = []
        for marks, left in ((repeated & own, False), ((~repeated | first) & own & split[:, None], True)):
            for i, at, n in zip(*(x.tolist() for x in _runs(marks)), strict=True):
                at -= int(begins[i])
                out.append((table["text_a"][i], table["text_b"][i], table["start"][i] + at, n,
                            table["bytes"][i][at:at + n + length - 1] if left else None))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                          ["text_a", "text_b", "start", "starts", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            for piece in range(0, len(batch), COLLECTION):
                new = batch.slice(piece, COLLECTION).to_pydict()
                held = {k: held.get(k, []) + v for k, v in new.items()}
                # The last group may go on; all before it are complete.
                last = (held["gram"][-1], held["part"][-1])
                whole = len(held["gram"])
                while whole and (held["gram"][whole - 1], held["part"][whole - 1]) == last:
                    whole -= 1
                if whole >= COLLECTION:
                    yield read({k: v[:whole] for k, v in held.items()})
                    held = {k: v[whole:] for k, v in held.items()}
        if held and held["gram"]:
            yield read(held)
    return run


def _repeated(texts: DataFrame, length: int, gram: int = GRAM) -> DataFrame:
    """Runs of start positions whose strings occur more than once.

    ``texts`` has one row per text: its id (text_a, text_b), ``base``, the
    position of the first byte, and ``text``. Where more than COLLECTION
    different pieces share a gram, they are read in parts, and one of every
    different string is filed anew under grams four times as long, which fewer
    share. Grams as long as the strings leave nothing to compare.
    """
    pieces = stored(texts.mapInArrow(_pieces(length, gram), _PIECE), "pieces")
    shared = stored(pieces.groupBy("gram").agg(
                        F.count(F.lit(1)).alias("n"), F.min("digest").alias("lo"), F.max("digest").alias("hi"))
                    .where("n > 1").select("gram", (F.col("lo") != F.col("hi")).alias("mixed")), "grams")
    pieces = stored(pieces.join(shared, "gram"), "shared")
    span = [*_TEXT, (F.col("base") + F.col("start")).alias("start"), "starts"]
    alike = pieces.where("not mixed").select(*span)
    mixed = pieces.where("mixed")
    distinct = stored(mixed.groupBy("gram", "digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct(*_TEXT, "base", "start", "starts", "anchor")).alias("at")).select("gram", "digest", "copies", "at.*"), "distinct")
    copied = mixed.join(distinct.where("copies > 1").select("gram", "digest"), ["gram", "digest"], "left_semi").select(*span)

    at = distinct.groupBy(*_TEXT, "base").agg(F.collect_list(F.struct("gram", "digest", "start", "starts", "anchor")).alias("p"))
    found = texts.join(at, [*_TEXT, "base"]).select(*_TEXT, "base", "text", F.explode("p").alias("p"))
    found = found.select(*_TEXT, "base", "p.*", F.substring("text", F.col("p.start") + 1, F.col("p.starts") + length - 1).alias("bytes"))
    found = found.groupBy("gram", "digest").agg(*[F.first(c).alias(c) for c in found.columns if c not in ("gram", "digest")])
    sizes = distinct.groupBy("gram").agg(F.count(F.lit(1)).alias("m"))
    found = found.join(sizes, "gram").withColumn("parts", F.ceil(F.col("m") / COLLECTION).cast("int"))
    found = found.select(*_TEXT, (F.col("base") + F.col("start")).alias("start"), "starts", "anchor", "gram", "bytes", "parts",
                         F.pmod("digest", "parts").cast("int").alias("part"))
    runs = stored(found.repartition("gram", "part").sortWithinPartitions("gram", "part")
                  .mapInArrow(_collections(length, gram), f"{_SPAN}, text binary"), "runs")
    spans = alike.unionByName(copied).unionByName(runs.where("text is null").drop("text"))
    left = runs.where("text is not null")
    if left.isEmpty():
        return spans
    return spans.unionByName(_repeated(left.select(*_TEXT, F.col("start").alias("base"), "text"), length, min(4 * gram, length)))


def _without(length: int, as_text: bool):
    """Drop the bytes that repeated strings cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans"), strict=True):
                data = text.as_py() or b""
                edges = np.zeros(len(data) + 1, np.int32)
                for span in spans.as_py() or ():
                    edges[span["start"]] += 1
                    edges[span["start"] + span["starts"] + length - 1] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                out.append((len(data), len(data) - len(kept), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()),
                            kept.decode(errors="ignore") if as_text else kept))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string() if as_text else pa.binary())],
                ["row", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeated_passages(docs: DataFrame, length: int = 400, as_text: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    ``docs`` needs a ``text``. Texts are read as UTF-8 bytes, null as empty;
    strings do not cross texts, but may repeat and overlap within one. All
    occurrences go, and are judged on the input. Returns one row per input
    row: ``row`` (the input columns as a struct), ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes. A cut
    may fall within a character; with ``as_text``, ``kept`` is a string without
    the rest of it.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_a"),
                       F.xxhash64(F.lit(1), "text").alias("text_b"), "text")
    long = rows.where(F.octet_length("text") >= length).select(*_TEXT, F.lit(0).alias("base"), F.col("text").cast("binary"))
    spans = (_repeated(long, length).groupBy(*_TEXT)
             .agg(F.collect_set(F.struct("start", "starts")).alias("spans")))
    schema = rows.select("row").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "string" if as_text else "binary")
    return rows.join(spans, _TEXT, "left").select("row", "text", "spans").mapInArrow(_without(length, as_text), schema)


# Bytes that stand for a word where passages are measured in words.
_CODE = 4
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _word_codes(texts: pa.Array) -> pa.Array:
    """Each text as one hash of _CODE bytes for every word."""
    out = []
    for block in text_blocks(texts):
        words = hash_words(block)
        codes, bounds = words.hashes.astype("<u4"), words.bounds.tolist()
        out += [codes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(out, pa.binary())


def _without_words(length: int):
    """Drop the words that repeated strings of codes cover, with the white space between them."""
    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, spans, strict=True):
            text, found = text.as_py(), found.as_py()
            if not found:
                out.append(text)
                continue
            words = [m.span() for m in _WORD.finditer(text)]
            kept, at = [], 0
            for start, starts in sorted((s["start"], s["starts"]) for s in found):
                # A span may reach into a word whose code is only partly the same.
                first, last = -(-start // _CODE), (start + starts + length - 1) // _CODE - 1
                begin, end = words[first][0], words[last][1]
                if begin > at:
                    kept.append(text[at:begin])
                at = max(at, end)
            out.append("".join([*kept, text[at:]]))
        return pa.array(out, pa.string())
    return run


def cut_repeated_words(docs: DataFrame, words: int = 50) -> DataFrame:
    """Cut every passage of ``words`` or more words that also occurs elsewhere, from all its places.

    ``docs`` needs a ``text``; its rows and columns stay, with what is left as
    ``text``. Words are separated by ASCII white space, which may differ
    between the places. Passages do not cross texts, but may repeat within one,
    so of texts that are equal and long enough nothing is left. Null and short
    texts stay as they are. Every word is coded in a few bytes, and passages are
    found as in ``remove_repeated_passages``.
    """
    length = words * _CODE
    if length < GRAM:
        raise ValueError(f"words must be at least {GRAM // _CODE}")
    a, b = F.xxhash64("text"), F.xxhash64(F.lit(1), "text")
    codes = F.arrow_udf(_word_codes, "binary")
    coded = docs.where(F.octet_length("text") >= 2 * words - 1).select(a.alias("text_a"), b.alias("text_b"), F.lit(0).alias("base"), codes("text").alias("text"))
    coded = stored(coded.where(F.octet_length("text") >= length), "word_codes")
    spans = (_repeated(coded, length).groupBy(F.col("text_a").alias("_text_a"), F.col("text_b").alias("_text_b"))
             .agg(F.collect_set(F.struct("start", "starts")).alias("_spans")))
    joined = docs.join(spans, (a == F.col("_text_a")) & (b == F.col("_text_b")), "left")
    # Only texts with repeated passages go through Python.
    cut = F.arrow_udf(_without_words(length), "string")(F.when(F.col("_spans").isNotNull(), F.col("text")), F.col("_spans"))
    left = joined.withColumn("_cut", cut)
    return left.select([F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.col("_cut")).alias(c) if c == "text" else F.col(f"`{c}`")
                        for c in docs.columns])
