"""License notices found by conditional compression.

A block of text compresses much better when a compressor may refer to the
notice it was taken from. Blocks that speak of licenses are compressed with
every known notice as dictionary, and the notices ranked by what they save. In
that order they are compared with the words that stand there, whatever line
breaks, comment marks and blank lines lie between them: the first notice whose
words match names the license. One that saves little comes late but is not left
out, since a few bytes more or less are chance.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice <4> shall be included in all copies or
substantial portions of the Software. The Software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall <20> be liable
for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with
the Software or the use or other dealings in the Software."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: <1> Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. <1> Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. <1> Neither the name of <12> nor the names of <8>
contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
_GPL = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License """
_FSF = "as published by the Free Software Foundation"


def _gpl(version: int) -> dict[str, list[str]]:
    short = f"This work is licensed under the GNU General Public License, version {version}"
    return {
        f"GPL-{version}.0-only": [
            f"{short}.", f"{short} only.", f"{_GPL}{_FSF}, version {version}.", f"{_GPL}{_FSF}; version {version} of the License.",
            f"{_GPL}version {version} {_FSF}."],
        f"GPL-{version}.0-or-later": [
            f"{short} or later.", f"{short} or any later version.", f"{short} or (at your option) any later version.", f"{short}+.",
            f"{_GPL}{_FSF}; either version {version} of the License, or (at your option) any later version."],
    }


# Wordings in common use, by SPDX identifier; <n> stands for up to n words.
NOTICES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.", _MIT],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", _APACHE],
    **_gpl(3),
    **_gpl(2),
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", _BSD],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}

_LEVEL = 3
_HINTS = re.compile(r"licens|licenc|copyright|permission\W+is\W+hereby")
# What stands between words, line breaks and comment marks included; it is not compressed.
_MARKS = re.compile(r"[\W_]+")
_WORDS = re.compile(r"[^\W_]+(?:\.[^\W_]+)*\+?")
# Words that a block may lack or have besides those of the notice: no names,
# numbers or conditions. The last ones begin comment lines.
_FREE = frozenset("a an and are for in is it of or released licensed license licence the this to under work file code text software project "
                  "program library version v dnl rem".split())
# What ends the words that may belong to a notice: a sentence or a paragraph.
_END = re.compile(r"[.!?](?=\s|$)|\n[^\w\n]*\n")
# Words after a notice that change its terms, in its sentence or opening the next one.
_ADDED = re.compile(r"\b(?:or|and|any)\W+(?:later|newer|higher|above|greater)\b|\bexceptions?\b|\bexcluding\b|\bprovided\W+that\b"
                    r"|\bexcept\b(?!\W+(?:in\W+compliance|(?:where|as|when)\W+otherwise))|\bfollowing\W+conditions\b"
                    r"|\badditional\W+(?:terms|conditions|restrictions|permissions?)\b|^\W*(?:and|or)\W+(?:v|version\W+)?\d")
_ADDED_NEXT = re.compile(r"[\W_]*(?:except(?!\W+(?:where|as|when)\W+otherwise)|as\W+an?\W+(?:special\W+|additional\W+)?exception|with\W+the\W+(?:following\W+)?exception)\b")
# Characters on either side of a hint that are compressed with it: in longer blocks,
# what a short notice saves is lost among other differences.
_NEAR = 100
# A notice may be spread by marks and line breaks over so many times its length.
_SPREAD = 2
# Length from which a returned line is cut to the part around its notice.
_BLOCK = 1000


class _Notice(NamedTuple):
    license: str
    pattern: re.Pattern
    words: Counter
    before: int  # free words that open the notice
    after: int  # free words that end it
    length: int
    compressor: zstandard.ZstdCompressor  # may refer to the notice


def _plain(word: str) -> str:
    """One form for v2, 2 and 2.0."""
    return re.sub(r"^v(?=\d)|(?<=\d)\.0(?=\+?$)", "", word)


@lru_cache(maxsize=1)
def _notices() -> list[_Notice]:
    notices = []
    for name, texts in NOTICES.items():
        for text in texts:
            parts = [p if p.startswith("<") else _plain(p) for p in re.findall(rf"<\d+>|{_WORDS.pattern}", text.lower())]
            free = [p in _FREE for p in parts]
            pattern = "".join(rf"(?:\S+ ){{0,{p[1:-1]}}}?" if p.startswith("<") else re.escape(p) + " "
                              for p, f in zip(parts, free, strict=True) if not f)
            data = _MARKS.sub(" ", re.sub(r"<\d+> ", "", text.lower())).encode()
            dictionary = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=_LEVEL)
            notices.append(_Notice(name, re.compile(rf"(?<!\S){pattern}"), Counter(parts), free.index(False), free[::-1].index(False),
                                   len(text), zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)))
    return notices


@lru_cache(maxsize=10_000)
def _ranked(block: str) -> list[tuple[float, int]]:
    """(share of the compressed size that it saves, notice) for all notices, best first."""
    data = _MARKS.sub(" ", block).encode(errors="replace")
    alone = len(zstandard.ZstdCompressor(level=_LEVEL, write_content_size=False).compress(data))
    shares = [((alone - len(notice.compressor.compress(data))) / alone, i) for i, notice in enumerate(_notices())]
    return sorted(shares, key=lambda s: (-s[0], s[1]))


def _candidates(low: str) -> Iterator[tuple[int, int, list[tuple[float, int]]]]:
    """(start, end, ranked notices) of the parts of a text that may hold notices."""
    blocks: list[int] = []
    for hint in _HINTS.finditer(low):
        if not blocks or hint.end() > blocks[-1] + 2 * _NEAR:
            blocks.append(max(0, hint.start() - _NEAR))
    reach = _SPREAD * max(n.length for n in _notices()) if blocks else 0
    parts: list[tuple[int, int, dict[int, float]]] = []
    for start in blocks:
        saved = {notice: share for share, notice in _ranked(low[start:start + 3 * _NEAR])}
        begin, end = max(0, start - reach), start + 3 * _NEAR + reach
        if parts and begin <= parts[-1][1]:
            begin, _, before = parts.pop()
            saved = {n: max(share, before[n]) for n, share in saved.items()}
        parts.append((begin, end, saved))
    for begin, end, saved in parts:
        yield begin, end, sorted(((share, n) for n, share in saved.items()), key=lambda s: (-s[0], s[1]))


def _changed(low: str, end: int) -> bool:
    """Whether what follows a notice adds a condition or a choice to it."""
    stop = _END.search(low, end)
    return bool(_ADDED.search(low[end:stop.start() if stop else len(low)]) or stop and _ADDED_NEXT.match(low, stop.end()))


def _confirmed(low: str, start: int, end: int, ranked: list[tuple[float, int]]) -> list[tuple[int, int, int, float]]:
    """(start, end, notice, share saved) wherever a part of a text has the words of a ranked notice and no better one."""
    words = [(_plain(m.group()), m.start(), m.end()) for m in _WORDS.finditer(low, start, end)]
    matter = [i for i, w in enumerate(words) if w[0] not in _FREE]
    line = "".join(words[i][0] + " " for i in matter)
    begins = [0, *accumulate(len(words[i][0]) + 1 for i in matter)]
    taken: list[tuple[int, int, int, float]] = []  # in order of place, none over another
    for saved, number in ranked:
        notice = _notices()[number]
        for m in notice.pattern.finditer(line):
            first, last = matter[bisect_right(begins, m.start()) - 1], matter[bisect_right(begins, m.end() - 1) - 1]
            a, b = first, last
            while a > max(0, first - notice.before) and words[a - 1][0] in _FREE and not _END.search(low, words[a - 1][2], words[a][1] + 1):
                a -= 1
            while b < min(len(words) - 1, last + notice.after) and words[b + 1][0] in _FREE and not _END.search(low, words[b][2], words[b + 1][1] + 1):
                b += 1
            common = (Counter(w[0] for w in words[a:b + 1]) & notice.words).total()
            if common >= 3 and not _changed(low, words[b][2]):
                while words[a][0] not in notice.words:
                    a += 1
                found = (words[a][1], words[b][2], number, saved)
                at = bisect_right(taken, found)
                if (not at or taken[at - 1][1] <= found[0]) and (at == len(taken) or found[1] <= taken[at][0]):
                    taken.insert(at, found)
    return taken


def _lines(text: str, start: int, end: int) -> str:
    """The whole lines from start to end; of long ones the part around it."""
    a, b = text.rfind("\n", 0, start) + 1, text.find("\n", end)
    b = len(text) if b < 0 else b
    return text[a:b] if b - a <= _BLOCK else text[max(a, start - _BLOCK // 2):min(b, end + _BLOCK // 2)]


def find_notices(text: str) -> list[tuple[int, str, float, str]]:
    """(line number, license, share saved, block) of each notice in a text."""
    low = text.lower()
    if len(low) != len(text):  # a few capitals have longer small forms
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    found, number, at = {}, 1, 0
    for part in _candidates(low):
        for start, end, notice, saved in _confirmed(low, *part):
            number, at = number + text.count("\n", at, start), start
            found.setdefault((number, _notices()[notice].license, _lines(text, start, end)), saved)
    return [(number, name, saved, block) for (number, name, block), saved in found.items()]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for i, value in enumerate(batch.column("text")):
            found += [(i, *notice) for notice in find_notices(value.as_py() or "")]
        columns = list(zip(*found, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()),
             pa.array(columns[3], pa.float64()), pa.array(columns[4], pa.string())], ["row", "line_no", "license", "saved", "block"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license notices in every whole ``text``.

    Returns one row per notice: ``row`` (the columns of the text's row but the
    text, as a struct), ``line_no`` (of its first line, from 1), ``license``
    (SPDX identifier), ``saved`` (share of the compressed size of the text around
    it that the notice saves) and ``block`` (its lines; of very long ones the part around it). Null and empty texts have none; repeated rows repeat theirs.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")
    schema = (rows.select("row").schema.add("line_no", "long").add("license", "string").add("saved", "double").add("block", "string"))
    return rows.mapInArrow(_scan, schema)
