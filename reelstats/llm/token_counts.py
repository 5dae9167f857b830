"""Number of greedy word pieces of each text, without building the pieces.

The vocabulary is a trie. A node that cannot go on with the next byte has a
failure link to the node for what remains after its longest pieces are taken,
and the precomputed number of those pieces. Every byte of a word is then read
once, whatever the pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import text_blocks

_REMEMBERED = 500_000


class PieceCounter:
    """Counts the longest-match-first pieces of a word."""

    def __init__(self, pieces: list[bytes]):
        # Nodes are numbers, 0 the root; an edge is keyed by node and byte.
        self.edges: dict[int, int] = {}
        self.fail, self.popped = [-1], [0]
        self.known: dict[bytes, int] = {}
        ends, layers = {0: False}, [[(0, 0, 0)]]
        for piece in pieces:
            node = 0
            for depth, byte in enumerate(piece, 1):
                after = self.edges.get(node << 8 | byte)
                if after is None:
                    after = self.edges[node << 8 | byte] = len(ends)
                    ends[after] = False
                    if depth == len(layers):
                        layers.append([])
                    layers[depth].append((after, node, byte))
                node = after
            ends[node] = bool(piece)
        self.fail, self.popped = [-1] * len(ends), [0] * len(ends)
        for layer in layers[1:]:
            for node, parent, byte in layer:
                if ends[node]:
                    self.fail[node], self.popped[node] = 0, 1
                else:
                    self.fail[node], self.popped[node] = self._step(self.fail[parent], byte, self.popped[parent])

    def _step(self, node: int, byte: int, count: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` can be read; -1 if it never can."""
        while node >= 0:
            after = self.edges.get(node << 8 | byte)
            if after is not None:
                return after, count
            count += self.popped[node]
            node = self.fail[node]
        return -1, count

    def count(self, word: bytes) -> int:
        """Pieces of a word; 1 if the vocabulary cannot spell it."""
        node = count = 0
        for byte in word:
            node, count = self._step(node, byte, count)
            if node < 0:
                return 1
        while node > 0:
            count += self.popped[node]
            node = self.fail[node]
        return count if node == 0 else 1

    def count_text(self, text: bytes) -> tuple[int, int]:
        """Words of a text, and their pieces."""
        words = text.split()
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        for word in set(words):
            if word not in self.known:
                self.known[word] = self.count(word)
        return len(words), sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(ranks: bytes) -> PieceCounter:
    return PieceCounter([base64.b64decode(line.split()[0]) for line in ranks.splitlines()])


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count the word pieces of every whole ``text``.

    ``vocabulary`` is the path of a file with one base64 piece a line (more
    fields may follow). Words are runs of characters other than ASCII white
    space; each is cut greedily into the longest pieces. Returns ``row`` (the
    input columns as a struct), ``n_words`` and ``n_pieces``, 0 for null.
    """
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = rows.select("row").schema.add("n_words", "long").add("n_pieces", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(ranks.value)
        for batch in batches:
            counts = [counter.count_text(block.bytes_of(i)) for block in text_blocks(batch.column("text")) for i in range(len(block))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *[pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1)]],
                                             ["row", "n_words", "n_pieces"])
    return rows.mapInArrow(run, schema)
