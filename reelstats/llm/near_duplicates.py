"""Near-duplicate documents by colliding min-hash coordinates.

Every document is the set of its word shingles. Its signature holds, for each
of ``COORDINATES`` hash functions, the smallest hash of the set; two sets agree
in a coordinate with a probability equal to their Jaccard similarity. Documents
are posted under each (coordinate, value) pair, collisions are counted, pairs
with enough of them (see required_matches) are compared on their full shingle sets, unless
a few parity bits already show that these differ too much, and confirmed links
are followed to groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.storage import stored
from reelstats.llm.words import hash_words, shingle_hashes, text_blocks

COORDINATES = 32
# Matches that are asked of a pair at most, and the share of pairs at the wanted
# similarity that may have fewer.
MOST_MATCHES = 16
MISSED = 5e-5
# Bits that tell whether a set has an odd number of hashes in each of as many
# bins. Sets differ in at least as many shingles as in bits.
PARITY_BITS = 1024
# Members of a bucket that are compared with one another directly; those of
# larger buckets are first told apart by how they differ from a common set.
CROWD = 64

_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def required_matches(percent: int) -> int:
    """Matching coordinates that all but ``MISSED`` of the pairs at ``percent`` % similarity have."""
    p, fewer = percent / 100, 0.0
    for matches in range(MOST_MATCHES + 1):
        fewer += math.comb(COORDINATES, matches) * p**matches * (1 - p)**(COORDINATES - matches)
        if fewer > MISSED:
            break
    if matches == 0:
        raise ValueError(f"{percent}% is too low a similarity to be found by {COORDINATES} coordinates")
    return min(matches, MOST_MATCHES)


def _signatures(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """(coordinate, smallest hash) of each set, packed into one integer each."""
    out = np.empty((len(begins), COORDINATES), np.int64)
    for k, seed in enumerate(_SEEDS):
        least = np.minimum.reduceat((shingles * seed) >> np.uint64(32), begins)
        out[:, k] = (least | np.uint64(k << 32)).astype(np.int64)
    return out


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple]:
    """For each block of texts: its length, the texts with words, their shingles."""
    for block in text_blocks(texts):
        words = hash_words(block, lower=True)
        bounds = words.bounds.tolist()
        full = [i for i in range(len(block)) if bounds[i] < bounds[i + 1]]
        yield len(block), full, [shingle_hashes(words.hashes[bounds[i]:bounds[i + 1]], size) for i in full]


def _set_id(distinct: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(distinct.tobytes())


def _parity(distinct: np.ndarray) -> np.ndarray:
    odd = np.bincount((distinct % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _features(size: int):
    """Per document: number of shingles, id of the shingle set, its parity bits and posts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, parity, posts = [], [], [], []
            for length, full, sets in _shingle_sets(batch.column("text"), size):
                n, i, b, p = [0] * length, [None] * length, [None] * length, [None] * length
                if full:
                    begins = np.cumsum([0, *map(len, sets[:-1])])
                    signatures = _signatures(np.concatenate(sets), begins)
                    for at, shingles, signature in zip(full, sets, signatures, strict=True):
                        distinct = np.unique(shingles)
                        n[at], i[at], b[at], p[at] = len(distinct), _set_id(distinct), _parity(distinct), signature
                counts += n
                ids += i
                parity += b
                posts += p
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(parity, pa.list_(pa.int64())), pa.array(posts, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "n_shingles", "set_id", "parity", "posts"])
    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, sets in _shingle_sets(batch.column("text"), size):
                distinct = [np.unique(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s) for s in distinct], pa.binary()),
                     pa.array([s.view(np.int64) for s in distinct], pa.list_(pa.int64()))],
                    ["set_id", "shingles"])
    return run


def _common(a: str, b: str) -> Column:
    return F.size(F.array_intersect(a, b))


def _may_link(percent: int) -> Column:
    """Whether the parity bits of ``x`` and ``y`` leave room for a link.

    Sets of m shingles together that differ in d have (m - d) / 2 in common and
    (m + d) / 2 in all. Long sets that differ in many shingles always pass.
    """
    bits = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return bits * (100 + percent) <= (F.col("x.n_shingles") + F.col("y.n_shingles")) * (100 - percent)


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column of ``nodes`` to both ends of each pair, as ``x`` and ``y``."""
    return (pairs.join(nodes.select(F.col("node").alias("a"), F.col(column).alias("x")), "a")
            .join(nodes.select(F.col("node").alias("b"), F.col(column).alias("y")), "b"))


def _with_shingles(wanted: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Full shingle sets (node, shingles) of some rows of the table of sets."""
    rows = wanted.select("sample.doc_id", "sample.text_key").distinct()
    texts = docs.join(rows, docs.doc_id.eqNullSafe(rows.doc_id) & (docs.text_key == rows.text_key), "left_semi")
    shingles = (texts.select("text").mapInArrow(_full_sets(size), "set_id binary, shingles array<bigint>")
                .dropDuplicates(["set_id"]))
    return stored(wanted.select("node", "set_id").join(shingles, "set_id").select("node", "shingles"), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose signatures match often enough and whose full sets are similar."""
    pairs = stored(_both(pairs, sets, "signature").where(_may_link(percent))
                   .where(_common("x.posts", "y.posts") >= required_matches(percent)).select("a", "b"), "candidates")
    wanted = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
    nodes = _with_shingles(wanted, docs, size)
    common = _common("x", "y").cast("long")
    return (_both(pairs, nodes, "shingles").select("a", "b", common.alias("n"), (F.size("x") + F.size("y")).alias("m"))
            .where(F.lit(100) * F.col("n") >= F.lit(percent) * (F.col("m") - F.col("n"))).select("a", "b"))


def _differing_alike(members: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs that may link among sets which have most shingles in common.

    ``members`` has node, root and hub: a set to compare the node with. Two
    sets link if they differ in at most b times their sizes, b being
    (100 - percent) / (100 + percent). Call the shingles that are in only one
    of x and the hub h its edits. x and y differ in the edits that they do not
    share, so that a link takes at least (edits of x + edits of y - b (|x| + |y|)) / 2
    shared ones. A set that does not link with the hub has more than
    b (|y| + |h|) edits. Links with it therefore take over (edits of x + b (|h| - |x|)) / 2
    shared edits, whatever y is. Likewise, y itself shares at least
    (edits of y - b (|y| + |h|)) / 2 with any set that it links with, and leaves
    at most |y| (100 - percent) / percent unshared. So only the first edits are
    looked up, in one order for all sets. Where two sets first meet, the edits
    still to come must suffice for a link. Sets that link with the hub need no
    comparison with each other.
    """
    ends = members.select(F.explode(F.array("node", "hub")).alias("node")).distinct()
    nodes = _with_shingles(sets.join(ends, "node", "left_semi"), docs, size)
    both = (members.join(nodes.withColumnRenamed("shingles", "x"), "node")
            .join(nodes.select(F.col("node").alias("hub"), F.col("shingles").alias("h")), "hub"))
    both = stored(both.select("node", "root", "hub", F.size("x").alias("n"), F.size("h").alias("m"),
                              F.concat(F.array_except("x", "h"), F.array_except("h", "x")).alias("edits")), "edits")
    # Rare edits come first: shingles that the hub lacks, then those that only the
    # hub has, and last what most sets have in common against the hub.
    usual = (both.select("hub", F.explode("edits").alias("edit")).groupBy("hub", "edit").agg(F.count(F.lit(1)).alias("sharing"))
             .join(both.groupBy("hub").agg(F.count(F.lit(1)).alias("sets")), "hub").where("2 * sharing > sets")
             .groupBy("hub").agg(F.collect_list("edit").alias("usual")))
    both = both.join(stored(usual, "edits"), "hub", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<bigint>")))
    both = both.withColumn("edits", F.concat(F.array_except("edits", "usual"), F.array_intersect("edits", "usual")))
    n, m, edits, less, more = F.col("n"), F.col("m"), F.size("edits"), 100 - percent, 100 + percent
    spare = edits * more - (n + m) * less
    unshared = F.floor(n * less / percent) + 1
    both = stored(both.select(
        "node", "root", "hub", "n", (spare <= 0).alias("linked"), "edits",
        F.least(unshared, edits - F.floor((edits * more + (m - n) * less) / (2 * more))).alias("few"),
        F.least(unshared, edits - F.ceil(spare / (2 * more)) + 1).alias("many")), "edits")
    looked_up = F.slice("edits", F.lit(1), F.when(F.col("linked"), F.col("few")).otherwise(F.col("many")).cast("int"))
    edits = (both.select("node", "root", "hub", "linked", "few", (edits * more - n * less).alias("need"), edits.alias("edits"),
                         F.posexplode(looked_up).alias("place", "edit"))
             .select("node", "root", "hub", "linked", "need", (F.col("place") < F.col("few")).alias("early"),
                     (F.col("edits") - F.col("place")).alias("left"), "edit"))
    met = stored(edits.groupBy("hub", "edit").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.bool_and("linked").alias("all"))
                 .where("r < s AND NOT all").select("hub", "edit"), "edits")
    edits = stored(edits.join(met, ["hub", "edit"]), "edits")
    x, y = edits.where("early").alias("x"), edits.where("NOT linked").alias("y")
    enough = F.col("x.need") + F.col("y.need") <= 2 * more * F.least("x.left", "y.left")
    pairs = (x.join(y, ["hub", "edit"]).where("x.root != y.root AND (x.linked OR (y.early AND x.node < y.node))").where(enough)
             .select(*_ordered("x.node", "y.node")))
    return pairs.unionByName(both.where("linked AND node != hub").select(*_ordered("node", "hub"))).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % similar.

    ``docs`` needs ``doc_id`` and ``text``. Words are lower-cased (A-Z) runs
    of non-space characters; a text with fewer words than a shingle is one
    shingle. Returns one row per input row: ``doc_id``, ``text_key`` (a hash of
    the text, to tell rows with one id apart), ``n_shingles``,
    ``component_id`` (the smallest id that links reach), ``kept``, true where
    both ids are equal, and ``group``, a number for each group. Texts without words (null and empty ones too)
    link with nothing and are kept. Rows without an id join groups but never
    name them, unless no row of the group has an id.

    Equal sets count as one. Each bucket of the inverted lists is first
    compared with its most typical member, which joins large groups with as
    many pairs as they have members; after that only members still in
    different groups are compared with one another, in large buckets only
    those that differ from a typical member in similar ways.
    """
    matches = required_matches(percent)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    features = stored(docs.mapInArrow(
        _features(shingle_words),
        "doc_id bigint, text_key bigint, n_shingles bigint, set_id binary, parity array<bigint>, posts array<bigint>"), "signatures")
    sets = stored(features.where("n_shingles > 0").groupBy("set_id")
                  .agg(F.min("doc_id").alias("first_doc"), F.min(F.struct("doc_id", "text_key")).alias("sample"),
                       F.first(F.struct("n_shingles", "parity", "posts")).alias("signature"))
                  .withColumn("node", F.monotonically_increasing_id()), "sets")

    posts = sets.select("node", F.explode("signature.posts").alias("post"))
    shared = stored(posts.groupBy("post").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared")
    # A pair with enough matches shares one of each member's rarest posts, so
    # all but the most frequent matches - 1 are looked up.
    lists = stored(posts.join(shared, "post").groupBy("node")
                   .agg(F.sort_array(F.collect_list(F.struct("n", "post"))).alias("posts"), F.sum("n").alias("fame"))
                   .where(F.size("posts") >= matches)
                   .select("node", "fame", F.explode(F.slice("posts", F.lit(1), F.size("posts") - matches + 1)).alias("p"))
                   .select("node", "fame", "p.post"), "posts")

    centres = stored(lists.groupBy("post").agg(F.max(F.struct("fame", "node")).alias("c"))
                     .select("post", F.col("c.node").alias("centre"), F.col("c.fame").alias("centre_fame")), "centres")
    pairs = lists.join(centres, "post").where("node != centre").select(*_ordered("node", "centre")).distinct()
    links = stored(_confirmed(pairs, sets, docs, shingle_words, percent), "links")
    roots = connected_components(links)
    grouped = lists.join(roots, "node", "left").select(
        "post", "node", F.coalesce("root", "node").alias("root"))
    mixed = stored(grouped.groupBy("post").agg(F.min("root").alias("r"), F.max("root").alias("s"), F.count(F.lit(1)).alias("n"))
                   .where("r < s").select("post", "n"), "mixed")
    if not mixed.isEmpty():
        apart = stored(grouped.join(mixed, "post"), "apart")
        x, y = (apart.where(F.col("n") <= CROWD).select("post", F.col("node").alias(c), F.col("root").alias(r)) for c, r in ("xr", "ys"))
        rest = x.join(y, "post").where("r < s").select(*_ordered("x", "y")).distinct()
        crowded = mixed.where(F.col("n") > CROWD)
        if not crowded.isEmpty():
            # The centres of a group's buckets mostly share one bucket, whose centre serves them all.
            hubs = (lists.join(centres, "post").join(crowded.join(centres, "post").select(F.col("centre").alias("node")).distinct(), "node", "left_semi")
                    .groupBy("node").agg(F.max(F.struct("centre_fame", "centre")).alias("h"))
                    .select(F.col("node").alias("centre"), F.col("h.centre").alias("hub")))
            hubs = stored(crowded.join(centres, "post").join(hubs, "centre").select("post", "hub"), "hubs")
            members = stored(apart.join(hubs, "post").select("node", "root", "hub").distinct(), "members")
            rest = rest.unionByName(_differing_alike(members, sets, docs, shingle_words, percent)).distinct()
        more = stored(_confirmed(rest, sets, docs, shingle_words, percent), "links")
        if not more.isEmpty():
            roots = connected_components(roots.toDF("a", "b").unionByName(more))

    named = sets.join(roots, "node", "left").select("set_id", "first_doc", F.coalesce("root", "node").alias("root"))
    names = named.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = named.join(names, "root").select("set_id", "component_id", F.col("root").alias("group"))
    return (features.join(named, "set_id", "left")
            .select("doc_id", "text_key", "n_shingles", "group",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Return ``docs`` with one row of each group of near duplicates.

    It is a row with the smallest id of its group, see near_duplicates. Texts
    without words all stay.
    """
    found = near_duplicates(docs, shingle_words, percent).where("kept")
    counted = found.groupBy("group", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("n"))
    kept = stored(counted.where("group IS NOT NULL").groupBy("group").agg(F.min(F.struct("doc_id", "text_key", "n")).alias("k"))
                  .select("k.*").unionByName(counted.where("group IS NULL").select("doc_id", "text_key", F.lit(1).cast("long").alias("n")))
                  .toDF("kept_id", "kept_key", "n"), "kept")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = F.expr("doc_id <=> kept_id AND text_key = kept_key")
    result = rows.join(kept.where("n = 1"), same, "left_semi")
    repeated = kept.where("n > 1")
    if not repeated.isEmpty():
        # The same id and text more than once: one such row is as good as another.
        result = result.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text_key"]))
    return result.select("row.*")
