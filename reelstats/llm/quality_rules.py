"""Quality rules learned as a decision list.

Labelled documents are described by a few counts. Sequential covering grows one
rule at a time, a conjunction of thresholds that separates poor documents from
good ones, prunes it on documents set apart, and goes on with those it does not
cover. The rules come out as one ordered conditional expression for Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.words import hash_words, shingle_hashes, text_blocks

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_distinct")

# What rules may compare with a threshold, in SQL over the counts.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "upper_case": "n_upper / greatest(n_letters, 1)",
    "distinct_words": "n_distinct / greatest(n_words, 1)",
}


def _class(values: bytes) -> np.ndarray:
    out = np.zeros(256, np.int64)
    out[list(values)] = 1
    return out


_SPACE, _SYMBOL = _class(b" \t\n\r\x0b\x0c"), _class(SYMBOLS)
_UPPER, _LETTER = _class(bytes(range(65, 91))), _class(bytes([*range(65, 91), *range(97, 123)]))
_CHARACTER = _class(bytes([*range(128), *range(192, 256)]))


def _repeated_words(words: np.ndarray) -> int:
    """Words in windows of WINDOW words that occur twice or more."""
    if len(words) <= WINDOW:
        return 0
    windows = shingle_hashes(words, WINDOW)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and lines with a word."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines)), len(lines)


def _count(texts: pa.Array) -> pa.Array:
    counts = []
    for block in text_blocks(texts):
        words = hash_words(block)
        sums = {}
        for name, kind in (("n_symbols", _SYMBOL), ("n_upper", _UPPER), ("n_letters", _LETTER), ("word_chars", _CHARACTER * (1 - _SPACE))):
            total = np.concatenate([[0], np.cumsum(kind[block.data])])
            sums[name] = total[block.offsets[1:]] - total[block.offsets[:-1]]
        own = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        lines = np.array([_repeated_lines(block.bytes_of(i)) for i in range(len(block))]).reshape(-1, 2)
        counts.append({"n_words": np.diff(words.bounds), "n_dup_lines": lines[:, 0], "n_lines": lines[:, 1],
                       "n_repeat_words": np.array([_repeated_words(x) for x in own]),
                       "n_distinct": np.array([len(np.unique(x)) for x in own]), **sums})
    columns = [pa.array(np.concatenate([c[name] for c in counts]) if counts else [], pa.int64()) for name in COUNTS]
    return pa.StructArray.from_arrays(columns, COUNTS)


def text_counts(docs: DataFrame) -> DataFrame:
    """Describe every whole ``text``: ``row`` (the input columns) and COUNTS.

    Words are runs of characters other than ASCII white space; null and empty
    texts have none. Repeats are found by 64-bit hashes of word windows. Only
    the text goes through Python.
    """
    # Said to be nondeterministic so that a filter on the counts does not make Spark count twice.
    count = F.arrow_udf(_count, ", ".join(f"{name} long" for name in COUNTS)).asNondeterministic()
    return docs.select(F.struct("*").alias("row"), count("text").alias("counts")).select("row", "counts.*")


def too_poor() -> Column:
    """The fixed rule that comes before the learned ones."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def expression(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _best_condition(table: dict, poor: np.ndarray, inside: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the highest information gain over the covered documents."""
    base = np.log2(poor[inside].mean())
    best: tuple[float, Condition | None] = (0.0, None)
    for name, values in table.items():
        order = np.argsort(values[inside], kind="stable")
        value, hit = values[inside][order], poor[inside][order]
        cuts = np.flatnonzero(value[1:] > value[:-1])
        below, total = np.cumsum(hit)[cuts], hit.sum()
        for above, hits, size in ((False, below, cuts + 1), (True, total - below, len(hit) - cuts - 1)):
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / size) - base)
            if len(gain) and gain.max() > best[0] + 1e-9:
                at = cuts[gain.argmax()]
                best = (float(gain.max()), Condition(name, above, float((value[at] + value[at + 1]) / 2)))
    return best


def _precision(rule: Rule, table: dict, poor: np.ndarray) -> float:
    """Share of poor documents among those covered, held down for small numbers."""
    inside = _covered(rule, table)
    return (poor[inside].sum() + 0.5) / (inside.sum() + 1.0)


def learn_rules(table: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.95, most: int = 12) -> list[Rule]:
    """Learn conjunctions that cover poor documents, best separated first.

    Two thirds of the documents grow the rules, every third prunes them. A rule
    is accepted if at least ``precision`` of what it covers there is poor, so
    good documents are left alone; the first that fails ends the list.
    """
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    prune = np.arange(len(poor)) % 3 == 0
    while len(rules) < most:
        grow = {k: v[left & ~prune] for k, v in table.items()}
        check = {k: v[left & prune] for k, v in table.items()}
        grow_poor, check_poor = poor[left & ~prune], poor[left & prune]
        rule: Rule = ()
        while len(rule) < 4:
            inside = _covered(rule, grow)
            if not grow_poor[inside].any() or grow_poor[inside].all():
                break
            condition = _best_condition(grow, grow_poor, inside)[1]
            if condition is None:
                break
            rule += (condition,)
        # Drop trailing conditions while that does not hurt.
        while len(rule) > 1 and _precision(rule[:-1], check, check_poor) >= _precision(rule, check, check_poor):
            rule = rule[:-1]
        if not rule or _precision(rule, check, check_poor) < precision:
            break
        rules.append(rule)
        left &= ~_covered(rule, table)
    return rules


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> list[Rule]:
    """Learn rules from labelled documents (doc_id, quality: 1 good, 0 poor).

    At most ``sample`` labelled ids are used, chosen by a hash of the id; only
    their counts reach the driver. Documents that the fixed rule rejects are
    left out. Without poor documents there are no rules.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    counts = text_counts(docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    rows = (counts.where(~too_poor()).select("row.doc_id", *[F.expr(v).alias(k) for k, v in FEATURES.items()])
            .groupBy("doc_id").agg(*[F.min(k).alias(k) for k in FEATURES])
            .join(chosen, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").toPandas())
    poor = (rows["quality"] == 0).to_numpy()
    return learn_rules({k: rows[k].to_numpy(float) for k in FEATURES}, poor) if poor.any() else []


def verdict(rules: list[Rule]) -> Column:
    """The rules as one ordered conditional: false at the first that holds, else true."""
    out = F.when(too_poor(), F.lit(False))
    for rule in rules:
        condition = rule[0].expression()
        for more in rule[1:]:
            condition &= more.expression()
        out = out.when(condition, F.lit(False))
    return out.otherwise(F.lit(True))


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return text_counts of every document with ``base_failed`` and ``kept``."""
    return text_counts(docs).withColumns({"base_failed": too_poor(), "kept": verdict(rules)})
