"""Toxicity by a weighted grammar of clauses.

Small transducers tag the words of a clause as insult, threat, target, negation
or reported speech. Composed, they read a clause to one pattern: an attack,
plain or aimed at someone, and whether it is negated or only reported. The
insult lexicon and the weight of each pattern are learned from labels, so a
language or spelling that the fixed word lists lack is still found. A text's
score combines its clauses: the chance that at least one of them is toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish, by what they do in a clause.
# Threats are terms: words, and stems with a star where no harmless word shares them.
THREATS = frozenset("""kill kill* hurt hurt* destroy destroys destroyed destroying murde* slaug* stab stabs stabbed stabbing
                    töte töte* schlage schlagen schlägt erschlage erschlagen ermor* umbri* zerstöre zerstören zerstört
                    tue tues tuer tuez tuer* frapp* assas* égorg*
                    mato mata matan maté matar matar* golpe* asesi*""".split())
# Targets that are always objects, so that they may stand before the threat.
OBJECTS = frozenset("dich euch ihn te".split())
TARGETS = OBJECTS | frozenset("you your he him she her they them du dein ihr sie tu toi vous ton usted tú ustedes".split())
NEGATIONS = frozenset("not never no isn aren nicht kein keine nie ne pas jamais nunca".split())
REPORTS = frozenset("said says wrote called quoted sagte schrieb nannte dit écrit dijo escribió llamó".split())

# Pattern of a clause -> share of toxic texts expected before any is seen.
PATTERNS = {"attack": 0.9, "aimed": 0.95, "negated": 0.4, "reported": 0.4, "threat": 0.8}
# An expectation counts as much as this many labelled texts.
_TRUST = 2.0
# Words longer than a stem are also known by it.
_STEMS = (4, 5)
_WORDS = re.compile(r"\w+")
_CLAUSES = re.compile(r"[.!?;:\n]+")


def _terms(word: str) -> Iterator[str]:
    yield word
    for size in _STEMS:
        if len(word) > size:
            yield word[:size] + "*"


def _read_clause(words: list[str], insults: frozenset[str]) -> set[str]:
    """Run the composed transducers over a clause; return the patterns it ends in."""
    found, aimed, negated, reported = set(), False, 0, False
    # A threat needs someone to suffer it: a target after it, or an object before it.
    object_before = threat = threatened = False
    for before, word in zip(["", *words], words):
        if word in NEGATIONS:
            negated = 3
        elif word in REPORTS:
            reported = True
        elif word in TARGETS:
            aimed = True
            threatened |= threat
            object_before |= word in OBJECTS
        elif any(t in insults for t in _terms(word)):
            found.add("reported" if reported else "negated" if negated else "attack")
        elif not THREATS.isdisjoint(_terms(word)):
            threat = True
            # French "vous" is an object before any form but its own.
            threatened |= object_before or before == "vous" and not word.endswith("ez")
        negated = max(0, negated - (word not in NEGATIONS))
    if aimed and "attack" in found:
        found = found - {"attack"} | {"aimed"}
    if threatened and not reported:
        found.add("threat")
    return found


def _patterns(text: str | None, insults: frozenset[str]) -> Counter:
    """How many clauses of a text match each pattern."""
    text = (text or "").lower()
    seen = set(_WORDS.findall(text))
    if not any(t in insults or t in THREATS for w in seen for t in _terms(w)):
        return Counter()
    return Counter(p for clause in _CLAUSES.split(text) for p in _read_clause(_WORDS.findall(clause), insults))


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The uses of every term: a word with the one before it, a stem with the word it begins."""
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
            words = _WORDS.findall((text.as_py() or "").lower())
            uses = list({(t, before if t == word else word) for before, word in zip(["", *words], words) for t in _terms(word)})
            yield pa.RecordBatch.from_arrays([pa.array([u[0] for u in uses], pa.string()), pa.array([u[1] for u in uses], pa.string()),
                                              pa.array([toxic.as_py()] * len(uses), pa.int32())], ["term", "use", "toxic"])


def _sample(docs: DataFrame, labels: DataFrame, each: int) -> DataFrame:
    """Texts of at most ``each`` labelled ids per label, chosen by a hash of the id."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = (labels.where("toxic = 1").orderBy(*order).limit(each)
              .unionByName(labels.where("toxic = 0").orderBy(*order).limit(each)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def learn_grammar(docs: DataFrame, labels: DataFrame, each: int = 2000, lexicon: int = 5000) -> tuple[frozenset[str], dict[str, float]]:
    """Learn the insult lexicon and the weight of each clause pattern.

    ``labels`` has doc_id and toxic (0 or 1); at most ``each`` ids of either
    label are read. A term enters the lexicon, of at most ``lexicon`` terms, if
    nine in ten of its uses are in toxic texts and chance does not explain
    that. A use counts once, so copies of a text add nothing.
    Without toxic labels the lexicon is empty.
    """
    sample = _sample(docs, labels, each)
    totals = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    if not 0 < share < 1:
        return frozenset(), dict(PATTERNS)
    uses = (sample.mapInArrow(_uses, "term string, use string, toxic int").distinct()
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")))
    # Log likelihood of the counts against the overall share of toxic texts.
    seen = F.col("toxic") + F.col("other")
    surprise = 2 * (F.col("toxic") * F.log(F.col("toxic") / (seen * share))
                    + F.when(F.col("other") > 0, F.col("other") * F.log(F.col("other") / (seen * (1 - share)))).otherwise(0.0))
    terms = (uses.where("toxic > 0").withColumn("surprise", surprise)
             .where((F.col("surprise") > 24) & (F.col("toxic") * (1 - share) > 9 * F.col("other") * share))
             .orderBy(F.desc("surprise"), "term").limit(lexicon))
    insults = frozenset(r.term for r in terms.collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(p, toxic.as_py()) for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True)
                    for found in [_patterns(text.as_py(), insults)] if len(found) == 1 for p in found]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int32())],
                                             ["pattern", "toxic"])
    # Texts with one pattern alone tell what it is worth.
    weights = dict(PATTERNS)
    for row in sample.mapInArrow(run, "pattern string, toxic int").groupBy("pattern").agg(
            F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect():
        weights[row.pattern] = (row.toxic + _TRUST * PATTERNS[row.pattern]) / (row.n + _TRUST)
    return insults, weights


def score_toxicity(docs: DataFrame, insults: frozenset[str], weights: dict[str, float]) -> DataFrame:
    """Add ``score``, from 0 to 1, to every row, read from its whole ``text``.

    Returns ``row`` (the input columns as a struct) and ``score``. A text
    without a matching clause, null and empty ones included, scores 0.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    schema = rows.select("row").schema.add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                found = _patterns(text.as_py(), insults)
                scores.append(1.0 - math.prod((1.0 - weights[p]) ** n for p, n in found.items()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], ["row", "score"])
    return rows.mapInArrow(run, schema)
