"""Clean, deduplicate, mix and encode a corpus, stage by stage.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the
``documents`` table, and returns what it keeps in the same columns; the last
returns token ids. ``run`` stores every stage's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import byte_bpe, mixing, near_duplicates, quality_rules, repeated_passages
from reelstats.llm.queries import default_ranks, read
from reelstats.llm.storage import stored

_BATCH, _DEFAULT = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"


def small_batches(spark: SparkSession) -> None:
    """Pass 1,000 texts at a time to Python, unless the session has a number of its own.

    An executor holds a batch several times, and memory that it once took for
    one stage stays taken in the next. The setting stays with the session, as
    results are computed after a stage returns.
    """
    if spark.conf.get(_BATCH, _DEFAULT) == _DEFAULT:
        spark.conf.set(_BATCH, "1000")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    small_batches(spark)
    rules = quality_rules.fit_quality_rules(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return quality_rules.judge_quality(docs, rules).where("kept").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    small_batches(spark)
    return near_duplicates.keep_one_of_each(docs, shingle_words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that occur more than once."""
    small_batches(spark)
    cut = repeated_passages.cut_repeated_words(docs, words=50)
    return cut.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that sources come near their target weights, some twice."""
    sized = docs.select(F.struct("*").alias("doc"), "source", mixing.word_count("text").alias("size"))
    return (mixing.mix_sources(sized).where("copies > 0")
            .select("row.doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc.*"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts to token ids."""
    small_batches(spark)
    coded = byte_bpe.encode_texts(docs, default_ranks())
    return coded.select("row.doc_id", "row.source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_distinct),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name}")
    return docs
