"""Jobs over a folder of tables, with production parameters.

Each takes ``(spark, folder)`` and reads ``documents``, ``labels`` or
``embeddings`` from Parquet tables of these names in the folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (byte_bpe, centroids, licenses, mixing, near_duplicates, near_vectors, packing, quality_rules,
                           repeated_passages, token_counts, toxicity, vector_codes)
from reelstats.llm.storage import stored
from reelstats.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def default_ranks() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its repeated 400-byte strings."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs, 400).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def tokens_round_trip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token ids of each document and the text they decode to, as counts and hashes."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_texts(docs, ranks or default_ranks(), decode=True)
    return coded.select("row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = read(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix_sources(stored(docs, "sizes"), weights=(3, 1, 2), share=1.5, limit=2)
    return mixed.select("row.doc_id", "row.size", "source_size", "target", (F.col("copies") * F.col("row.size")).alias("taken"), "row.source")


def token_count(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Greedy word pieces of each document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary or default_ranks()).select("row.doc_id", "n_words", "n_pieces")


def quality_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether the quality rules keep it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    rules = quality_rules.fit_quality_rules(docs, read(spark, folder, "labels"))
    return quality_rules.judge_quality(docs, rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select("row.doc_id", "line_no", "license", "saved", "block")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    found = near_duplicates.near_duplicates(read(spark, folder, "documents"), shingle_words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors.near_vectors(read(spark, folder, "embeddings"), 0.9)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labels."""
    docs, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    grammar = toxicity.learn_grammar(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, *grammar).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    packed = packing.pack_documents(read(spark, folder, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_codes_by_part(spark: SparkSession, folder: str) -> DataFrame:
    """Four codes for each embedding, and what they lose."""
    coded, books = vector_codes.compress_vectors(read(spark, folder, "embeddings"))
    coded = stored(coded.select("row.vec_id", "row.label", "codes", "error"), "vector_codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, coded.label.eqNullSafe(errors.of)).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 40 centroids to each embedding."""
    grouped, centres = centroids.cluster_vectors(read(spark, folder, "embeddings"))
    grouped = stored(grouped.select("row.vec_id", "cluster", "distance"), "vector_clusters")
    # One row for each of the 40 centroids at most.
    sums = {r.cluster: r.n for r in grouped.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    about = spark.createDataFrame([(c, n, sum(sums.values()), digests[c]) for c, n in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return grouped.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
