"""Corpus jobs over a folder of Parquet tables: each takes (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarisk.llm.alignment import align_tokenizers, byte_model_path, with_link_counts
from scholarisk.llm.byte_repeats import remove_repeated_bytes
from scholarisk.llm.decontaminate import find_items
from scholarisk.llm.embeddings import near_duplicate_vectors
from scholarisk.llm.labels import id_remainder
from scholarisk.llm.manifest import add_proofs, folded_root, siblings
from scholarisk.llm.mixing import mix_sources
from scholarisk.llm.pii import find_personal_data
from scholarisk.llm.pieces import decode_pieces, encode_pieces, model_path
from scholarisk.llm.quality import quality_scores
from scholarisk.llm.simhash import simhash_groups
from scholarisk.llm.toxicity import toxicity_scores
from scholarisk.llm.word_repeats import remove_repeated_words


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _with_decision(scores: DataFrame, held_out, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is worth training on; a quarter of the ids never trains the model."""
    held_out = id_remainder(4) == 2
    scores = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return _with_decision(scores, held_out, 0.7)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of each item that was found."""
    return find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic; a fifth of the ids never trains the model."""
    held_out = id_remainder(5) == 0
    scores = toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ~held_out)
    return _with_decision(scores, held_out, 0.5)


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occur earlier, as a digest."""
    cut = remove_repeated_bytes(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point the same way within a label."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 13-word windows of earlier documents, as a digest."""
    cut = remove_repeated_words(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in each document, with a digest of those found as written."""
    found = find_personal_data(_table(spark, folder, "documents"))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, under its source's target."""
    return mix_sources(_table(spark, folder, "documents"))


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash_groups(_table(spark, folder, "documents"))


def checked_copy(rows: DataFrame) -> DataFrame:
    """Whether each row of a copy is the one in the manifest, from its ``copy_leaf`` beside the original ``leaf``."""
    proven = add_proofs(rows, "source", "doc_id").withColumn("folded_root", folded_root(F.col("copy_leaf"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut each document, and how usual their links are."""
    aligned = align_tokenizers(_table(spark, folder, "documents"), byte_model_path(), model_path())
    digests = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return with_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", digests, "pairs", "times", "slice")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document and the text that they decode to, as digests."""
    decoded = decode_pieces(encode_pieces(_table(spark, folder, "documents"), model_path()), model_path())
    return decoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
