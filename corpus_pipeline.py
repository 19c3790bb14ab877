"""Prepare a training corpus: good documents, one of each near-duplicate group, no benchmark text, no personal data, mixed.

``run`` applies the stages of ``STAGES`` to the ``documents`` table.  Every stage
is written to the shared checkpoint folder and read again, so a lost executor or
a failed stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarisk.llm.decontaminate import drop_contaminated
from scholarisk.llm.labels import id_remainder
from scholarisk.llm.mixing import mixed_documents
from scholarisk.llm.pii import mask_personal_data
from scholarisk.llm.quality import keep_good_documents
from scholarisk.llm.simhash import keep_one_of_each_group
from scholarisk.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"), id_remainder(4) != 2)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask e-mail and IP addresses, card and phone numbers."""
    return mask_personal_data(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_of_benchmarks),
    ("personal_data", without_personal_data),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
