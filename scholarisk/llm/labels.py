"""Training rows for text classifiers: a bounded, repeatable sample of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000_000


def id_remainder(modulus: int) -> Column:
    """CRC-32 of ``doc_id`` written as text, modulo ``modulus``: a stable split of the documents."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(modulus))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, limit: int) -> DataFrame:
    """``text, target`` of about ``limit`` labelled documents for which ``learn`` holds, or all if fewer.

    Rows are picked by a hash of their id.  Null ids, labels and texts are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & learn)
    share = min(1.0, limit / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) < int(share * _STEPS)).select(
        F.col("doc_id").alias("_labelled"), F.col(label).cast("double").alias("target"))
    return (docs.select("doc_id", "text").where("text is not null")
            .join(picked, F.col("doc_id") == F.col("_labelled")).select("text", "target"))
