"""The corpus pipeline: from landed documents to token ids, one stage after another.

Every stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes each result
as Parquet in the shared checkpoint folder and reads it back for the next stage, so a
failed stage can be repeated without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientela.llm.common import read_documents, staged
from clientela.llm.decontamination import drop_contaminated
from clientela.llm.near_duplicates import keep_one_per_group
from clientela.llm.piece_codec import encode_and_decode
from clientela.llm.quality_rules import keep_good_documents
from clientela.llm.secret_scan import redact_secrets


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the landed benchmark."""
    return drop_contaminated(docs, read_documents(spark, folder, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return redact_secrets(docs)


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return encode_and_decode(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents landed in ``folder``; an empty table runs through as well."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
