"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then near-duplicates, then documents that hold benchmark passages. Personal values
in the rest become pseudonyms, and what is left is tokenised and packed. Each stage is written as Parquet
and read again before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.llm.components import settle
from cardwatch.llm.decontamination import remove_contaminated
from cardwatch.llm.near_duplicates import keep_one_of_each
from cardwatch.llm.packing import pack_documents, word_tokenizer
from cardwatch.llm.pseudonyms import pseudonymise, secret_key
from cardwatch.llm.toxicity import learnt_toxicity, remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled documents, does not reject."""
    return remove_toxic(docs, learnt_toxicity(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal values."""
    return pseudonymise(docs, secret_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, placed in training sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", hide_personal_values),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
