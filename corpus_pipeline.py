"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept and the folder of tables; ``run`` applies them one after the
other, writing what each returns as Parquet for the next to read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.jobs import END_OF_DOCUMENT, share_code, tokenizer_file
from accesslens.llm.neardup import drop_near_duplicates
from accesslens.llm.packing import pack_documents
from accesslens.llm.suffixes import drop_repeated_passages
from accesslens.llm.toxicity import drop_toxic
from accesslens.sources.store import TableStore


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, doesn't call toxic."""
    share_code(spark)
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    share_code(spark)
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier one has too."""
    share_code(spark)
    kept = drop_repeated_passages(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 4096."""
    share_code(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; stages' tables stay in the checkpoint folder."""
    base = f"{TableStore.for_session(spark).checkpoint_dir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        path = f"{base}/{n}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
