"""The text operators as jobs: each takes a session and a folder of tables.

``<folder>/documents.parquet`` holds ``doc_id, text``; ``pages.parquet``
``page_id, url``; ``labels.parquet`` ``doc_id, toxic``; ``embeddings.parquet``
``vec_id, embedding``; ``benchmark.parquet`` ``item_id, text``. Tokenizer files are taken from the folder that the
environment variable TOKENIZER_DIR names where the job is started.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from accesslens.llm.alignment import aligned_documents
from accesslens.llm.fingerprints import document_fingerprints
from accesslens.llm.hmm import score_texts
from accesslens.llm.lexical import ranked_documents
from accesslens.llm.multiindex import near_vectors
from accesslens.llm.neardup import near_duplicate_classes
from accesslens.llm.packing import pack_documents
from accesslens.llm.suffixes import repeated_passages
from accesslens.llm.tokens import encoding_digests, token_counts
from accesslens.llm.topk import nearest_vectors
from accesslens.llm.toxicity import toxicity_scores
from accesslens.llm.urls import Rule, judge_urls

URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]
# Id that ends a document in packed sequences.
END_OF_DOCUMENT = 2


def share_code(spark: SparkSession) -> None:
    """Let Python workers on this machine import the library from where this session did."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, *paths]))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_code(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which pass the limit of 512."""
    return token_counts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encoding_digests(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4096."""
    docs = _table(spark, folder, "documents")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies."""
    return document_fingerprints(_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(_table(spark, folder, "embeddings"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probabilities of all documents under a model trained on most of them."""
    return score_texts(_table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages leave of every document."""
    return repeated_passages(_table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    model = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    return aligned_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), model)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the ten nearest vectors of every hundredth embedding."""
    return near_vectors(_table(spark, folder, "embeddings"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
