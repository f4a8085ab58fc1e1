import os

import pytest

from accesslens.llm.jobs import share_code, tokenizer_file


@pytest.fixture(autouse=True)
def _workers_find_the_library(spark):
    share_code(spark)


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Made-up texts with nulls, repeats, odd white space, special strings and one very long word."""
    return [
        None, "", " ", "a", "a", "  two  spaces\n\n and lines ", "it's 'S we'LL", "Σας ΟΔΟΣ İx e\u0301",
        "x<|endoftext|> y <|startoftext|>", "a\x1cb\x1d c", "\u00a0no\u2003break", "日本語🙂", "12345 a1b2",
        "!?--==", "ab" * 20_000, "word " * 3_000, "the end.",
    ]


@pytest.fixture
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with a null id, a repeated row and columns that only clash by name."""
    rows = [(n if n else None, t, "x", float(n)) for n, t in enumerate(odd_texts)] + [(3, "a", "x", 3.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, score double")
