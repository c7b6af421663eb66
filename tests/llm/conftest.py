"""Shared DataFrame and tokenizer fixtures for the corpus tests."""

import os

import pytest

from kerbside.llm.tokens import Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, table, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents, with extra columns whose names collide with the operators' own."""
    return with_clashing_columns(table(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir):
    return Vocabulary.load()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that computes a document's token IDs using only ``tokenizers``."""
    tokenizer = vocabulary.tokenizer()
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
