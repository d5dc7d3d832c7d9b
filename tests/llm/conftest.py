"""Shared fixtures for the corpus operator tests."""

import pytest
import tokenizers

from tests.llm.corpus import make_documents, make_edge_case_documents
from tickerloom.llm.tokenizer import load_encoder, tokenizer_path


@pytest.fixture(scope="session")
def odd(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def empty(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def encoder():
    return load_encoder(tokenizer_path())


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that computes reference token ids by encoding the full text with ``tokenizers``."""
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
