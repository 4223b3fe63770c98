"""Shared fixtures for the corpus operator tests."""

import pytest

from gridform.llm.jobs import TOKENIZER
from gridform.llm.tokens import Encoder, resolve_tokenizer_path
from gridform.runtime import checkpoint
from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_docs(spark):
    return checkpoint(made_up.make_edge_case_documents(spark))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("doc_id = 99")


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder.from_file(spark, resolve_tokenizer_path(TOKENIZER), end_id=2)
