"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from tests.support import LARGE_TABLE_SETTINGS, settings
from wardsift.llm.tokens.encoding import Encoder, get_tokenizer_path


@pytest.fixture
def as_if_large(spark):
    """Configure Spark so that small tables exercise the large-table code paths."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def encoder():
    """Return an encoder for the default tokenizer, with EOS token ID 0."""
    return Encoder.from_file(get_tokenizer_path())


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference function that encodes a full text with `tokenizers` and appends EOS."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
