"""Shared fixtures for the corpus operator tests."""

import pytest
from tokenizers import Tokenizer

from farefence.llm import jobs
from farefence.llm.tokenizing import TextEncoder, vocabulary_path


@pytest.fixture(scope="session")
def encoder() -> TextEncoder:
    return jobs.standard_encoder()


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that gets token IDs directly from ``tokenizers`` and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.TOKENIZER_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        jobs.END_ID,
    ]
