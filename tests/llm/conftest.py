"""Fixtures that load the same tokenizer with parcelyard and with the reference `tokenizers` library."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from parcelyard.llm import queries


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="session")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
