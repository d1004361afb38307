import os

import pytest
from tokenizers import Tokenizer

from quakelight.llm.tokens import TOKENIZER_DIR_ENV_VAR, TokenizerFile, load_tokenizer
from tests.llm.corpus import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def sample_corpus(sample_fleet) -> str:
    """Return the sample corpus directory, which is shared with the fleet tables."""
    return sample_fleet


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a DataFrame from (doc_id, text) rows."""
    return lambda rows: table(list(rows), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def tokenizer(spark) -> TokenizerFile:
    return load_tokenizer(spark, "word_bpe_49k")


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes a whole text to token IDs by calling the tokenizer directly."""
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/word_bpe_49k.json"
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
