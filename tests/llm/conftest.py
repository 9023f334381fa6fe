import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gageledger.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def sample_documents(sample_dataset) -> list[dict]:
    return pq.read_table(f"{sample_dataset}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    default_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    default_tokenizer.encode_special_tokens = True
    return default_tokenizer


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Provide `plain_ids(text)`, which encodes the full text to token IDs in a single call."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
