import os

import pytest
import tokenizers

from tokenwharf.llm.tokenizer import DEFAULT_FILE, Tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer()


@pytest.fixture(scope="session")
def library_tokenizer() -> tokenizers.Tokenizer:
    """Load a reference tokenizer with the same vocabulary, using the `tokenizers` library directly."""
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
