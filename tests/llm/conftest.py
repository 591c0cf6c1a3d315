import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Path to the public tokenizer files. Skips the test if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
