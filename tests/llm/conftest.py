import os

import pytest


@pytest.fixture
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
