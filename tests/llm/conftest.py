import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a public tokenizer file."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
