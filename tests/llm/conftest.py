import pytest
from tokenizers import Tokenizer

from playmart.llm.vocabulary import default_tokenizer


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())
