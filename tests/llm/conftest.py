import pytest

from roadtally.llm.encoding import read_tokenizer, tokenizer_file


@pytest.fixture(scope="session")
def tokenizer():
    return read_tokenizer(tokenizer_file("word_bpe_49k.json"))
