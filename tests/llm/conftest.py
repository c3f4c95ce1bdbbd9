import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.queries import TOKENIZER
from tallyhouse.llm.tokens import Encoding


@pytest.fixture(scope="session")
def encoding() -> Encoding:
    return Encoding.load(TOKENIZER, end_id=1)


@pytest.fixture(scope="session")
def token_ids(encoding):
    """Return a reference encoder that tokenizes a full text directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_str(encoding.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
