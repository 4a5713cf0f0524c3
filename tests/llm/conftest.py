"""Shared tokenizer fixture."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from pricewatch.llm.tokens import default_tokenizer_path


@pytest.fixture(scope="session")
def plain_ids() -> Callable[[str], list[int]]:
    """Return a reference encoder that runs ``tokenizers`` directly on the full text and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
