from collections.abc import Callable
from functools import cache

import pytest
from tokenizers import Tokenizer

from voltrail.llm.queries import word_vocabulary
from voltrail.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return word_vocabulary()


@pytest.fixture(scope="session")
def plain_ids(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes the full text in a single call and appends the end token."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return cache(
        lambda text: [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
    )
