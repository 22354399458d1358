import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def words():
    """Made-up words for made-up texts."""
    rng = random.Random(7)
    return ["".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9))) for _ in range(3000)]


@pytest.fixture
def prose(words):
    """A function that makes up a text of n words."""
    rng = random.Random(11)
    return lambda n: " ".join(rng.choice(words) for _ in range(n))
