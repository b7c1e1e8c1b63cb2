import os

import numpy as np
import pytest

WORDS = "sun moon rain snow wind leaf tree root seed bird fish wolf deer frog newt crab clam kelp moss fern".split()


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def prose():
    """Make random prose of a given length; it is invented for the tests."""
    def make(n, seed):
        rng = np.random.default_rng(seed)
        return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))
    return make


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Invented documents with nulls, empty and long texts, repeated rows and columns that operators use inside."""
    texts = [None, "", " \n\t", "one", "Él İs ß 漢字 <|endoftext|> it's  two   spaces \x1c\x85 ", prose(30, 1), prose(30, 1),
             prose(9000, 2), "x" * 5000, "a b\na b\n\na b\n" * 9]
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "web", i, "x", 1.5) for i, t in enumerate(texts)]
    rows.append(rows[5])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string, print double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
