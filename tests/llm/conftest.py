"""One local session for the language-model operators."""

from __future__ import annotations

import pytest

from rostrum.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="rostrum-llm-tests")
    session.sparkContext.setLogLevel("ERROR")
    return session


WORDS = "river stone cloud winter garden letter music yellow engine silver market window paper summer bridge".split()


def sentence(seed: int, words: int = 30) -> str:
    """Made-up prose that depends on the seed only."""
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i) % len(WORDS)] + "s" * ((seed + i) % 3) for i in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Copies, near copies, null and empty values, a long text, a repeated row and extra columns."""
    rows = [(i, sentence(i), "en", f"s{i % 3}") for i in range(40)]
    rows += [(100 + i, sentence(3), "en", "s0") for i in range(20)]
    rows += [(200, None, None, None), (201, "", "en", None), (202, " \n\t ", "en", "s1"), (203, "one", "en", "s1")]
    rows += [(204, sentence(5, 60_000), "en", "s2"), (204, sentence(5, 60_000), "en", "s2"), (None, sentence(3), "en", "s0")]
    rows += [(205, "|||| $$$$ 1234", None, "s1"), (206, "é ß </s> <|endoftext|>  two  spaces \n\n end ", "fr", "s2")]
    schema = "doc_id long, text string, lang string, source string, size int, row string, key double"
    return spark.createDataFrame([(*r, 1, "x", None) for r in rows], schema)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
