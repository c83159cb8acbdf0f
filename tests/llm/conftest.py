"""Rows that every text operator must take."""

import pytest


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Made-up documents: null and empty texts, only white space, repeated rows,
    a null id, an id with two texts, a very long text, and columns named like
    results."""
    long = " ".join(f"w{i % 5003}" for i in range(60_000))
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "One"), (4, "One"), (5, long), (None, "no id here at all"),
        (6, f"before it {passage} after it"), (7, f"Elsewhere\n{passage}"), (8, "Ünïcode <|endoftext|> 漢字 İK\u0130 ﬁ"), (8, "another text"),
        (9, "x" * 3000),
    ]
    return spark.createDataFrame([(i, t, 0.5, "n", 7) for i, t in rows], "doc_id long, text string, score double, N_Tokens string, fingerprint int")


@pytest.fixture(scope="session")
def no_texts(odd_texts):
    return odd_texts.where("false")
