import pytest

#: Texts made up for the tests: null, empty, white space only, short, repeated and long ones.
ODD = [
    (None, "a row without an id"), (1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "tie tie tie"), (5, "tie tie tie"),
    (6, "Éa\u00a0b 中文 \U0001f600 <|endoftext|> it's"), (7, "x" * 40_000), (8, "ab " * 9_000),
]


@pytest.fixture()
def odd_docs(spark):
    """Odd rows with an extra column whose name the operators use themselves."""
    rows = [(i, text, n, "mine") for n, (i, text) in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, row int, doc string")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("false")
