import pytest

#: Texts made up for the tests: null, empty, blank, short, repeated, accented, long.
LONG = " ".join(f"w{i * i % 977}" for i in range(6000))
TEXTS = [
    None, "", " \t\n ", "One", "one", "A shared line of text\nand more of its own here",
    "a SHARED line of text \n\nthe rest is here", "Élan vital\nélan vital et cætera", "same same same same same same same same same same same same",
    LONG, LONG, LONG.replace("w9 ", "changed "), "x" * 5000, "tail without end\n",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small documents with odd rows and extra columns named like inner ones."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", [None, "en", "fr"][i % 3], i, "k", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, key string, row int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
