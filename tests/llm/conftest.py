import pytest


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: NULL and empty texts, ties, repeats, and columns named like the operators' own."""
    prose = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the quiet river bend"
    rows = [(1, prose, "en", "a"), (2, prose.replace(" ", "\n", 3), "en", "a"), (3, prose + " today", "en", "b"), (4, None, None, None),
            (5, "", "en", "a"), (6, " \t\n ", "en", None), (7, "one two", None, "a"), (7, "one two", None, "a"), (8, "ONE TWO", "en", "a"),
            (None, "text without an id but with quite a few words in it for good measure", "en", "a"), (9, "naïve café 日本 " * 3000, "fr", "a")]
    docs = spark.createDataFrame([(*r, True, "x", 0) for r in rows], "doc_id long, text string, lang string, source string, kept boolean, hash string, row int")
    return docs


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.limit(0)
