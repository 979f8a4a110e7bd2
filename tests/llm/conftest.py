import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table of ids and texts, or of whole rows."""

    def build(rows):
        full = [r if len(r) == 5 else (r[0], r[1], "en", f"s{i % 3}", len(r[1] or "")) for i, r in enumerate(rows)]
        return spark.createDataFrame(full, COLUMNS)

    return build


#: Rows made up for the tests: no text, no id, no words, ties, repeats and a very long text.
ODD = [
    (1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one two three"), (5, "one two three"), (None, "lost words here"),
    (7, "12 34 !!"), (8, "word " * 30_000), (9, "é ü ñ <|endoftext|> x y"), (10, "a" * 5000), (11, None),
]
