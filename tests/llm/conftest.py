import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with columns that operators must leave alone."""
    def build(rows):
        rows = [(i, text, "en", f"src{(i or 0) % 2}", len(text or ""), "x") for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words string")

    return build
