import pytest

# Invented texts for the edge cases that every operator must take.
ODD_TEXTS = [None, "", " \n\t ", "!!! ...", "The cat sat on the mat.", "The cat sat on the mat.", "word " * 30_000, "x" * 70_000, "Ünï çödé 日本語 😀"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, NULL metadata, and columns named like those that operators add."""
    rows = [(i, text, None if i % 3 else "en", None if i % 2 else f"src{i}", None, "kept") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
