import pytest

# Invented prose for the tests: texts that are null, empty, blank, repeated, long or in odd
# scripts, with a column that no operator knows and one named like a result.
TEXTS = [None, "", " \t\n", "one", "The cat sat on the mat.\nThe cat sat on the mat.", "ab " * 40,
         "Größe über alles, naïve façade", "漢字かな ▁ emoji 🙂\r\n\x00 end ", "x" * 5000 + " y",
         "word " * 3000, "12345 67890 ###", "The cat sat on the mat.\nThe cat sat on the mat."]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, [None, "en", "de"][i % 3], [None, "", "a"][i % 3], None, "kept?")
            for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
