import pytest

# Made up for the tests: copies, near copies, repeated rows, nulls, empty and
# blank texts, a very long one, odd characters, and a column named like one
# that operators use themselves.
WORDS = [f"w{i * 7919 % 1009}" for i in range(400)]
NEAR = [*WORDS[:150], "other", *WORDS[151:300]]
ROWS = [
    (1, " ".join(WORDS[:300]), "en", "a", 5),
    (2, " ".join(WORDS[:300]), "en", "a", 5),
    (3, " ".join(NEAR), "en", "b", 5),
    (4, None, "en", "b", None),
    (5, "", None, None, 0),
    (6, " \t\n", "fr", "a", 3),
    (7, "The idiot's 42 naïve cafés  \U0001F600\x1c\x1c don't!  ", "fr", "c", 9),
    (8, "one", "fr", "c", 3),
    (8, "one", "fr", "c", 3),
    (9, "long " * 30000, "en", "a", 150000),
    (10, " ".join(["fresh", *WORDS[20:60], "end"]), "fr", None, 1),
    (None, "A lost row", None, "d", 10),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_tokens long"


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
