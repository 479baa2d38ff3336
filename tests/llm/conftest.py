import random

import pytest

# Made-up syllables for made-up texts.
SYLLABLES = "ba ce di fo gu la me ni po ru sta tre vi wo zu".split()


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts():
    """(doc_id, text) rows made up for the tests: copies, near copies, empty, missing and very long texts."""
    rng = random.Random(7)
    plain = [made_up_text(rng, rng.randint(1, 80)) for _ in range(60)]
    texts = plain + plain[:15] + plain[:5] + [t + " zu" for t in plain[20:40]]
    texts += ["", None, " \n ", None, "Ça été naïve ÉCOLE", "A b\x0bC", made_up_text(rng, 70_000), "x" * 200_000]
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [(None, "no id"), (None, plain[0]), rows[3], rows[3]]


@pytest.fixture()
def documents(spark, odd_texts):
    """The texts with extra columns whose names the operators use themselves."""
    rows = [(i, t, "a", 1, "x", "b", "c") for i, t in odd_texts]
    columns = "doc_id bigint, text string, id string, found int, digest string, no_text string, row string"
    return spark.createDataFrame(rows, columns).repartition(5)


@pytest.fixture()
def no_documents(documents):
    return documents.where("false")
