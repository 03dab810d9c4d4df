"""Small made-up documents, odd ones among them."""

import random

import pytest


def prose(seed: int, words: int) -> str:
    """Invented text without meaning, in lines of ten words."""
    pick = random.Random(seed)
    found = ["".join(pick.choice(("ka", "lo", "mi", "ter", "on", "sa")) for _ in range(pick.randint(1, 5))) for _ in range(words)]
    return "\n".join(" ".join(found[i:i + 10]) for i in range(0, words, 10))


def odd_texts() -> list[str | None]:
    base = prose(1, 120)
    changed = base.split(" ")
    changed[7] = "CHANGED"
    return [base, base, " ".join(changed), prose(2, 60), prose(2, 60) + "\n" + prose(3, 50), None, "", " \n\t ", "one", "One",
            "żółć 東京 😀 naïve", "ab " * 3000, prose(4, 5000), "a" * 5000, prose(5, 80).upper(), "\n".join(["same line here"] * 30)]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents; extra columns bear names that operators use for their results."""
    rows = [(i, t, i, True, "x", [i]) for i, t in enumerate(odd_texts())]
    kind = "doc_id long, text string, n_words long, kept boolean, component_id string, spans array<long>"
    return spark.createDataFrame(rows, kind).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(odd_texts()))
