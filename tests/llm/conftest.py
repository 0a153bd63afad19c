"""Small made-up documents with odd rows, for the tests of text operators."""

from __future__ import annotations

import random

import pytest

ROWS = "doc_id long, text string, lang string, source string, n_chars long, digest string, length long"


def made_up_texts() -> list[str | None]:
    """Repeated, nearly equal, empty, null and very long texts; all made up."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice(["th", "an", "re", "ou", "é", "ing", "x"]) for _ in range(draw.randint(1, 4)))
    texts: list[str | None] = [None, "", " \n\t ", "one", "two words", None, ""]
    for _ in range(12):
        text = " ".join(word() for _ in range(draw.randint(30, 300)))
        texts += [text, text, text.replace(" ", "  ", 3), text.upper()]
        words = text.split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += ["long " * 40_000, "y" * 150_000, "7 " * 30_000, "日本語 текст 👍🏽 ok ok\x1cok", "line\nline\nline\nother"]
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with two more columns, named like columns that operators make."""
    rows = [(i, text, None if i % 7 == 0 else "en", None, None, "extra", i) for i, text in texts.items()]
    return spark.createDataFrame(rows, ROWS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ROWS)
