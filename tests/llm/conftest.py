"""Made-up documents with odd rows: nulls, blanks, repeats, a very long text, and columns whose names could clash."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, source string, slot string, _words string, n string, code string"


def texts() -> list[str | None]:
    """Invented words; some texts repeat others, exactly or with small changes."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abdeilnorstuéß", k=draw.randint(2, 9))) for _ in range(400)]
    made = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 300))) for _ in range(60)]
    long = " ".join(draw.choices(vocabulary, k=30_000))
    near = [long + f" tail{i}" for i in range(6)]
    return [None, "", " \n\t ", "One", "it's they'll 12 'tis", *made, *made[:9], long, *near, "a\n\nb c\n a\nb c", "x " * 90]


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, t, (None, "a", "b", "b")[i % 4], "1", "2", "3", "4") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, (None, "no id", "c", None, None, None, None), rows[7]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def ranks():
    from pageloom.llm import jobs

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    return jobs.ranks()
