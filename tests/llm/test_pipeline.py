"""The whole preparation of a corpus on made-up documents: good and poor ones, copies, nulls and repeated rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline

DOCUMENTS, LABELS = "doc_id long, text string, lang string, source string, n_chars long", "doc_id long, quality int, toxic int"


def made() -> tuple[list[tuple], list[tuple]]:
    """Good texts are sentences of invented words, poor ones are runs of symbols and capitals."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abdeilnorstu", k=draw.randint(2, 9))) for _ in range(500)]
    good = [" ".join(draw.choices(words, k=80)) + "." for _ in range(120)]
    poor = [" ".join(draw.choices(["$$$", "WIN", "###", "BUY", "|||", "NOW"], k=40)) for _ in range(60)]
    texts = [*good, *poor]
    rows = [(i, t, "en", (None, "a", "b")[i % 3], len(t)) for i, t in enumerate(texts)]
    odd = [(900, good[0], "en", "a", None), (901, None, None, None, None), (902, "", "en", "a", 0), (None, good[1], None, "b", 1), rows[2]]
    return rows + odd, [(i, int(i < len(good)), 0) for i in range(len(texts))]


@pytest.fixture()
def stages(spark, scratch):
    """Run all stages over some rows and return what each one keeps."""

    def run(documents: list[tuple], labels: list[tuple]) -> dict[str, list]:
        spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(labels, LABELS).write.parquet(f"{scratch}/labels.parquet")
        docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.stored(stage(spark, docs, scratch), name)
            kept[name] = docs.collect()
            assert name == "token_ids" or docs.columns == corpus_pipeline.COLUMNS
        return kept

    return run


def test_good_documents_stay_once_and_poor_ones_go(stages, ranks):
    documents, labels = made()
    kept = stages(documents, labels)
    good = {d[1] for d in documents[:120]}
    assert {r["text"] for r in kept["quality_rules"]} == good
    single = [r["text"] for r in kept["near_duplicates"]]
    assert len(single) == len(set(single)) and set(single) == good
    assert {r["text"] for r in kept["source_mix"]} <= good
    tokens = {v: k for k, v in ranks.items()}
    decoded = sorted(b"".join(tokens[i] for i in np.frombuffer(r["ids"], "<u4").tolist()).decode() for r in kept["token_ids"])
    assert decoded == sorted(r["text"] for r in kept["source_mix"])


def test_empty_tables_pass_all_stages(stages, ranks):
    assert all(rows == [] for rows in stages([], []).values())
