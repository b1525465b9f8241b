"""Convolutional inference, tables stored by key, and a caller's own SQL functions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pageloom.operators import convolution
from pageloom.plans import corpus_store, digits
from pageloom.plans import common as C


def plain_layer(image, weights, bias):
    """One convolution with ReLU and pooling by its definition, value by value."""
    height, width, channels = image.shape
    out = np.zeros((height, width, len(weights)))
    for r, c, u in np.ndindex(out.shape):
        total = bias[u]
        for i, j, k in np.ndindex(5, 5, channels):
            y, x = r + i - 2, c + j - 2
            if 0 <= y < height and 0 <= x < width:
                total += weights[u][(i * 5 + j) * channels + k] * image[y, x, k]
        out[r, c, u] = max(0.0, total)
    return np.array([[out[r : r + 2, c : c + 2].max((0, 1)) for c in range(0, width - 1, 2)] for r in range(0, height - 1, 2)])


def test_convolution_equals_a_plain_loop(spark):
    rng = np.random.default_rng(4)
    pixels = rng.random((3, 8, 4))
    conv1, conv2, dense = rng.normal(size=(3, 25)), rng.normal(size=(2, 75)), rng.normal(size=(4, 4))
    bias = [rng.normal(size=n) for n in (3, 2, 4)]
    names = ("first", "second", "last")
    rows = [(n, u, w[u].tolist(), float(b[u])) for n, w, b in zip(names, (conv1, conv2, dense), bias) for u in range(len(w))]
    network = spark.createDataFrame(rows[::-1] + rows[:1], "layer string, unit int, weights array<float>, bias float")
    images = spark.createDataFrame([(i, p.ravel().tolist()) for i, p in enumerate(pixels)], "digit_id long, pixels array<float>")
    got = {r["digit_id"]: r for r in convolution.conv_inference(images, network, names, (8, 4)).collect()}
    for i, image in enumerate(pixels):
        embedding = plain_layer(plain_layer(image[:, :, None], conv1, bias[0]), conv2, bias[1]).ravel()
        np.testing.assert_allclose(got[i]["embedding"], embedding, rtol=1e-4, atol=1e-4)
        np.testing.assert_allclose(got[i]["logits"], dense @ embedding + bias[2], rtol=1e-4, atol=1e-4)
    with pytest.raises(ValueError, match="lacks one of the layers"):
        convolution.conv_inference(images, network, ("first", "none"), (8, 4))


def test_every_valid_digit_gets_an_embedding(spark, data_root):
    got = digits.digit_conv_inference(spark, f"{data_root}/sf0.001")
    sizes = got.select("digit_id", F.size("embedding"), F.size("logits")).collect()
    valid = digits.digit_forward_pass(spark, f"{data_root}/sf0.001").select("digit_id").collect()
    assert sorted(r[0] for r in sizes) == sorted(r[0] for r in valid) and {tuple(r[1:]) for r in sizes} == {(3136, 10)}


def test_stored_corpus_joins_without_a_shuffle(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    written = corpus_store.store_corpus(spark, folder, f"{scratch}/corpus", 4)
    records, labels = corpus_store.open_corpus(spark, f"{scratch}/corpus", 4)
    for stored, source, again in zip(written, (C.current_records(spark, folder), C.deduped_labels(spark, folder)), (records, labels)):
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, source.collect())) == sorted(map(repr, again.collect()))
    plan = corpus_store.join_in_place(records, labels)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]
    got = corpus_store.labelled_corpus_store(spark, folder, 4)
    want = C.current_records(spark, folder).join(C.deduped_labels(spark, folder), "id", "left").select("id", "label")
    assert sorted(map(repr, got.select("id", "label").collect())) == sorted(map(repr, want.collect()))
    held = records.select("id", F.regexp_extract(F.input_file_name(), r"_(\d{5})\.c\d+", 1).cast("int").alias("file"))
    assert {tuple(r) for r in got.select("id", "part").collect()} == {tuple(r) for r in held.collect()}
