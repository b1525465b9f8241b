"""Batch inference with a fixed convolutional network over tables of grey images.

The network comes as a table with a row per unit. Its layers are convolutions, each with ReLU and 2 x 2 maximum
pooling, and a dense layer at the end. Images flow through NumPy products in Arrow batches on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.operators.vectors import MAX_WEIGHT_VALUES
from pageloom.session import ship_package

#: Images that one matrix product takes.
IMAGES = 32


def load_layers(weights: DataFrame, names: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(weights, bias) of the named layers, a row per unit in unit order, after a check of the network's size."""
    rows = weights.where(F.col("layer").isin(*names)).select("layer", "unit", "weights", "bias").dropDuplicates(["layer", "unit"])
    size = rows.agg(F.sum(F.size("weights"))).first()[0] or 0
    if size > MAX_WEIGHT_VALUES:
        raise ValueError(f"network has {size} weights; too large to broadcast")
    units = sorted(rows.collect(), key=lambda r: r["unit"])
    layers = [[r for r in units if r["layer"] == name] for name in names]
    if not all(layers):
        raise ValueError(f"the weights table lacks one of the layers {', '.join(names)}")
    return [tuple(np.array([r[c] for r in layer], np.float32) for c in ("weights", "bias")) for layer in layers]


def convolve(images: np.ndarray, weights: np.ndarray, bias: np.ndarray, side: int = 5) -> np.ndarray:
    """Same-size convolution of images (n, rows, columns, channels) with ReLU; pixels outside an image count as zero.

    weights has a row per output channel: its side x side kernel by row, column and input channel.
    """
    n, height, width, channels = images.shape
    edge = side // 2
    padded = np.pad(images, ((0, 0), (edge, side - 1 - edge), (edge, side - 1 - edge), (0, 0)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, (side, side), axis=(1, 2))
    windows = windows.transpose(0, 1, 2, 4, 5, 3).reshape(n * height * width, side * side * channels)
    return np.maximum(windows @ weights.T + bias, 0).reshape(n, height, width, len(weights))


def pool(images: np.ndarray) -> np.ndarray:
    """The maximum of every separate 2 x 2 block; an odd last row or column is left out."""
    n, height, width, channels = images.shape
    blocks = images[:, : height // 2 * 2, : width // 2 * 2].reshape(n, height // 2, 2, width // 2, 2, channels)
    return blocks.max(axis=(2, 4))


def infer(pixels: np.ndarray, layers: Sequence[tuple[np.ndarray, np.ndarray]], shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """(embedding, logits) of images given as rows of pixels: the last convolution's pooled values, then the dense layer."""
    images = pixels.reshape(len(pixels), *shape, 1)
    for weights, bias in layers[:-1]:
        images = pool(convolve(images, weights, bias))
    embedding = images.reshape(len(pixels), -1)
    weights, bias = layers[-1]
    return embedding, embedding @ weights.T + bias


def conv_inference(
    images: DataFrame, weights: DataFrame, names: Sequence[str] = ("conv1", "conv2", "logits"), shape: tuple[int, int] = (28, 28)
) -> DataFrame:
    """Add embedding and logits to images, whose pixels are rows of shape; the last of the named layers is dense."""
    spark = images.sparkSession
    ship_package(spark)
    network = spark.sparkContext.broadcast(load_layers(weights, names))
    others = [c for c in images.columns if c != "pixels"]
    added = [T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("embedding", "logits")]

    def lists(values: np.ndarray) -> pa.Array:
        flat = pa.array(values.astype(np.float64).ravel())
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, IMAGES):
                part = batch.slice(start, IMAGES)
                pixels = part.column(len(others)).flatten().to_numpy(zero_copy_only=False).astype(np.float32)
                found = infer(pixels.reshape(part.num_rows, -1), network.value, shape)
                columns = [*part.columns[:-1], *map(lists, found)]
                yield pa.RecordBatch.from_arrays(columns, names=[*others, "embedding", "logits"])

    schema = T.StructType([*(images.schema[c] for c in others), *added])
    return images.select(*others, "pixels").mapInArrow(run, schema)
