"""Token files in training order: fixed-stride shards that are read from front to back and resumed anywhere.

A sequence is one document's token ids and an end mark. Every sequence gets a global slot: its place in the input
goes through a keyed Feistel permutation of the next power of four, repeated until the result lies within
the number of sequences (cycle walking). So the order is random but fixed by the key, nothing is sorted to find it,
and a slot can be computed for any place alone. Ranges of slots go to one task each, which writes its sequences back to
back as rows of equal length.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pageloom.llm.files import file_system
from pageloom.llm.text import stored
from pageloom.session import ship_package

#: The usual split rule of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 4
#: Files whose row counts are sent to every task.
MOST_FILES = 1_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit words."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(places: np.ndarray, n: int, key: int) -> np.ndarray:
    """Slots of places 0 .. n-1: a permutation of them that key decides."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    x, walking = places.astype(np.uint64), np.arange(len(places))
    while len(walking):
        left, right = x[walking] >> half, x[walking] & low
        for k in range(ROUNDS):
            left, right = right, left ^ (_mix(right + _mix(np.array([key * ROUNDS + k], np.uint64))) & low)
        x[walking] = (left << half) | right
        walking = walking[x[walking] >= n]
    return x.astype(np.int64)


def with_slots(docs: DataFrame, key: int) -> tuple[DataFrame, int]:
    """Add the column slot to docs and count its rows. A place is a file's offset plus the row's number in the file, so
    it doesn't depend on how files are split; docs that aren't read from Parquet files are written first."""
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:
        return with_slots(stored(docs, "sequences"), key)
    files = placed.groupBy("file").count().orderBy("file").limit(MOST_FILES + 1).collect()
    if len(files) > MOST_FILES:
        raise ValueError("too many files; write the documents to fewer ones first")
    ends = np.cumsum([f["count"] for f in files], dtype=np.int64).tolist()
    offsets = docs.sparkSession.createDataFrame(
        [(f["file"], end - f["count"]) for f, end in zip(files, ends)], "file string, offset long"
    )
    n = ends[-1] if ends else 0

    @F.arrow_udf("long")
    def slot(places: pa.Array) -> pa.Array:
        return pa.array(permuted(places.to_numpy(zero_copy_only=False), n, key))

    joined = placed.join(F.broadcast(offsets), "file")
    return joined.withColumn("slot", slot(F.col("offset") + F.col("row"))).drop("file", "row", "offset"), n


def write_token_shards(
    docs: DataFrame, ranks: dict[bytes, int], folder: str, key: int = 1, row_tokens: int = 1024, shard_sequences: int = 4096
) -> DataFrame:
    """Write the tokens of all docs (doc_id, text) under folder and list where each sequence lies.

    Shard k, the file shard-<k>.bin, holds the sequences of slots k * shard_sequences and on: unsigned 16-bit ids (32-bit
    for larger vocabularies), an end mark (the first free id) after each sequence, and end marks up to a full row of
    row_tokens. Returns doc_id, slot, shard, start (the first token's place in the shard) and n_tokens. Null and empty texts
    are sequences of the mark alone; repeated rows are sequences of their own. A file appears only when it's whole, and a task
    that runs again writes the same one.
    """
    ship_package(docs.sparkSession)
    slotted, n = with_slots(docs.select("doc_id", "text"), key)
    end = max(ranks.values()) + 1
    kind = "<u2" if end < 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = file_system(folder)
        system.create_dir(inner, recursive=True)
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        out, shard, at, part = None, None, 0, ""

        def finish() -> None:
            if out:
                out.write(np.full(-at % row_tokens, end, kind).tobytes())
                out.close()
                system.move(part, f"{inner}/shard-{shard:08d}.bin")

        for batch in batches:
            starts, counts = [], []
            for number, text in zip(batch.column("shard").to_pylist(), batch.column("text")):
                if number != shard:
                    finish()
                    shard, at, part = number, 0, f"{inner}/part-{uuid.uuid4().hex}"
                    out = system.open_output_stream(part)
                ids = np.array([*encoding.encode_ordinary(text.as_py() or ""), end], kind)
                out.write(ids.tobytes())
                starts.append(at)
                counts.append(len(ids) - 1)
                at += len(ids)
            columns = [batch.column(c) for c in ("doc_id", "slot", "shard")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(starts, pa.int64()), pa.array(counts, pa.int64())], names=names)
        finish()

    names = ["doc_id", "slot", "shard", "start", "n_tokens"]
    shard = F.floor(F.col("slot") / shard_sequences).cast("int")
    ranges = slotted.withColumn("shard", shard).repartitionById(max(1, -(-n // shard_sequences)), F.col("shard"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, slot long, shard int, start long, n_tokens long"
    return stored(ranges.sortWithinPartitions("slot").mapInArrow(run, schema), "token-shards")


def read_rows(folder: str, shard: int, row: int = 0, row_tokens: int = 1024, kind: str = "<u2") -> Iterator[np.ndarray]:
    """The rows of a shard from a given one on; a reader that stopped goes on at the row after its last."""
    system, inner = file_system(folder)
    stride = row_tokens * np.dtype(kind).itemsize
    with system.open_input_file(f"{inner}/shard-{shard:08d}.bin") as file:
        for start in range(row * stride, file.size(), stride):
            yield np.frombuffer(file.read_at(stride, start), kind)
