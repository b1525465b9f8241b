"""Exact duplicates by exchanging compressed fingerprints, so that only texts under suspicion move.

Documents are stored in blocks. Every block sends the sorted fingerprints of its texts to their owners, each of
which has a range of the fingerprints; sorted numbers are sent as Golomb-coded gaps. An owner answers every block with
a bitmap of the fingerprints that other blocks have too. Only texts so marked, or repeated in their own block, are
shuffled and compared byte by byte; all others are unique and never leave the part that they are stored in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageloom.llm.text import stored
from pageloom.session import new_output_dir, ship_package
from pageloom.sources.bucketed import write_bucketed

#: Length of a fingerprint. Unlike texts may share one; comparing their bytes tells them apart.
BITS = 48
#: Fingerprints that an owner has on average.
OWNED = 2_000_000
#: Documents in a stored part on average, and the most parts that Spark stores a table in.
PART_ROWS, MOST_PARTS = 50_000, 100_000


def golomb_encode(numbers: np.ndarray, shift: int) -> bytes:
    """Sorted distinct numbers as Golomb-Rice coded gaps: first the gaps' upper parts, each as so many zeros and a
    one, then the lowest shift bits of every gap."""
    gaps = np.diff(numbers, prepend=0)
    ends = np.cumsum((gaps >> shift) + 1) - 1
    upper = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    upper[ends] = 1
    lower = (gaps[:, None] >> np.arange(shift) & 1).astype(np.uint8)
    return np.packbits(upper).tobytes() + np.packbits(lower).tobytes()


def golomb_decode(code: bytes, count: int, shift: int) -> np.ndarray:
    """The numbers that golomb_encode was given."""
    held = -(-count * shift // 8)
    coded = np.frombuffer(code, np.uint8)
    upper = np.diff(np.flatnonzero(np.unpackbits(coded[: len(coded) - held])), prepend=-1) - 1
    lower = np.unpackbits(coded[len(coded) - held :], count=count * shift).reshape(count, shift)
    return np.cumsum((upper << shift) + lower @ (1 << np.arange(shift, dtype=np.int64)))


MESSAGE = "owner int, start int, count int, shift int, code binary"


def messages(prints: np.ndarray, owners: int) -> list[dict]:
    """What a block with these sorted distinct fingerprints sends: one message for each owner of any of them."""
    width = -(-(1 << BITS) // owners)
    owner, starts, counts = np.unique(prints // width, return_index=True, return_counts=True)
    sent = []
    for o, start, n in zip(owner.tolist(), starts.tolist(), counts.tolist()):
        shift = max(0, (width // n).bit_length() - 1)
        code = golomb_encode(prints[start : start + n] - o * width, shift)
        sent.append({"owner": o, "start": start, "count": n, "shift": shift, "code": code})
    return sent


def store_blocks(docs: DataFrame) -> DataFrame:
    """Store doc_id and the lower-cased text of every document in blocks, with what each block sends.

    A block is one Arrow batch. Its rows have the place of their fingerprint in the block's sorted ones, and twin
    where another row of the block has the same; the messages are with the block's first row.
    """
    ship_package(docs.sparkSession)
    rows = docs.count()
    owners = rows // OWNED + 1
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        *T.StructType.fromDDL("text binary, digest binary, block long, row int, place int, twin boolean").fields,
        T.StructField("sent", T.ArrayType(T.StructType.fromDDL(MESSAGE))),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.schema([("owner", pa.int32()), ("start", pa.int32()), ("count", pa.int32()), ("shift", pa.int32()), ("code", pa.binary())])
        for k, batch in enumerate(b for b in batches if b.num_rows):
            texts = [t.lower() for t in batch.column(1).to_pylist()]
            digests = [hashlib.sha256(t).digest() for t in texts]
            prints = np.array([int.from_bytes(d[: BITS // 8]) for d in digests], np.int64)
            known, place, times = np.unique(prints, return_inverse=True, return_counts=True)
            n = len(texts)
            columns = [
                batch.column(0),
                pa.array(texts, pa.binary()),
                pa.array(digests, pa.binary()),
                pa.array(np.full(n, (TaskContext.get().partitionId() << 32) + k)),
                pa.array(np.arange(n, dtype=np.int32)),
                pa.array(place.astype(np.int32)),
                pa.array(times[place] > 1),
                pa.array([messages(known, owners), *[None] * (n - 1)], pa.list_(pa.struct(names))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    parts = min(MOST_PARTS, rows // PART_ROWS + 1)
    return write_bucketed(texts.mapInArrow(run, schema), new_output_dir(docs.sparkSession, "text-blocks"), "block", parts)


def answer(sent: pa.Table) -> pa.Table:
    """An owner's answers to all its messages: a bit for each fingerprint, set if another block sent it too."""
    columns = [sent[c].to_pylist() for c in ("code", "count", "shift")]
    prints = [golomb_decode(*message) for message in zip(*columns)]
    _, which, times = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    marks = np.split(times[which] > 1, np.cumsum(columns[1])[:-1])
    bits = pa.array([np.packbits(m, bitorder="little").tobytes() for m in marks], pa.binary())
    return pa.table([sent["block"], sent["start"], sent["count"], bits], names=["block", "start", "count", "bits"])


def joined_bitmap(answers: pa.Table) -> pa.Table:
    """One bitmap for a block from its owners' answers, as 64-bit numbers."""
    order = sorted(zip(*(answers[c].to_pylist() for c in ("start", "count", "bits"))))
    marks = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=n, bitorder="little") for _, n, b in order])
    marks = np.pad(marks, (0, -len(marks) % 64))
    bits = np.packbits(marks, bitorder="little").view(np.int64)
    return pa.table([answers["block"][:1], pa.array([bits], pa.list_(pa.int64()))], names=["block", "marks"])


def _marked(place: Column) -> Column:
    return F.getbit(F.get("marks", F.floor(place / 64).cast("int")), place % 64) == 1


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; null counts as an empty text.

    docs has doc_id and text; other columns are not read. Returns for every row, repeated rows included: doc_id,
    keep_id (the group's largest doc_id; null only if no row of the group has one), group_size, kept (true for one row
    of each group, which has the keep_id) and text_sha256 of the lower-cased text. An empty table gives an empty result.
    """
    blocks = store_blocks(docs)
    sent = blocks.where("sent IS NOT NULL").select("block", F.inline("sent"))
    answers = sent.groupBy("owner").applyInArrow(answer, "block long, start int, count int, bits binary")
    bitmaps = stored(answers.groupBy("block").applyInArrow(joined_bitmap, "block long, marks array<long>"), "duplicate-bitmaps")
    # bitmaps go to the parts where their blocks lie, so no text moves here
    rows = blocks.drop("sent").join(bitmaps.hint("shuffle_hash"), "block").withColumn("suspect", F.col("twin") | _marked(F.col("place")))
    suspects, unique = rows.where("suspect"), rows.where("NOT suspect")

    last = F.max(F.struct("doc_id", "block", "row")).alias("last")
    groups = suspects.groupBy("text").agg(last, F.count("*").alias("group_size")).select(F.unhex(F.sha2("text", 256)).alias("digest"), "last", "group_size")
    # a group may hold a third of all rows: each block asks once for it, then tells its own rows
    asked = suspects.select("block", "digest").distinct().join(stored(groups, "duplicate-groups"), "digest")
    told = suspects.select("doc_id", "digest", "block", "row").join(asked, ["block", "digest"])
    kept = F.struct("block", "row") == F.struct("last.block", "last.row")
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return told.select("doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", kept.alias("kept"), digest).union(
        unique.select("doc_id", "doc_id", F.lit(1).cast("long"), F.lit(True), digest)
    )
