"""Byte-level BPE encoding and decoding of whole texts, split without a regular expression.

A rank file lists the vocabulary; the split rule is the usual one for such files: contractions
('s 't 're 've 'm 'll 'd), letters, digits or other characters with one leading space, and white space.
A batch of texts is cut in four array steps:

* every code point is mapped to a class through a table, and the few places where the rule looks ahead
  (the last character of a white-space run, an apostrophe before a contraction) get classes of their own;
* each class is a function from the state before a character to the state after it. Functions compose
  associatively, so equal blocks of the text are first reduced to one function each, all blocks at once;
  a scan over the blocks gives every block's first state, and a second pass all states;
* a table of (state, class) says where pieces begin;
* each distinct piece is merged once, by rank, and its ids are kept in a cache.
"""

from __future__ import annotations

import base64
import heapq
import struct
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pageloom.session import ship_package

LETTER, DIGIT, OTHER, BLANK, LAST_BLANK, LAST_SPACE, SHORT_QUOTE, LONG_QUOTE = range(8)
#: Characters of the Unicode property White_Space.
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: States: in a run of one class; FRESH: the next character begins a piece; LEAD: after a space that joins the
#: next run; TAIL1 and TAIL2: so many letters of a contraction are still to come.
IN_LETTERS, IN_DIGITS, IN_OTHER, IN_BLANK, FRESH, LEAD, TAIL1, TAIL2 = range(8)
BLOCK = 64
#: Texts are cut in batches of about this many bytes, and a cache of pieces is emptied beyond this many.
BATCH_BYTES = 1 << 20
CACHE_PIECES = 400_000
SHORT_PIECE, NO_RANK = 100, 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, f))}


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every code point, before any looking ahead."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[WHITE] = BLANK
    return table


@lru_cache(1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The functions that runs of classes can amount to, numbered; class k (from 8 on: first in its text) is function k.

    Returns joined[f * count + g], the function that is f, then g; after[f], the state it leads to from FRESH; and
    begins[state * 16 + class], whether a piece begins at a character of that class.
    """
    step, begins = np.zeros((16, 8), np.uint8), np.ones((8, 16), bool)
    plain = {LETTER: IN_LETTERS, DIGIT: IN_DIGITS, OTHER: IN_OTHER, BLANK: IN_BLANK, LAST_BLANK: FRESH,
             LAST_SPACE: LEAD, SHORT_QUOTE: TAIL1, LONG_QUOTE: TAIL2}
    for kind, state in plain.items():
        step[kind] = step[kind + 8] = state
    for kind, state in ((LETTER, IN_LETTERS), (DIGIT, IN_DIGITS), (OTHER, IN_OTHER)):
        begins[[state, LEAD], kind] = False
    begins[IN_BLANK, BLANK] = False
    begins[[TAIL1, TAIL2], LETTER] = False
    step[LETTER, TAIL1], step[LETTER, TAIL2] = FRESH, TAIL1
    for quote in (SHORT_QUOTE, LONG_QUOTE):  # inside a run of other characters it's one of them
        begins[[IN_OTHER, LEAD], quote] = False
        step[quote, [IN_OTHER, LEAD]] = IN_OTHER
    functions = [tuple(f) for f in step.tolist()]
    known = {f: k for k, f in reversed(list(enumerate(functions)))}
    for f in functions:  # grows meanwhile: every function followed by every class
        for g in step.tolist():
            if (both := tuple(g[s] for s in f)) not in known:
                known[both] = len(functions)
                functions.append(both)
    joined = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    return joined.ravel(), np.array([f[FRESH] for f in functions], np.uint8), begins.ravel()


def _shift(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def piece_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For code points of joined texts, that begin at the places in texts: whether a piece begins at each."""
    n = len(points)
    if not n:
        return np.zeros(0, bool)
    kinds = _classes()[points]
    first = np.zeros(n + 1, bool)
    first[texts] = True
    first[n] = True
    white = kinds == BLANK
    last = white & ~_shift(white, 1) & ~first[1:]
    kinds[last] = np.where(points[last] == 32, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero((points == 39) & ~first[1:])
    one = points[quotes + 1]
    two = np.where(first[np.minimum(quotes + 2, n)], 0, points[np.minimum(quotes + 2, n - 1)])
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_QUOTE
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    kinds[quotes[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = LONG_QUOTE
    kinds[first[:n]] += 8

    joined, after, begins = _automaton()
    blocks = -(-n // BLOCK)
    rows = np.zeros(blocks * BLOCK, np.uint8)
    rows[:n] = kinds
    rows = np.ascontiguousarray(rows.reshape(blocks, BLOCK).T)
    upto = np.empty((BLOCK, blocks), np.uint8)  # in each block, the function of its characters so far
    upto[0] = rows[0]
    for k in range(1, BLOCK):
        upto[k] = joined[upto[k - 1] * np.intp(len(after)) + rows[k]]
    whole, step = upto[-1].copy(), 1
    while step < blocks:  # whole[b] becomes the function of blocks 0 to b
        whole[step:] = joined[whole[:-step] * np.intp(len(after)) + whole[step:]]
        step *= 2
    state = np.full((BLOCK, blocks), FRESH, np.uint8)  # before each character
    state[0, 1:] = after[whole[:-1]]
    state[1:, 0] = after[upto[:-1, 0]]
    state[1:, 1:] = after[joined[whole[:-1] * np.intp(len(after)) + upto[:-1, 1:]]]
    return begins[state * np.intp(16) + rows].T.ravel()[:n]


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the neighbours of lowest rank are joined, leftmost first, until none can be."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    if n <= SHORT_PIECE:  # a plain search beats a heap
        parts, get = [piece[i : i + 1] for i in range(n)], ranks.get
        pairs = [get(piece[i : i + 2], NO_RANK) for i in range(n - 1)]
        while pairs and (least := min(pairs)) != NO_RANK:
            i = pairs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = get(parts[i - 1] + parts[i], NO_RANK)
            if i < len(pairs):
                pairs[i] = get(parts[i] + parts[i + 1], NO_RANK)
        return list(map(ranks.__getitem__, parts))
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that begins at each place; 0: none
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle == n or end[middle] != stop:
            continue  # one of the two has changed meanwhile
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if i and (r := ranks.get(piece[before[i] : stop])) is not None:
            heapq.heappush(heap, (r, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class Codec:
    """Encodes and decodes lists of texts with one vocabulary; ids are packed little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.cache = ranks, _Pieces(ranks)
        size = max(ranks.values(), default=-1) + 1
        tokens = [b""] * size
        for token, i in ranks.items():
            tokens[i] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text."""
        joined = b"".join(texts)
        points = np.frombuffer(joined.decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
        width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        at = np.cumsum(width) - width
        ends = np.cumsum([len(t) for t in texts])
        texts_at = np.searchsorted(at, np.concatenate([[0], ends[:-1]]))
        begin = at[piece_starts(points, texts_at[texts_at < len(points)])]
        pieces = [joined[a:b] for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(joined)])]
        self.cache.age()
        cuts = np.searchsorted(begin, np.concatenate([[0], ends])).tolist()
        return [b"".join(map(self.cache.__getitem__, pieces[a:b])) for a, b in zip(cuts, cuts[1:])]

    def offsets(self, ids: bytes) -> np.ndarray:
        """Byte offset in the text of each id, and the text's length at the end."""
        return np.concatenate([[0], np.cumsum(self.lengths[np.frombuffer(ids, "<u4")])])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for: each id's run is copied to its offset."""
        tokens, offsets = np.frombuffer(ids, "<u4"), self.offsets(ids)
        source = np.repeat(self.starts[tokens] - offsets[:-1], self.lengths[tokens])
        return self.bytes[source + np.arange(offsets[-1])].tobytes()


class _Pieces(dict):
    """Packed ids by piece. A missing piece is merged on first use; when the cache is full, its pieces move
    to the older half, from where those that are still in use come back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.older = ranks, {}

    def __missing__(self, piece: bytes) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = merge_piece(piece, self.ranks)
            ids = struct.pack(f"<{len(ids)}I", *ids)
        self[piece] = ids
        return ids

    def age(self) -> None:
        if len(self) > CACHE_PIECES:
            self.older = dict(self)
            self.clear()


_codecs: dict[int, Codec] = {}


def _codec(shared) -> Codec:
    """This worker's codec for a broadcast vocabulary, made on first use."""
    if shared.value[0] not in _codecs:
        _codecs.clear()
        _codecs[shared.value[0]] = Codec(shared.value[1])
    return _codecs[shared.value[0]]


def _share(df: DataFrame, ranks: dict[bytes, int]):
    if len(ranks) > 2_000_000:
        raise ValueError("a vocabulary of over 2,000,000 tokens is too large to send to every executor")
    ship_package(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast((hash(frozenset(ranks.items())), ranks))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode whole texts: doc_id, n_tokens, and ids, packed as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Rows are encoded one by one, so repeated rows give repeated
    results; other columns are not read. Strings of special tokens are ordinary text.
    """
    shared = _share(docs, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            start, size, texts = 0, 0, []
            for k, text in enumerate(batch.column(1), 1):
                texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
                size += len(texts[-1])
                if size >= BATCH_BYTES or k == len(batch):
                    ids = codec.encode(texts)
                    counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                    keys = batch.column(0).slice(start, k - start)
                    yield pa.RecordBatch.from_arrays([keys, counts, pa.array(ids, pa.binary())], names=["doc_id", "n_tokens", "ids"])
                    start, size, texts = k, 0, []

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_tokens bigint, ids binary")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add the column decoded, the bytes that each row's ids stand for; null ids give empty bytes."""
    shared = _share(encoded, ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            step = 64  # decoded texts are handed on in small parts
            for k in range(0, len(batch), step):
                part = batch.slice(k, step)
                texts = [codec.decode(x.as_py() or b"") for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "decoded")
    return encoded.drop("decoded").mapInArrow(run, f"{fields}, decoded binary")
