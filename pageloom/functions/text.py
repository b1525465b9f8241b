"""Column helpers for ids, text cleaning, words and terms. All are Catalyst expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# characters the text cleaner deletes (digits and listed punctuation)
DELETED_CHARS = "=@&$/%?<>,[]{}()*.0123456789:;-'\"_"
# whitespace class spelled out: space, tab, LF, VT, FF, CR
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
# Python's str.strip() also treats the ASCII separators 0x1c-0x1f as whitespace
STRIP_EDGES = "^[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F]+|[ \\t\\n\\x0B\\f\\r\\x1C-\\x1F]+$"
NON_ASCII = "[^\\x00-\\x7F]"
# a word is a maximal run of ASCII letters, digits and '_'
WORD = "[a-z0-9_]+"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_from_path(path) -> Column:
    """File id: the file name after the last '/', up to its first '_'."""
    return F.substring_index(F.substring_index(col_(path), "/", -1), "_", 1)


def bucket_from_path(path) -> Column:
    """The folder that holds the file ('' when the path has no folder)."""
    return F.regexp_extract(col_(path), "([^/]*)/[^/]*$", 1)


def ascii_strip(c) -> Column:
    """Delete non-ASCII characters (no transliteration), then strip outer whitespace."""
    return F.regexp_replace(F.regexp_replace(col_(c), NON_ASCII, ""), STRIP_EDGES, "")


def letter_strip(c) -> Column:
    """Like ascii_strip, but letters and combining marks of all scripts stay."""
    return F.regexp_replace(F.regexp_replace(col_(c), "[^\\x00-\\x7F\\p{L}\\p{M}]", ""), STRIP_EDGES, "")


def strip_ws(c) -> Column:
    return F.regexp_replace(col_(c), STRIP_EDGES, "")


def drop_empty(arr) -> Column:
    """Remove null and empty items from an array."""
    return F.filter(col_(arr), lambda x: x.isNotNull() & (x != ""))


def clean_text(arr) -> Column:
    """Join with spaces, collapse whitespace runs, delete digits and listed punctuation, lower-case."""
    joined = F.array_join(col_(arr), " ")
    collapsed = F.regexp_replace(joined, WHITESPACE_RUN, " ")
    return F.lower(F.translate(collapsed, DELETED_CHARS, ""))


def words(text) -> Column:
    """The words of the lower-cased text, in order.

    They are matched, not split at what lies between: a split tries its pattern again at every letter of a word.
    """
    return F.regexp_extract_all(F.lower(col_(text)), F.lit(WORD), 0)


@lru_cache(maxsize=None)
def english_stop_words() -> tuple:
    """The standard English stop-word list shipped with Spark ML (181 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def is_stop_word(w: Column) -> Column:
    """Membership in the English stop-word list (planned as a hash-set lookup)."""
    return w.isin(list(english_stop_words()))


def terms(text) -> Column:
    """Words minus English stop words; order and repeats kept."""
    return F.filter(words(text), lambda w: ~is_stop_word(w))


def split_space(text) -> Column:
    """Split at every single space, keeping case and empty tokens."""
    return F.split(col_(text), " ", -1)


def keyed_uniform(key, seed: int, purpose: str) -> Column:
    """A uniform draw in [0, 1) fixed by (purpose, seed, key): the first 8 hex digits of an MD5.

    It depends only on the row's key, so results do not change with partitioning or row order, and
    different purposes give independent draws.
    """
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), col_(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)
