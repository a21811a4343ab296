"""Intermediate tables and text helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from shiftbridge.session import new_work_dir, remove_own_folder

# Shuffle files of a finished write are of no further use once its result is
# stored; without this setting they stay until the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_SCOPES: list[list[str]] = []


def result_only(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The stored result of ``make``. All other tables that were stored on the
    way to it are deleted."""
    made: list[str] = []
    _SCOPES.append(made)
    try:
        result = stored(make(), name)
    finally:
        _SCOPES.remove(made)
    for path in made[:-1]:
        remove_own_folder(result.sparkSession, path)
    return result


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the shared work folder and read back.

    This cuts the lineage: a lost executor costs a read, not a new run of
    all earlier steps, and several readers share one computation.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    for made in _SCOPES[-1:]:
        made.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    try:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    except PySparkException:
        before = None
    try:
        df.write.parquet(path)
    finally:
        if before is not None:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SPACES = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_IS_WORD = np.ones(256, bool)
_IS_WORD[SPACES] = False
_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_KEYS[65:91] = _BYTE_KEYS[97:123]  # A-Z count as a-z
_BYTE_KEYS[SPACES] = 0
_BASE = np.uint64(0xD6E8FEB86659FD93)
BLOCK_BYTES = 1 << 20


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), _BASE)]), dtype=np.uint64)


_POWERS = _powers(BLOCK_BYTES)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_INVERSE_POWERS = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(BLOCK_BYTES - 1, _INVERSE)]), dtype=np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of its texts in
    them (one more than there are texts); a NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]] if len(bounds) else data[:0], bounds - bounds[0] if len(bounds) else np.zeros(1, np.int64)


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of a string column, in order, and the
    number of words in each text.

    A word is a run of characters other than space, TAB, LF, VT, FF and CR;
    A-Z are lower-cased. Works on blocks of words, so that a very long text
    needs no more memory than a few bytes per byte of text.
    """
    data, bounds = text_bytes(column)
    counts = np.zeros(len(bounds) - 1, np.int64)
    if not len(data):
        return np.empty(0, np.uint64), counts
    word = _IS_WORD[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    first[edges] = word[edges]
    edges = bounds[1:][np.diff(bounds) > 0] - 1
    last[edges] = word[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts[:] = np.diff(np.searchsorted(starts, bounds))
    out, lo = np.empty(len(starts), np.uint64), 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + BLOCK_BYTES, "right")))
        at, to = starts[lo], ends[hi - 1]
        long = to - at > BLOCK_BYTES  # one word above the block size
        terms = _BYTE_KEYS[data[at:to]] * (_powers(int(to - at)) if long else _POWERS[: to - at])
        begin = starts[lo:hi] - at
        out[lo:hi] = np.add.reduceat(terms, begin) * (np.uint64(1) if long else _INVERSE_POWERS[begin])
        lo = hi
    return mix(out + (ends - starts).astype(np.uint64)), counts


def slices(column: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """The column in slices of about ``most_bytes`` of text each (a longer
    text stands alone), with the index of each slice's first text."""
    _, bounds = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
        yield at, column.slice(at, to - at)
        at = to
