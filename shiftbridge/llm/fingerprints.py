"""Document fingerprints by locally consistent parsing.

A text is parsed bottom up. At each level, runs of one symbol become one, and
deterministic coin tossing labels every symbol by how it differs from the one
before it; local maxima of the labels begin a new phrase. A phrase's name is a
hash of its symbols and is one symbol of the next level. Where a phrase ends
depends on a few symbols around it only, so equal passages get equal names
but for their edges, wherever they stand.

The fingerprint keeps the smallest phrase names, most of them from the upper
levels; their overlap estimates how much content two texts share. A few names of
the lower levels make short texts comparable, which have hardly any others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftbridge.llm.work import mix, slices, text_bytes

LEVELS = 4
# Levels whose names are drawn from together, and how many names are kept.
SAMPLES = (((3, 4), 64), ((2,), 12), ((1,), 6))
SLICE_BYTES = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _toss(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One round of coin tossing: twice the place of the lowest bit in which
    a value differs from the one before it, plus its own bit there."""
    differ = values ^ before
    place = np.bitwise_count((differ & -differ) - values.dtype.type(1)).astype(values.dtype)
    return place * values.dtype.type(2) + (values >> place & values.dtype.type(1))


def _phrase_starts(symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Whether a phrase begins at each symbol; neighbours within a text
    differ. ``firsts`` marks the first symbol of each text."""
    labels = symbols
    for rounds in range(3):
        before = np.empty_like(labels)
        before[1:] = labels[:-1]
        before[firsts] = ~labels[firsts]
        labels = _toss(labels, before)
        if not rounds:
            labels = labels.astype(np.uint8)
    lasts = np.append(firsts[1:], len(labels)) - 1
    starts = np.zeros(len(labels), bool)
    starts[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    starts[lasts] = False
    starts[firsts] = True
    return starts


def phrase_names(column: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The names of every level's phrases of all texts, and each text's bounds
    in them. Level 0 are the bytes."""
    data, bounds = text_bytes(column)
    symbols = data
    names, limits = [symbols], [bounds]
    for level in range(1, LEVELS + 1):
        if not len(symbols):
            names.append(np.empty(0, np.uint64))
            limits.append(bounds)
            continue
        first = np.zeros(len(symbols) + 1, bool)
        first[bounds[:-1]] = True
        new = first[:-1].copy()
        new[1:] |= symbols[1:] != symbols[:-1]
        runs = np.flatnonzero(new)
        length = np.diff(np.append(runs, len(symbols)))
        single = symbols[runs]
        named = single.astype(np.uint64) if single.dtype != np.uint64 else single
        named = np.where(length > 1, mix(named + length.astype(np.uint64) * _STEP), named)
        # Coin tossing on the single symbols would see equal neighbours only
        # in runs, which are one symbol here.
        begins = np.flatnonzero(_phrase_starts(single, np.flatnonzero(first[:-1][runs])))
        place = np.arange(len(runs)) - np.repeat(begins, np.diff(np.append(begins, len(runs))))
        symbols = mix(np.add.reduceat(mix(named + (place.astype(np.uint64) + np.uint64(level << 32)) * _STEP), begins))
        bounds = np.searchsorted(runs[begins], bounds)
        names.append(symbols)
        limits.append(bounds)
    return names, limits


def fingerprint_texts(column: pa.Array) -> list[str]:
    """One fingerprint per text: for each of ``SAMPLES`` the smallest names in
    eight hex digits each, in order, with a hyphen between the samples. A NULL
    or empty text has an empty fingerprint."""
    out = []
    for _, part in slices(column, SLICE_BYTES):
        names, bounds = phrase_names(part)
        names = [(n >> np.uint64(32)).astype(np.uint32) if n.dtype == np.uint64 else n for n in names]
        for i in range(len(part)):
            found = (np.unique(np.concatenate([names[n][bounds[n][i] : bounds[n][i + 1]] for n in levels]))[:most] for levels, most in SAMPLES)
            out.append("-".join(f.astype(">u4").tobytes().hex() for f in found) if bounds[0][i] < bounds[0][i + 1] else "")
    return out


def fingerprints(*texts: Column) -> Column:
    """An array with the fingerprint of each of the columns. Texts that occur
    in several rows or columns close to each other are parsed once."""

    @F.arrow_udf("array<string>")
    def of(*columns: pa.Array) -> pa.Array:
        out = []
        for at, part in slices(columns[0]):
            near = [c.slice(at, len(part)).fill_null("").cast(pa.large_string()) for c in columns]
            different = pa.concat_arrays(near).dictionary_encode()
            found = np.array(fingerprint_texts(different.dictionary), object)[different.indices.to_numpy()]
            out += found.reshape(len(columns), -1).T.tolist()
        return pa.array(out, pa.list_(pa.string()))

    return of(*texts)


def shared_content(a: str, b: str) -> float:
    """From 0 to 1: the part of two texts' phrases that both hold, estimated
    from the smallest names of both together. Each sample counts by its number
    of names, so that long phrases decide for long texts and short ones for
    texts that have few others."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    common = seen = 0
    for x, y, (_, most) in zip(a.split("-"), b.split("-"), SAMPLES):
        x, y = ({s[i : i + 8] for i in range(0, len(s), 8)} for s in (x, y))
        both = sorted(x | y)[:most]
        common += len((x & y).intersection(both))
        seen += len(both)
    return 2 * common / (seen + common)


def likeness(a: Column, b: Column) -> Column:
    """How much content the texts of two fingerprints share, from 0 to 1.
    Two empty texts are alike; an empty one is like no other. NULL counts as
    the fingerprint of an empty text."""

    @F.arrow_udf("double")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([shared_content(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return of(a, b)
