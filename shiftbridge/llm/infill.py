"""Texts rearranged for learning to fill in the middle.

A text is cut into prefix, middle and suffix, which change places behind marks.
All texts of a batch are moved at once: the cuts give differences of how far each
byte moves, their running sum gives every byte's displacement, and one scatter
puts all bytes in place. The same displacements, worked out from the marks of the
output alone, gather the original text again.

| form | output |
| --- | --- |
| plain | the text itself |
| psm | `<P>` prefix `<S>` suffix `<M>` middle |
| spm | `<S>` suffix `<P>` prefix `<M>` middle |
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftbridge.llm.work import BLOCK_BYTES, slices, text_bytes

SEED = 42
PLAIN_PERCENT = 50
SPM_PERCENT = 80
FORMS = np.array(["plain", "psm", "spm"])
PLAIN, PSM, SPM = range(3)
MARK = 3  # bytes of a mark
_IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def marks_in(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the marks stand in the texts, and the text of each."""
    at = np.flatnonzero(data[: len(data) - MARK + 1] == ord("<")) if len(data) >= MARK else np.empty(0, int)
    at = at[(data[at + 2] == ord(">")) & np.isin(data[at + 1], [*b"PSM"])]
    text = np.searchsorted(bounds, at, "right") - 1
    within = at + MARK <= bounds[text + 1]
    return at[within], text[within]


def unit_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ends of all units (a word with the spaces before it, or the spaces at
    a text's end) as byte positions, and the number of units in each text."""
    last = ~_IS_SPACE[data]
    last[:-1] &= _IS_SPACE[data[1:]]
    ends = bounds[1:][np.diff(bounds) > 0]
    last[ends - 1] = True
    found = np.flatnonzero(last) + 1
    # A word may go on in the next text: its end above is one all the same.
    return found, np.diff(np.searchsorted(found, bounds, "right"))


def moved(data: np.ndarray, starts: np.ndarray, shifts: np.ndarray, out: np.ndarray, gather: bool = False) -> None:
    """Scatter ``data`` into ``out``, or gather it back from there.

    From ``starts[i]`` on, bytes move by ``shifts[i]``; starts ascend. Goes block by
    block, so that displacements need little memory."""
    steps = np.diff(shifts, prepend=0)
    carried = 0
    for lo in range(0, len(data), BLOCK_BYTES):
        hi = min(lo + BLOCK_BYTES, len(data))
        change = np.zeros(hi - lo, np.int64)
        i, j = np.searchsorted(starts, [lo, hi])
        np.add.at(change, starts[i:j] - lo, steps[i:j])
        change[0] += carried
        to = np.cumsum(change)
        carried = to[-1]
        to += np.arange(lo, hi)
        if gather:
            data[lo:hi] = out[to]
        else:
            out[to] = data[lo:hi]


def _starts_and_shifts(form: np.ndarray, begin: np.ndarray, sizes: np.ndarray, out_begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, where its prefix, middle and suffix (byte ``sizes``) begin and
    how far each moves."""
    prefix, middle, suffix = sizes.T
    own = np.column_stack([np.zeros_like(prefix), prefix, prefix + middle])
    psm = np.column_stack([np.full_like(prefix, MARK), prefix + suffix + 3 * MARK, prefix + 2 * MARK])
    spm = np.column_stack([suffix + 2 * MARK, prefix + suffix + 3 * MARK, np.full_like(prefix, MARK)])
    to = np.choose(form[:, None], [own, psm, spm])
    return (own + begin[:, None]).ravel(), (to - own + (out_begin - begin)[:, None]).ravel()


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _characters(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Code points of adjoining parts that begin at ``starts``."""
    begins = np.append((data & 0xC0) != 0x80, False)
    found = np.add.reduceat(begins, starts, dtype=np.int64) if len(starts) else starts
    return np.where(sizes > 0, found, 0)


def rearrange(texts: pa.Array, draws: np.ndarray) -> list[pa.Array]:
    """n, form, prefix_chars, middle_chars and output of each text, by its four
    random numbers: two cuts, whether to leave it plain, and the form."""
    data, bounds = text_bytes(texts)
    begin, size = bounds[:-1], np.diff(bounds)
    ends, n = unit_ends(data, bounds)
    ends = np.concatenate([ends, [0]])
    first_end = np.searchsorted(ends[:-1], begin, "right")
    cuts = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
    at = np.where(cuts > 0, ends[np.minimum(first_end[:, None] + cuts - 1, len(ends) - 1)] - begin[:, None], 0)
    form = np.where(draws[:, 3] % 100 < SPM_PERCENT, SPM, PSM)
    form[(size == 0) | (draws[:, 2] % 100 >= PLAIN_PERCENT)] = PLAIN
    form[marks_in(data, bounds)[1]] = PLAIN
    sizes = np.column_stack([at[:, 0], at[:, 1] - at[:, 0], size - at[:, 1]])
    out_bounds = np.concatenate([[0], np.cumsum(size + np.where(form == PLAIN, 0, 3 * MARK))])
    out = np.empty(out_bounds[-1], np.uint8)
    starts, shifts = _starts_and_shifts(form, begin, sizes, out_bounds[:-1])
    moved(data, starts, shifts, out)
    for kind, letters, first, second in ((PSM, "PSM", 0, 2), (SPM, "SPM", 2, 0)):
        rows = np.flatnonzero(form == kind)
        place = out_bounds[:-1][rows]
        before = (0, sizes[rows, first], sizes[rows, first] + sizes[rows, second])
        for nth, letter in enumerate(letters):
            mark = place + before[nth] + MARK * nth
            out[mark[:, None] + np.arange(MARK)] = np.frombuffer(f"<{letter}>".encode(), np.uint8)
    chars = _characters(data, starts, sizes.ravel()).reshape(-1, 3)
    chars = [pa.array(chars[:, part], mask=form == PLAIN) for part in (0, 1)]
    return [pa.array(n), pa.array(FORMS[form]), *chars, _strings(out, out_bounds)]


def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The original texts, from outputs and forms alone."""
    out, out_bounds = text_bytes(outputs)
    form = np.searchsorted(FORMS, forms.to_numpy(zero_copy_only=False).astype(FORMS.dtype))
    at, text = marks_in(out, out_bounds)
    at = at[form[text] != PLAIN].reshape(-1, 3) - out_bounds[:-1][form != PLAIN, None]
    size = np.diff(out_bounds)
    sizes = np.column_stack([size, 0 * size, 0 * size])
    one, two = at[:, 1] - MARK, at[:, 2] - at[:, 1] - MARK
    swapped = form[form != PLAIN] == SPM
    last = size[form != PLAIN] - at[:, 2] - MARK
    sizes[form != PLAIN] = np.column_stack([np.where(swapped, two, one), last, np.where(swapped, one, two)])
    bounds = np.concatenate([[0], np.cumsum(sizes.sum(axis=1))])
    data = np.empty(bounds[-1], np.uint8)
    moved(data, *_starts_and_shifts(form, bounds[:-1], sizes, out_bounds[:-1]), out, gather=True)
    return _strings(data, bounds)


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output of every
    whole text.

    Cuts and form depend on ``seed`` and doc_id only, so repeated rows come out
    equal. Half of the texts stay plain, and so do empty texts and those that hold
    a mark. A NULL text is empty, a NULL doc_id draws as an empty one. Other columns
    are left out. An empty table gives no rows.
    """
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(code, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                numbers = np.column_stack([batch.column(2 + i).slice(at, len(texts)).to_numpy() for i in range(4)])
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), *rearrange(texts, numbers)], names=names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text", *draws).mapInArrow(cut, schema)


def restored_texts(rearranged: DataFrame) -> DataFrame:
    """The rows of ``fill_in_middle`` with restored, the text before it was
    rearranged, rebuilt from output and form."""
    columns = rearranged.columns

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, outputs in slices(batch.column(columns.index("output"))):
                rows = batch.slice(at, len(outputs))
                yield pa.record_batch([*rows.columns, restore(outputs, rows.column(columns.index("form")))], names=[*columns, "restored"])

    return rearranged.mapInArrow(rebuild, T.StructType([*rearranged.schema, T.StructField("restored", T.StringType())]))


def infill_digests(spark: SparkSession, root: str) -> DataFrame:
    """Form, cuts and checksums of every document's rearranged and restored text."""
    found = restored_texts(fill_in_middle(spark.read.parquet(f"{root}/documents.parquet")))
    digest = {f"{c}_sha256": F.sha2(F.col(name).cast("binary"), 256) for c, name in (("output", "output"), ("restored", "restored"))}
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *[d.alias(c) for c, d in digest.items()])
