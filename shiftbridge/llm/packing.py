"""Token sequences of one length, packed from whole documents where possible.

Each task tokenises its documents and packs them in windows of some million
tokens, so nothing is shuffled. A window's documents give up their full
sequences first; what remains of them is counted by length. Shallow
combinations of lengths that fill a sequence exactly (a length up to eight
times, and its complement) are weighed against these counts by non-negative
least squares, rounded and filled. What is left is laid end to end and cut.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

SEQUENCE = 4096
END_ID = 2
MOST_REPEATS = 8
WINDOW_TOKENS = 12_000_000
BATCH_TOKENS = 2_000_000
CACHED_WORDS = 400_000
CACHED_CHARS = 8_000_000
TOKENIZER_FILE = "word_bpe_49k.json"
# Separators that Python splits at but the tokenizer counts as symbols.
_SYMBOL_SPACES = re.compile("[\x1c-\x1f]")
PIECES = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"


class WordTokenizer:
    """Token IDs of texts, as little-endian 32-bit bytes, word by word.

    The tokenizer never joins across white space, so each different word is
    encoded once and kept. A worker process keeps its words for later tasks, up
    to some 150 MB of them; then it begins anew.
    """

    _by_file: dict[int, WordTokenizer] = {}

    def __init__(self, definition: str) -> None:
        self.whole = Tokenizer.from_str(definition)
        split = json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split)
        self.bare = Tokenizer(self.whole.model)
        self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.chars = 0

    @classmethod
    def of(cls, definition: str) -> WordTokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        key = hash(definition)
        if key not in cls._by_file:
            cls._by_file[key] = cls(definition)
        return cls._by_file[key]

    def _exact(self, texts: list[str]) -> list[bytes]:
        found = self.whole.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        self.chars += sum(map(len, words))
        special = [w for w in words if "<|" in w or "Σ" in w]
        self.words.update(zip(special, self._exact(special)))
        split = {}
        for word in words.difference(special):
            plain = (word if word.isascii() else unicodedata.normalize("NFC", word)).lower()
            split[word] = (plain,) if plain.isalpha() else tuple(self.split.findall(plain))
        new = list({p for ps in split.values() for p in ps if p not in self.pieces})
        encoded = self.bare.encode_batch_fast(new, add_special_tokens=False)
        self.pieces.update((p, np.array(e.ids, "<u4").tobytes()) for p, e in zip(new, encoded))
        self.words.update((w, b"".join([self.pieces[p] for p in ps])) for w, ps in split.items())

    def encode(self, texts: list[str | None], end: bytes) -> list[bytes]:
        split = [t.split() if t else [] for t in texts]
        new = {w for ws in split for w in ws if w not in self.words}
        if new and (len(self.words) > CACHED_WORDS or self.chars > CACHED_CHARS):
            self.words, self.pieces, self.chars = {}, {}, 0
            new = {w for ws in split for w in ws}
        if new:
            self._learn(new)
        get = self.words.__getitem__
        return [
            b"".join(self._exact([t])) + end if t and _SYMBOL_SPACES.search(t) else b"".join(map(get, ws)) + end
            for t, ws in zip(texts, split)
        ]


def fill_patterns(counts: np.ndarray, size: int) -> list[tuple[int, int, int, int]]:
    """How often to fill a sequence with ``times`` documents of length ``a``
    and one of length ``rest`` (0: none): (a, times, rest, repeats).

    ``counts[n]`` documents have length n. The repeats solve the non-negative
    least squares problem by multiplicative updates and are rounded.
    """
    a = np.concatenate([np.arange(1, (size - 1) // k + 1) for k in range(1, MOST_REPEATS + 1)])
    k = np.concatenate([np.full((size - 1) // k, k) for k in range(1, MOST_REPEATS + 1)])
    rest = size - a * k
    there = (counts[a] >= k) & (counts[rest] > (rest == a))
    a, k, rest = a[there], k[there], rest[there]
    goal = counts.astype(float)
    x = np.full(len(a), 0.1)
    pull = k * goal[a] + goal[rest]
    for _ in range(100):
        made = np.bincount(a, k * x, size) + np.bincount(rest, x, size)
        x *= pull / np.maximum(k * made[a] + made[rest], 1e-12)
    left, out = counts.copy(), []
    for i in np.argsort(-x, kind="stable"):
        if x[i] < 0.5:
            break
        p, n, q = int(a[i]), int(k[i]), int(rest[i])
        most = int(left[p] // (n + 1)) if p == q else int(min(left[p] // n, left[q]))
        if repeats := min(int(round(x[i])), most):
            left[p] -= n * repeats
            left[q] -= repeats
            out.append((p, n, q, repeats))
    return out


def pack_lengths(lengths: np.ndarray, size: int = SEQUENCE) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) of documents with
    these token counts. Every sequence is full, but for last ones whose
    lengths are powers of two, so nothing is padded."""
    out, sequence = [], 0
    full = lengths // size
    doc = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)
    out.append(np.column_stack([doc, nth * size, np.full(len(doc), size), np.arange(len(doc)), np.zeros(len(doc), int)]))
    sequence = len(doc)
    rest = lengths % size
    by_length = np.argsort(rest, kind="stable")
    counts = np.bincount(rest, minlength=size)
    at = np.cumsum(counts) - counts
    used = np.zeros(len(lengths), bool)
    used[rest == 0] = True
    rows = []
    counts[0] = 0
    for a, times, other, repeats in fill_patterns(counts, size):
        for _ in range(repeats):
            offset = 0
            for n in [a] * times + [other]:
                d = by_length[at[n]]
                at[n] += 1
                used[d] = True
                rows.append((d, lengths[d] - n, n, sequence, offset))
                offset += n
            sequence += 1
    tails = np.flatnonzero(~used)
    total = int(rest[tails].sum())
    last = total % size
    rooms = [size] * (total // size) + [1 << b for b in range(size.bit_length() - 1, -1, -1) if last >> b & 1]
    room = offset = 0
    for d in tails:
        start, to = lengths[d] - rest[d], lengths[d]
        while start < to:
            n = min(to - start, rooms[room] - offset)
            rows.append((d, start, n, sequence, offset))
            start, offset = start + n, offset + n
            if offset == rooms[room]:
                room, offset, sequence = room + 1, 0, sequence + 1
    out.append(np.array(rows, int).reshape(-1, 5))
    return np.concatenate(out)


def _packed(ids: list[pa.Array], tokens: list[bytes], first: int) -> Generator[pa.RecordBatch, None, int]:
    """The pieces of one window as batches; returns the number of sequences."""
    lengths = np.array([len(t) // 4 for t in tokens], np.int64)
    pieces = pack_lengths(lengths)
    doc_ids = pa.chunked_array(ids).combine_chunks()
    ends = np.cumsum(pieces[:, 2])
    lo = 0
    while lo < len(pieces):
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + BATCH_TOKENS, "right")))
        doc, start, length, sequence, offset = pieces[lo:hi].T
        cut = [tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
        yield pa.record_batch(
            [doc_ids.take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(lengths[doc]), pa.array(sequence + first), pa.array(offset), pa.array(cut, pa.binary())],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"],
        )
        lo = hi
    return int(pieces[:, 3].max()) + 1 if len(pieces) else 0


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents as pieces of token sequences: doc_id, start, length,
    doc_tokens, sequence_id, offset and token_ids (little-endian 32-bit).

    Each document is its text's tokens and an end token; a NULL text is
    empty. Repeated rows are packed each. Other columns are left out. An
    empty table gives no rows. ``tokenizer_dir`` (default: the environment's
    TOKENIZER_DIR) is read on the driver; the definition of some megabytes
    goes to the tasks.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_ID], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.of(definition.value)
        first = TaskContext.get().partitionId() << 33
        ids, tokens, held = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = words.encode(part.column(1).to_pylist(), end)
                ids.append(part.column(0))
                tokens += found
                held += sum(map(len, found)) // 4
                if held >= WINDOW_TOKENS:
                    first += yield from _packed(ids, tokens, first)
                    ids, tokens, held = [], [], 0
                    pa.default_memory_pool().release_unused()
        if tokens:
            yield from _packed(ids, tokens, first)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, f"doc_id {kind}, {PIECES}")


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with
    a checksum of its token IDs."""
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
