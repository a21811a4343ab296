"""Byte-pair encoding and decoding as streaming transducers.

The encoder reads a text once, from left to right, and gives tokens out as soon
as no later text can change them. How far ahead it has to look for that follows
from the merge list alone (``sufficient_lookahead``), so its working memory
doesn't grow with a text, even one without any space. Words are looked up in a
bounded memory of those met before. The decoder turns tokens to bytes and these
to text bit by bit, holding back a character's bytes until it is complete.

Token IDs and decoded texts equal those of the tokenizers library for
definitions of this kind: byte-level BPE over words with an end-of-word mark.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbridge.llm.work import slices

TOKENIZER_FILE = "word_bpe_49k.json"
BLOCK_CHARS = 1 << 16
SLICE_CHARS = 1 << 12
WINDOW = 1 << 10
KEPT_WORDS = 400_000
KEPT_CHARS = 64
DECODED_ROWS = 500
DECODED_AT_ONCE = 1 << 16
NO_RULE = 1 << 62

_SPACE = regex.compile(r"\s")
_WORD = regex.compile(r"\S+")
# Before such a character, a text can be cut without a change to its composed form.
_STARTER = regex.compile(r"(?V1)[\p{NFC_QC=Y}&&\p{CCC=0}]")
_LETTERS = regex.compile(r"\p{L}")
_CLOSED = regex.compile(r"'(?:[stmd]|re|ve|ll)|\p{N}")
_OPEN_CONTRACTION = re.compile(r"'[rvl]?\Z")
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], size=len) -> int:
    """After how many more symbols a token can no longer change.

    Appended text can only change what a merge rule does at the border between
    tokens that are certain and those that aren't: the last certain token u
    either joins its follower or not, which moves the border back by u. The
    next rule to do so, (u2, v2), comes later in the list, and its v2 begins
    where u did, so u is among the tokens v2 was built from at its beginning.
    The answer is the largest sum of such u over all chains of rules.
    """
    furthest: dict[str, int] = {}
    begins_with: dict[str, list[str]] = {}
    most = 0
    for left, right in merges:
        reach, todo = 0, [right]
        while todo:
            token = todo.pop()
            reach = max(reach, furthest.get(token, 0))
            todo += begins_with.get(token, ())
        reach += size(left)
        furthest[left] = max(reach, furthest.get(left, 0))
        begins_with.setdefault(left + right, []).append(left)
        most = max(most, reach)
    return most


class _Pairs(dict):
    """For each pair of tokens that a rule merges: the rule's rank in the high
    bits, the merged token in the low ones."""

    def __missing__(self, pair: tuple[int, int]) -> int:
        return NO_RULE


class Encoder:
    """Token IDs of texts, as little-endian 32-bit bytes."""

    _by_definition: dict[int, Encoder] = {}

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model, (split, _) = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        if spec["normalizer"].get("normalizers") != _NORMALIZERS or not model["end_of_word_suffix"]:
            raise ValueError("not a lower-case byte-level BPE with an end-of-word mark")
        end, vocab = model["end_of_word_suffix"], model["vocab"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        made = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if any(made.get(part, -1) > rank for rank, pair in enumerate(merges) for part in pair):
            raise ValueError("a merge rule stands before one that makes its parts")
        self.lookahead = sufficient_lookahead(merges, lambda token: len(token.removesuffix(end)))
        self.sizes = {i: len(token.removesuffix(end)) for token, i in vocab.items()}
        bits = max(vocab.values()).bit_length()
        self.token_bits = (1 << bits) - 1
        self.pairs = _Pairs({(vocab[a], vocab[b]): rank << bits | vocab[a + b] for rank, (a, b) in enumerate(merges)})
        self.symbols = [vocab[c] for c in byte_alphabet()]
        self.last_symbols = [vocab[c + end] for c in byte_alphabet()]
        self.split = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}

    @classmethod
    def of(cls, definition: str) -> Encoder:
        """The encoder of this worker process, kept for later tasks."""
        key = hash(definition)
        if key not in cls._by_definition:
            cls._by_definition[key] = cls(definition)
        return cls._by_definition[key]

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merge rules in order, each from left to right."""
        pair = self.pairs.__getitem__
        found = [*map(pair, zip(ids, ids[1:]))]
        while found and (best := min(found)) != NO_RULE:
            at = found.index(best)
            ids[at : at + 2] = [best & self.token_bits]
            del found[at]
            if at:
                found[at - 1] = pair((ids[at - 1], ids[at]))
            if at < len(found):
                found[at] = pair((ids[at], ids[at + 1]))
        return ids

    def _pieces(self, run: str) -> Iterator[tuple[bytes, bool]]:
        """The pieces of a run without spaces that are merged on their own, as
        bytes. A long one comes in several parts; the flag marks its last."""
        at, later, inside = 0, "", ""
        while at < len(run):
            cut = _STARTER.search(run, at + SLICE_CHARS)
            stop = cut.start() if cut else len(run)
            # Capital sigma is lowered by itself, not by its place in the word.
            text = later + unicodedata.normalize("NFC", run[at:stop]).replace("Σ", "σ").lower()
            at, ends, later = stop, stop == len(run), ""
            if not ends and (tail := _OPEN_CONTRACTION.search(text)):
                text, later = text[: tail.start()], text[tail.start() :]
            # A stand-in of its kind continues a piece that is still open.
            found, still = self.split.findall(inside + text), ""
            for nth, piece in enumerate(found):
                new = piece[1:] if inside and nth == 0 else piece
                if nth < len(found) - 1 or ends or _CLOSED.fullmatch(piece):
                    yield new.encode(), True
                else:
                    yield new.encode(), False
                    still = "a" if _LETTERS.match(piece) else "!"
            inside = still

    def stream(self, run: str) -> Iterator[list[int]]:
        """The tokens of a run without spaces, given out once they are stable."""
        held = b""
        for part, closes in self._pieces(run):
            held += part
            while len(held) > self.lookahead + WINDOW:
                size, stable = 0, []
                for token in self.merge([self.symbols[b] for b in held[: self.lookahead + WINDOW]]):
                    if size + self.sizes[token] > WINDOW:
                        break
                    size += self.sizes[token]
                    stable.append(token)
                yield stable
                held = held[size:]
            if closes and held:
                yield self.merge([*[self.symbols[b] for b in held[:-1]], self.last_symbols[held[-1]]])
                held = b""

    def _words(self, text: str) -> Iterator[bytes]:
        at, known = 0, self.words
        while at < len(text):
            space = _SPACE.search(text, at + BLOCK_CHARS)
            stop = space.start() if space else len(text)
            words = _WORD.findall(text, at, stop)
            at = stop
            if len(known) > KEPT_WORDS:
                known.clear()
            new = {w for w in words if w not in known}
            for word in new:
                if len(word) <= KEPT_CHARS:
                    known[word] = b"".join(np.array(ids, "<u4").tobytes() for ids in self.stream(word))
            if all(w in known for w in new):
                yield b"".join(map(known.__getitem__, words))
                continue
            for word in words:
                if word in known:
                    yield known[word]
                else:
                    yield from (np.array(ids, "<u4").tobytes() for ids in self.stream(word))

    def encode(self, text: str) -> Iterator[bytes]:
        """The token IDs of a text, block by block."""
        if not self.special or "<" not in text:
            yield from self._words(text)
            return
        for nth, part in enumerate(self.special_text.split(text)):
            if nth % 2:
                yield self.special[part]
            else:
                yield from self._words(part)


class Decoder:
    """Texts of token IDs.

    The library's decoding of such a vocabulary joins the tokens' own texts by
    spaces. With ``words``, the bytes behind them come back instead, and a word
    end gives a space.
    """

    def __init__(self, definition: str, words: bool = False) -> None:
        spec = json.loads(definition)
        end = spec["model"]["end_of_word_suffix"]
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        byte = {c: b for b, c in enumerate(byte_alphabet())}
        self.between = b"" if words else b" "
        self.bytes = {
            i: bytes(byte[c] for c in t.removesuffix(end)) + b" " * t.endswith(end) if words else t.encode() for i, t in tokens.items()
        }

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text, part by part. A character whose bytes lie in several
        tokens is held back until the last; unknown IDs are passed over."""
        to_text = codecs.getincrementaldecoder("utf-8")("replace")
        for lo in range(0, len(ids), DECODED_AT_ONCE):
            some = [self.bytes[i] for i in ids[lo : lo + DECODED_AT_ONCE].tolist() if i in self.bytes]
            yield to_text.decode(self.between * (lo > 0) + self.between.join(some))
        yield to_text.decode(b"", True)


def _definition(docs: DataFrame, tokenizer_dir: str | None):
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and token_ids of every whole text.

    A NULL text is empty and has no tokens. Repeated rows and NULL IDs are kept
    as they are, other columns left out. An empty table gives no rows.
    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) is read on the
    driver; the definition of some megabytes goes to the tasks.
    """
    definition = _definition(docs, tokenizer_dir)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(definition.value)
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                ids = [b"".join(encoder.encode(t)) if t else b"" for t in texts.to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), tokens], names=["doc_id", "token_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, f"doc_id {kind}, token_ids array<int>")


def decode_documents(tokens: DataFrame, tokenizer_dir: str | None = None, words: bool = False) -> DataFrame:
    """The rows of ``encode_documents`` with the text of their tokens
    (``words``: see ``Decoder``). NULL token_ids give an empty text."""
    definition = _definition(tokens, tokenizer_dir)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(definition.value, words)
        for batch in batches:
            for row in range(0, len(batch), DECODED_ROWS):
                some = batch.slice(row, DECODED_ROWS)
                texts = ["".join(decoder.decode(ids.values.to_numpy())) if ids.is_valid else "" for ids in some.column(1)]
                yield pa.record_batch([*some.columns, pa.array(texts, pa.string())], names=["doc_id", "token_ids", "decoded"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {kind}, token_ids array<int>, decoded string")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Length and checksums of every document's tokens and of the text that
    they are decoded to."""
    found = decode_documents(encode_documents(spark.read.parquet(f"{root}/documents.parquet")))
    return found.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
