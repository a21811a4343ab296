"""Encoding, filling in the middle and the filter audit against plain Python.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import permutations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shiftbridge.llm import bpe, filter_audit, infill
from tests.helpers import duckdb_bag, spark_bag

ODD = [
    "'s", "'re", "'", "'l", "a", "the", "ing", "é", "é", "́", " ", "\n", "\x1c", "\x85", "\xa0", "Σ", "ΑΣ", "İ", "12", "½", "!",
    "日本", "한", "<|endoftext|>", "<", "😀", "ll", "\x00", "<P>", "<M", ">", "THE",
]
UNIT = re.compile("[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+")
DOCS = "doc_id long, text string, source string, token_ids string, n string, part string, quality int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    odd = ["".join(rng.choice(ODD) for _ in range(rng.randrange(40))) for _ in range(300)]
    return [*odd, None, "", " ", "ha" * 3000, "".join(rng.choice("aeinrst") for _ in range(9000)), "many words " * 20_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Also a repeated row, a NULL ID and columns named as the operators name theirs."""
    rows = [(i, t, ("s", None, "")[i % 3], "x", "y", "z", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, *rows[4][1:])], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def test_tokens_and_texts_are_those_of_the_library(spark, docs, definition):
    library = Tokenizer.from_str(definition)
    rows = bpe.decode_documents(bpe.encode_documents(docs)).collect()
    given = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        ids = library.encode(given[r.doc_id], add_special_tokens=False).ids
        assert (r.token_ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    nothing = bpe.decode_documents(bpe.encode_documents(docs.where("false")))
    assert nothing.columns == ["doc_id", "token_ids", "decoded"] and nothing.count() == 0


@pytest.mark.parametrize(("part", "window", "block"), [(1, 40, 20), (7, 33, 3)])
def test_tokens_do_not_depend_on_where_the_stream_is_cut(monkeypatch, texts, definition, part, window, block):
    whole = bpe.Encoder(definition)
    expected = [b"".join(whole.encode(t or "")) for t in texts[:-1]]
    monkeypatch.setattr(bpe, "SLICE_CHARS", part)
    monkeypatch.setattr(bpe, "WINDOW", window)
    monkeypatch.setattr(bpe, "BLOCK_CHARS", block)
    in_parts = bpe.Encoder(definition)
    assert [b"".join(in_parts.encode(t or "")) for t in texts[:-1]] == expected


def test_lookahead_is_sufficient_for_any_merge_list():
    """Random merge lists over two letters: tokens that end before the lookahead
    stay the same, whatever follows."""
    rng = random.Random(9)

    def merge_rule(tokens, a, b):
        out, i = [], 0
        while i < len(tokens):
            if tokens[i : i + 2] == [a, b]:
                out.append(a + b)
                i += 2
            else:
                out.append(tokens[i])
                i += 1
        return out

    for _ in range(300):
        made, rules = ["x", "y"], []
        for _ in range(rng.randrange(1, 9)):
            a, b = rng.choice(made), rng.choice(made)
            if a + b not in made:
                made.append(a + b)
                rules.append((a, b))
        reach = bpe.sufficient_lookahead(rules)
        text = [rng.choice("xy") for _ in range(60)]
        seen, whole = text[:40], text
        for a, b in rules:
            seen, whole = merge_rule(seen, a, b), merge_rule(whole, a, b)
        end = 0
        for token, other in zip(seen, whole):
            end += len(token)
            if end > 40 - reach:
                break
            assert token == other


def test_decoding_to_words_holds_back_parts_of_characters(monkeypatch, definition):
    monkeypatch.setattr(bpe, "DECODED_AT_ONCE", 1)
    ids = np.frombuffer(b"".join(bpe.Encoder(definition).encode("Naïve 日本 😀 it's")), "<u4")
    parts = [*bpe.Decoder(definition, words=True).decode(ids)]
    assert "".join(parts) == "naïve 日本 😀 it 's " and len(parts) == len(ids) + 1


def _rearranged(doc_id, text, seed=42):
    code = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(code[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_follow_the_cuts_and_come_back(docs):
    given = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = infill.restored_texts(infill.fill_in_middle(docs)).collect()
    assert len(rows) == docs.count() and len({r.form for r in rows}) == 3
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _rearranged(r.doc_id, given[r.doc_id])
        assert r.restored == given[r.doc_id]
    assert infill.restored_texts(infill.fill_in_middle(docs.where("false"))).count() == 0


def test_displacements_are_the_same_block_by_block(monkeypatch, texts):
    draws = np.random.default_rng(1).integers(0, 1 << 32, (len(texts), 4))
    column = pa.array(texts, pa.string())
    whole = infill.rearrange(column, draws)
    monkeypatch.setattr(infill, "BLOCK_BYTES", 1000)
    assert infill.rearrange(column, draws) == whole
    assert infill.restore(whole[4], whole[1]).to_pylist() == [t or "" for t in texts]


def _audited(rows, labels):
    """The audit, document by document."""
    found = {}
    for part in {r[2] or "" for r in rows}:
        for order in map("".join, permutations("ABCDE")):
            for step in range(1, 6):
                found[part, order, step] = [0] * 7
    totals = {}
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = "A" * (len(words) < 50) + "B" * (100 * len({*words}) < 65 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        fails += "E" * any(doc_id is not None and o[0] is not None and o[0] < doc_id and (o[1] or "") == text for o in rows)
        quality, toxic = labels.get(doc_id, (0, 0))
        for order in map("".join, permutations("ABCDE")):
            first = next((i for i, f in enumerate(order) if f in fails), 5)
            for i, f in enumerate(order):
                counts = found[source or "", order, i + 1]
                new = [first > i, first == i, f in fails and first < i, fails == f, first == i and quality == 1, first == i and toxic == 1]
                counts[:6] = [a + b for a, b in zip(counts, new)]
                totals[source or "", f] = totals.get((source or "", f), 0) + (first == i)
    for (part, order, step), counts in found.items():
        counts[6] = totals[part, order[step - 1]]
    return {(*key, *counts) for key, counts in found.items()}


def test_audit_is_that_of_every_document_in_every_order(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(80)] + ["A$", "BIG", "WORDS"]
    texts = [" ".join(rng.choice(words[: rng.choice([9, 83])]) for _ in range(rng.choice([30, 50, 60]))) for _ in range(25)]
    rows = [(i, rng.choice([*texts, None, ""]), rng.choice(["a", "b", None]), "x", "y", "z", 1) for i in range(80)]
    rows += [rows[5], (None, texts[0], "a", "x", "y", "z", 1)]
    labels = {i: (rng.choice([0, 1, None]), rng.randrange(2)) for i in range(0, 80, 2)}
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    assert {tuple(r) for r in filter_audit.audit(docs, marks).collect()} == _audited(rows, labels)
    assert filter_audit.audit(docs.where("false"), marks).count() == 0


def test_audit_equals_its_reference_sql(spark, small):
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{small}/{table}.parquet')")
    assert spark_bag(filter_audit.filter_audit(spark, small)) == duckdb_bag(con, filter_audit.FILTER_AUDIT_SQL)
