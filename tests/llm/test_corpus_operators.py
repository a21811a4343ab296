"""The corpus operators against brute force, round trips and held-out data.

All texts, names and conversations are made up for these tests.
"""

from __future__ import annotations

import glob
import math
import os
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftbridge.llm import chat, components, fingerprints, jaccard, language, language_model, mixing, neighbours, packing, toxicity, url_filter
from shiftbridge.llm.work import hash_words
from shiftbridge.session import checkpoint_root

DOCS = "doc_id long, text string, source string, lang string, size string, key string, row string, component string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(rng, n, words=400):
    return " ".join(f"w{min(rng.randrange(words), rng.randrange(words))}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    out = [_text(rng, n) for n in (1, 2, 3, 5, 8, 30, 60, 90, 120, 400)]
    for text in out[4:]:
        words = text.split()
        for edits in (1, 2, 4, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            out.append(" ".join(copy))
    shared = _text(rng, 40)
    out += [f"{shared} {_text(rng, 12)}" for _ in range(40)]
    return [*out, out[5], out[5].upper(), "", " \n\t", None, "é ß ü Σ", "<|endoftext|> a\x1cb", "long " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with missing sources and languages, a repeated row, a NULL
    ID, and columns named as the operators name their own."""
    rows = [(i, t, (None, "s1", "s2", "s1")[i % 4], ("en", None)[i % 2], "a", "b", "c", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, *rows[7][1:])], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_word_hashes_follow_the_word_rule(texts):
    hashed, counts = hash_words(pa.array(texts))
    words = [w for t in texts for w in WORD.findall((t or "").translate({i: i + 32 for i in range(65, 91)}))]
    assert counts.tolist() == [len(WORD.findall(t or "")) for t in texts]
    assert len({*zip(words, hashed.tolist())}) == len(set(words)) == len(set(hashed.tolist()))


@pytest.mark.parametrize(("n", "least"), [(4, 85), (5, 80)])
def test_similar_documents_are_those_of_all_pairs(docs, n, least):
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    sets = []
    for _, text in rows:
        words = [w.lower() for w in WORD.findall(text or "")]
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= least * len(a | b):
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    smallest = {c: min((rows[i][0] for i, d in enumerate(component) if d == c and rows[i][0] is not None), default=None) for c in component}
    expected = Counter((rows[i][0], len(sets[i]), smallest[c]) for i, c in enumerate(component))
    assert Counter(map(tuple, jaccard.similar_documents(docs, n, least).collect())) == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (205, 201), (201, 205)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)} | {201: 201, 205: 201}


def test_mix_meets_its_targets(docs):
    # Documents are taken whole, so none may be longer than its source's target.
    docs = docs.where("text is null or length(text) < 10000")
    placed = mixing.place_documents(docs, shards=4).select("row", F.col("size").alias("n"), "source_size", "target", "copies").collect()
    again = mixing.place_documents(docs.repartition(2), shards=4).select("row", "copies").collect()
    assert sorted(map(repr, ((r.row, r.copies) for r in placed))) == sorted(map(repr, ((r.row, r.copies) for r in again)))
    sources = defaultdict(lambda: [0, 0, 0])
    for r in placed:
        assert r.n == len(WORD.findall(r.row.text or "")) and len(r.copies) <= 2 and all(0 <= s < 4 for s in r.copies)
        own = sources[r.row.source]
        own[0] += r.n
        own[1] += r.n * len(r.copies)
        own[2] = r.target
    total = sum(own[0] for own in sources.values())
    assert sum(own[2] for own in sources.values()) == pytest.approx(1.5 * total)
    for size, taken, target in sources.values():
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= max(3, 0.02 * target)
    assert mixing.mix_documents(docs, shards=4).columns == docs.columns


def test_mix_goes_on_after_long_documents(spark):
    # All blocks hold documents above the target; short ones of several blocks reach it.
    rows = [(i, "w " * (40 if i % 50 else 30_000), "s") for i in range(1024)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = mixing.place_documents(docs, share=0.04, shards=4)
    taken, target = placed.agg(F.sum(F.col("size") * F.size("copies")), F.first("target")).first()
    assert 20_000 < target < 30_000 and target - 41 < taken <= target + 1


def test_hypergeometric_draws(spark):
    rows = spark.range(4000).select(mixing.hypergeometric((F.col("id") + 0.5) / 4000, F.lit(20), F.lit(8), F.lit(5)).alias("x"))
    found = {r.x: r["count"] / 4000 for r in rows.groupBy("x").count().collect()}
    assert found == {x: pytest.approx(math.comb(8, x) * math.comb(12, 5 - x) / math.comb(20, 5), abs=1e-3) for x in range(6)}


def test_each_turn_shuffles_a_part_of_the_tiles(docs):
    texts = docs.select("doc_id", "text")
    turns = [{r.signature for r in jaccard._met_tiles(texts, 4, 85, turn).collect()} for turn in range(jaccard.TILE_TURNS)]
    every = set().union(*turns)
    assert sum(map(len, turns)) == len(every) and all(0 < len(t) < len(every) / 2 for t in turns)


def test_words_are_forgotten_beyond_a_limit(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_CHARS", 1000)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as f:
        words = packing.WordTokenizer(f.read())
    for i in range(20):
        texts = [f"the same words, and {k}x{i} {'long' * 30}{i}" for k in range(5)]
        assert words.encode(texts, b"") == words._exact(texts)
        assert sum(map(len, words.words)) < 1500


def test_packing_loses_no_token(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        if r.doc_id in (None, 6):
            continue
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        own = sorted(pieces[r.doc_id], key=lambda p: p.start)
        assert [p.start for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert b"".join(p.token_ids for p in own) == np.array(ids, "<u4").tobytes()
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total <= packing.SEQUENCE and total & (total - 1) == 0


def test_repeat_counts_fill_sequences_exactly():
    lengths = np.array([100, 156] * 50 + [64] * 40 + [13, 300, 256])
    pieces = packing.pack_lengths(lengths, 256)
    filled = Counter()
    for _, _, n, sequence, _ in pieces.tolist():
        filled[sequence] += n
    assert sum(n for n in filled.values()) == lengths.sum()
    whole = Counter(pieces[:, 0].tolist())
    assert sum(whole[d] == 1 for d in range(140)) >= 130


def test_toxic_clauses_are_learnt_from_labels():
    rng = random.Random(3)
    stems = ["zorb", "quix"]

    def text(toxic):
        clauses = [_text(rng, 12) for _ in range(8)]
        if toxic:
            for i in range(3):
                clauses[i] += f" you {rng.choice(stems)}{rng.choice(['en', 'ung', 'ado', ''])} w3"
        return ". ".join(map(lambda c: re.sub(r"\d", lambda d: "abcdefghij"[int(d[0])], c), clauses))

    labels = [int(i % 4 == 0) for i in range(900)]
    texts = [text(y) for y in labels]
    grammar = toxicity.fit_grammar(texts[:600], labels[:600])
    right = sum((grammar.score(t) >= 0.5) == y for t, y in zip(texts[600:], labels[600:]))
    assert right >= 295 and grammar.score(None) < 0.5 and grammar.score("") < 0.5
    assert toxicity.fit_grammar([], []).score("you idiot") > 0.5


def test_toxic_documents_leave(docs):
    kept = toxicity.drop_toxic(docs.unionByName(docs.limit(1).withColumn("text", F.lit("You idiot."))), toxicity.fit_grammar([], []))
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_grammar_reads_clauses():
    grammar = toxicity.fit_grammar([], [])
    state = lambda clause: grammar._end_state(clause)
    assert state("you are an idiot") == toxicity.TARGET | toxicity.INSULT
    assert state("he said never call him idiotic") == toxicity.TARGET | toxicity.INSULT | toxicity.REPORT | toxicity.NEGATION
    assert state("idiot not") == toxicity.INSULT


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    sounds = {"aa": ["ba", "ki", "lo"], "bb": ["schn", "ung", "ei"], "cc": ["que", "ou", "ré"]}
    write = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(20))
    rows = [(i, write(lang), lang if i % 5 else None, "host" + lang, "x") for i in range(300) for lang in [rng.choice(list(sounds))]]
    rows += [(900, None, "bb", None, "x"), (901, "", None, "hostcc", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, identified string")
    model = language.fit_text_model(docs, "text", "lang")
    found = {r.doc_id: r.found for r in language.identify(docs, model, declared_col="lang", host_col="source", out="found").collect()}
    assert all(found[r[0]].language == r[3][4:] for r in rows[:300]) and found[900].language == "bb" and found[901].language == "cc"
    assert language.keep_identified(docs).columns == docs.columns and language.keep_identified(docs).count() == 300


def test_copies_of_a_text_are_sampled_apart(spark, monkeypatch):
    monkeypatch.setattr(language, "fit_texts", lambda texts, languages: len(texts))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("one text").alias("text"), F.lit("en").alias("lang"))
    assert 450 < language.fit_text_model(docs, "text", "lang", most=600) < 750


def test_pages_tell_their_language(spark):
    pages = [
        ('<!-- <html lang="fr"> --><HTML class=x LANG=de-AT><p>eins', "http://u@A.example.de:80/x"), ("<html data-lang='fr'><meta content='es, en' http-equiv='Content-Language'>dos", "https://b.example.es./"),
        ("<script>'<html lang=fr>'</script><b>one</b>&nbsp;two", "x"), (None, None),
    ]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, html string, url string")
    found = rows.orderBy("page_id").select(language.declared_language(F.col("html")), language.page_text(F.col("html"))).collect()
    assert [(r[0], r[1] and r[1].split()) for r in found] == [("de", ["eins"]), ("es", ["dos"]), (None, ["one", "two"]), (None, None)]
    # Without text or declaration, the address decides.
    more = [(10 + i, f"<html lang={lang}>", None) for i, lang in enumerate(["de", "es"] * 3)] + [(20, "", "http://c.example.de:80/"), (21, None, "http://d.example.es")]
    told = {r.page_id: r.identified.language for r in language.identify_pages(rows.unionByName(spark.createDataFrame(more, rows.schema))).collect()}
    assert len(told) == 12 and (told[0], told[1], told[20], told[21]) == ("de", "es", "de", "es")


def test_language_model_counts_and_sums_to_one(docs, monkeypatch):
    monkeypatch.setattr(language_model, "PART_TOKENS", 2000)
    scored = language_model.score_texts(docs).collect()
    held = {r[0]: r[1] for r in docs.select("doc_id", toxicity.held_out(F.col("doc_id"), 1)).collect()}
    rows = [(r.doc_id, [*(w.lower() for w in WORD.findall(r.text or "")), "\0"]) for r in docs.collect()]
    count = Counter(w for i, words in rows if not held[i] for w in words)
    n, v = sum(count.values()), len(count)
    expected = Counter(
        (i, held[i], len(words), sum(count[w] > 0 for w in words), n, round(sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words), 4))
        for i, words in rows
    )
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in scored) == expected
    tested = [r for r in scored if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in tested) > sum(r.base_score for r in tested)
    word, context, count = np.array([0, 0, 1, 2, 2]), np.array([0, 1, 1, 0, 1]), np.array([5, 1, 30, 2, 1])
    state = language_model.Seating(np.bincount(context, count, 2), np.bincount(context, minlength=2), 3, 0.5, 0.5)
    tables = language_model.seat(word, context, count, state, 4)
    assert (tables >= 1).all() and (tables <= count).all()
    state = replace(state, tables=np.bincount(context, tables, 2))
    by_word = np.bincount(word, tables)
    own = lambda values, w: sum(values[i] for i in range(5) if word[i] == w and context[i] == 0)
    known = sum(state.probability(0, own(count, w), own(tables, w), by_word[w]) for w in range(3))
    assert known + state.probability(0, 0, 0, 0) == pytest.approx(1)


def test_questions_in_turns_give_the_same_scores(spark, docs, monkeypatch):
    scores = []
    for turns in (1, 3):
        monkeypatch.setattr(language_model, "QUESTION_TURNS", turns)
        scores.append(sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 3)) for r in language_model.score_texts(docs.where("doc_id is not null")).collect()))
    assert scores[0] == scores[1]
    # The pairs, which take most of the disk, are gone once the texts are scored.
    left = glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/shiftbridge/word_pairs/*")
    assert not left


def test_rare_words_are_contexts_too(spark, monkeypatch):
    # None of the 1,200 words is common, and each a is followed by its own b.
    monkeypatch.setattr(language_model, "PART_TOKENS", 9000)
    rng = random.Random(11)
    rows = [(i, " ".join(f"a{k} b{k}" for k in rng.choices(range(600), k=60))) for i in range(300)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert sum(r.score - r.base_score for r in scored) > sum(r.n_tokens for r in scored)


def test_packed_arrays_come_back():
    rng = np.random.default_rng(3)
    for values in (rng.integers(0, 2**63, 999).astype(np.uint64), np.zeros(0, np.uint64), np.repeat(np.uint64(2**64 - 1), 5)):
        assert np.array_equal(language_model.unpack(memoryview(language_model.pack(values)), np.uint64), values)
        assert np.array_equal(language_model.unpack_repeating(memoryview(language_model.pack_repeating(values)), np.uint64), values)
    chances = rng.random(77).astype(np.float32)
    assert np.array_equal(language_model.unpack(memoryview(language_model.pack(chances)), np.float32), chances)


def test_fingerprints_survive_shifts(spark):
    rng = random.Random(1)
    passage, other = _text(rng, 600, 5000), _text(rng, 600, 5000)
    of = dict(zip("abcdef", fingerprints.fingerprint_texts(pa.array([passage, "x" + passage, f"{_text(rng, 50)} {passage}", other, "", None]))))
    like = fingerprints.shared_content
    assert like(of["a"], of["b"]) > 0.9 and like(of["a"], of["c"]) > 0.75 and like(of["a"], of["d"]) < 0.1
    assert of["e"] == of["f"] == "" and like("", "") == 1 and like("", of["a"]) == 0
    rows = spark.createDataFrame([("aaaa" * 999, "b"), (None, "b"), ("b", "b")], "x string, y string")
    found = [r[0] for r in rows.select(fingerprints.fingerprints(F.col("x"), F.col("y"))).collect()]
    assert found[2][0] == found[2][1] == found[0][1] and found[1][0] == ""


def test_short_texts_share_their_unchanged_half():
    texts = ["The harbour froze early.", "Only two boats left before noon, both of them empty."]
    for text in texts:
        half = len(text) // 2
        own, edited, other = fingerprints.fingerprint_texts(pa.array([text, text[:-half] + "0123456789" * 3, "Quick sums: 1 + 1 = 2"]))
        assert fingerprints.shared_content(own, edited) > fingerprints.shared_content(own, other)


def test_neighbours_are_exact(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(700, 12)).astype(np.float32))]
    vectors += [(i, vectors[3][1]) for i in range(700, 730)] + [(800, None), (801, [0.0] * 12), (802, [float("nan")] * 12), (803, [1.0, None] * 6), (804, []), vectors[5]]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    usable = dict(vectors[:730])
    unit = lambda v: np.array(v, float) / np.linalg.norm(np.array(v, float))
    assert set(found) == {i for i in usable if i % 20 == 0}
    for i, near in found.items():
        exact = sorted(((-round(float(unit(usable[i]) @ unit(v)), 12), j) for j, v in usable.items() if j != i))[:5]
        assert [j for j, _ in near] == [j for _, j in exact] and [s for _, s in near] == pytest.approx([-s for s, _ in exact])


def test_neighbours_are_found_in_every_partition(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 10)
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 60)
    vectors = np.random.default_rng(4).normal(size=(400, 6))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # as with tables too large for one partition
    try:
        found = {(r.query_id, r.rank): r.vec_id for r in neighbours.nearest_neighbours(frame, frame.where("vec_id % 10 = 0")).collect()}
    finally:
        spark.conf.set(merging, before)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -2)
    assert found == {(i, rank): j for i in range(0, 400, 10) for rank, j in enumerate(np.argsort(-cosine[i])[:5].tolist(), start=1)}


def test_replies_become_ranked_conversations(spark):
    said = [(1, 10, None, "user", "root", 0.0), (1, 11, 10, "assistant", "good <|im_end|> \\", 3.0), (1, 12, 10, "assistant", "bad", 1.0),
            (1, 13, 12, "user", None, 0.0), (2, 20, 99, None, "orphan", None)]
    messages = spark.createDataFrame(said, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    best = {(r.tree_id, r.branch): r for r in chat.format_replies(messages, branches=2).collect()}
    assert chat.read_turns(best[1, 1].formatted) == [("user", "root"), ("assistant", "good <|im_end|> \\")]
    assert chat.read_turns(best[1, 2].formatted) == [("user", "root"), ("assistant", "bad"), ("user", "")]
    assert chat.read_turns(best[2, 1].formatted) == [("", "orphan")] and len(best) == 3
    span = best[1, 1].loss_spans[0]
    assert chat.unescape(best[1, 1].formatted[span.start : span.start + span.length]) == "good <|im_end|> \\"


def test_url_rules_match_every_pair(spark):
    urls = ["http://a.example.org/es/x", "http://example.org/en/12?q", "HTTP://Example.ORG", "http://badexample.org/es/", "x", None, "http://com/fr/1", "https://b.com/de/#a", "ftp://net/", "http://a..org/", "http://org./"]
    rules = [*url_filter.RULES, ("example.org", "/es/", "allow"), (None, "/", "block"), ("", "/", "block")]
    frame = spark.createDataFrame([(2**60 + i, u) for i, u in enumerate(urls)] * 2, "page_id long, url string")
    found = url_filter.judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string"), "page_id", "url").collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id - 2**60] or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fitting = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_empty_tables_give_no_rows(spark, nothing):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    assert jaccard.similar_documents(nothing).count() == 0
    assert mixing.mix_documents(nothing).count() == 0
    assert packing.pack_documents(nothing).count() == 0
    assert language_model.score_texts(nothing).count() == 0
    assert language.keep_identified(nothing).count() == 0
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0
    assert chat.format_replies(chat.messages_from_turns(turns)).count() == 0
    assert url_filter.judge_urls(nothing, rules, "doc_id", "text").count() == 0
