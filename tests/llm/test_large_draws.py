"""Draws from very many blocks, pages of broken markup, and bitmaps of large sets."""

from __future__ import annotations

import math
import time

import numpy as np
from pyspark.sql import functions as F

from shiftbridge.llm import jaccard, language, mixing


def _drawn(u, total, marked, drawn):
    """The count at ``u`` by exact probabilities."""
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    reached = 0.0
    for x in range(max(0, drawn + marked - total), min(drawn, marked) + 1):
        reached += math.exp(choose(marked, x) + choose(total - marked, drawn - x) - choose(total, drawn))
        if u <= reached:
            return x
    return min(drawn, marked)


def test_draws_match_exact_probabilities(spark):
    sizes = [(2000, 800, 1000), (100_000, 40_000, 50_000), (100_000, 3, 50_000), (20, 7, 9), (5, 0, 2), (0, 0, 0)]
    cases = [(u / 11, *size) for u in range(1, 11) for size in sizes]
    rows = spark.createDataFrame(cases, "u double, total long, marked long, drawn long")
    found = rows.select("*", mixing.hypergeometric(*map(F.col, rows.columns)).alias("x")).collect()
    assert [r.x for r in found] == [_drawn(*r[:4]) for r in found]


def test_every_shard_holds_each_large_source_near_its_share(spark):
    quotas = spark.createDataFrame([([60_000, 40_000, 20_000],)], "blocks array<bigint>")
    rows = mixing.split_quotas(quotas, 4).collect()
    assert len(rows) == 12
    for r in rows:
        assert abs(r.blocks / (60_000, 40_000, 20_000)[r.place] - 0.25) < 0.02


def test_unclosed_markup_takes_no_longer_than_its_length(spark):
    # Made-up pages of 1 MB.
    beginnings = ["<", "<!--", "<script>", "<html lang", "<meta content-language ", "&#"]
    pages = spark.createDataFrame([((b * (1_000_000 // len(b))),) for b in beginnings], "html string").coalesce(1)
    spark.range(1).count()
    began = time.monotonic()
    pages.select(*[F.regexp_extract("html", p, 0) for p in (language.HTML_LANGUAGE, language.META)], F.regexp_replace("html", language.MARKUP, " ")).collect()
    assert time.monotonic() - began < 30


def test_bitmaps_never_differ_in_more_bits_than_the_sets(spark):
    rng = np.random.default_rng(5)
    pairs = []
    for size, changed in [(0, 0), (5, 2), (400, 30), (2047, 3), (2100, 150), (17_000, 900), (3000, 3000)]:
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        b = np.unique(np.append(a[changed:], rng.integers(0, 2**63, changed).astype(np.uint64)))
        pairs.append((len(np.setxor1d(a, b)), *(jaccard.bitmap(x).tolist() for x in (a, b))))
    rows = spark.createDataFrame(pairs, "differ long, a_bits array<long>, b_bits array<long>")
    for r in rows.select("differ", jaccard.narrow_difference().alias("narrow"), jaccard.widest_difference().alias("widest")).collect():
        assert r.narrow <= r.widest <= r.differ


def test_bitmaps_rule_out_unlike_sets_of_any_size(spark):
    rng = np.random.default_rng(6)
    sets = [[np.unique(rng.integers(0, 2**63, size).astype(np.uint64)) for _ in "ab"] for size in (50, 400, 3000, 20_000)]
    rows = spark.createDataFrame([(len(a), len(b), jaccard.bitmap(a).tolist(), jaccard.bitmap(b).tolist()) for a, b in sets], "a_size long, b_size long, a_bits array<long>, b_bits array<long>")
    assert rows.where(jaccard.may_be_alike(85, jaccard.widest_difference())).isEmpty()
