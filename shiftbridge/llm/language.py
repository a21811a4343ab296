"""Language identification by Bayesian evidence fusion.

Three kinds of evidence about a document's language are combined as log
odds: how likely its text is under each language's byte trigrams, the
language its markup declares (mostly, but not always right) with the suffix
of its address, and which languages its host publishes. Host priors come
from grouped counts of the declarations, smoothed towards the suffix and
from there towards all documents, so that small hosts lean on larger groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbridge.llm.url_filter import url_host
from shiftbridge.llm.work import slices, stored, text_bytes

BUCKETS = 1 << 16
MOST_TRAINING_TEXTS = 10_000
# A text's trigrams repeat each other's evidence; beyond this number they
# count as this many independent ones.
INDEPENDENT_TRIGRAMS = 30.0
DECLARED_RIGHT = 0.9
PRIOR_WEIGHT = 20.0
# Top-level domains that speak for a language.
SUFFIXES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "uk": "en", "us": "en"}

# Comments, scripts, styles, tags and character references. A tag holds no other
# tag's beginning, and what isn't closed runs to the end, as in browsers; so no
# part of a broken page is searched over and over.
NOT_READ = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b[^<>]*+>.*?(?:</\1\s*+>|\z)"
MARKUP = NOT_READ + r"|<[^<>]*+>|&#?+\w++;"
HTML_LANGUAGE = r"(?is)<html\b(?=[^<>]*+>)[^<>]*?\s(?:xml:)?lang\s*+=\s*+[\"']?\s*+([a-z]{2,3})\b"
META = r"(?is)<meta\b(?=[^<>]*+>)[^<>]*?\bcontent-language\b[^<>]*+>"
META_LANGUAGE = r"(?is)\scontent\s*=\s*[\"']?\s*([a-z]{2,3})\b"


@dataclass
class TextModel:
    """Log probabilities of hashed byte trigrams, one row per language."""

    languages: list[str]
    log_probs: np.ndarray

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Log likelihood of each text under each language, tempered; zero
        for texts without a letter's worth of trigrams."""
        out = np.zeros((len(column), len(self.languages)))
        for at, part in slices(column, 1 << 20):
            hashed, bounds = trigrams(part)
            some = np.flatnonzero(np.diff(bounds))
            n = np.diff(bounds)[some]
            for k, table in enumerate(self.log_probs):
                if len(some):
                    total = np.add.reduceat(table[hashed], bounds[some]).astype(float)
                    out[at + some, k] = total / n * np.minimum(n, INDEPENDENT_TRIGRAMS)
        return out


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams (A-Z lower-cased) of all texts, and each text's
    bounds in them."""
    data, bounds = text_bytes(column)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
    hashed = ((data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA77 + data[2:] * 0xC2B2AE3D) & 0xFFFFFFFF) >> 16
    inside = np.ones(len(hashed), bool)  # trigrams across two texts don't count
    for back in (1, 2):
        edge = bounds[1:-1] - back
        inside[edge[(edge >= 0) & (edge < len(inside))]] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    return hashed[inside], kept[np.minimum(bounds, len(hashed))]


def fit_texts(texts: list[str], languages: list[str]) -> TextModel:
    names = sorted(set(languages)) or ["und"]  # undetermined
    counts = np.full((len(names), BUCKETS), 0.5)
    for k, name in enumerate(names):
        own = pa.array([t for t, lang in zip(texts, languages) if lang == name], pa.string())
        for _, part in slices(own):
            counts[k] += np.bincount(trigrams(part)[0], minlength=BUCKETS)
    return TextModel(names, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def fit_text_model(docs: DataFrame, text_col: str, declared_col: str, most: int = MOST_TRAINING_TEXTS) -> TextModel:
    """Fitted to at most about ``most`` texts that declare a language, spread
    over all of them by a hash of the whole row, so that copies of a text under
    other IDs don't all come along."""
    row = F.xxhash64(*[F.to_json(F.struct(F.col(f"`{c}`"))) if "map<" in kind else F.col(f"`{c}`") for c, kind in docs.dtypes])
    known = docs.select(F.col(text_col).alias("text"), F.col(declared_col).alias("language"), row.alias("row")).where("text is not null and language is not null")
    share = min(1.0, most / max(1, docs.where(F.col(declared_col).isNotNull()).count()))
    rows = known.where(F.pmod("row", F.lit(1_000_000)) < share * 1_000_000).select("text", "language").toPandas()
    return fit_texts(rows["text"].tolist(), rows["language"].tolist())


def host_priors(docs: DataFrame, host: Column, suffix: Column, declared: Column, languages: list[str]) -> DataFrame:
    """Per host (NULL is one) and suffix: the share of each language, smoothed
    towards its suffix's shares, and those towards the shares of all."""
    counts = docs.select(host.alias("host"), suffix.alias("suffix"), declared.alias("language")).groupBy("host", "suffix").agg(
        *[F.count_if(F.col("language") == name).alias(f"n{k}") for k, name in enumerate(languages)]
    )
    counts = stored(counts, "host_languages")

    def smoothed(own: str, parent: str | None) -> list[Column]:
        n = sum((F.col(f"{own}{k}") for k in range(len(languages))), F.lit(0))
        up = [F.col(f"{parent}{k}") if parent else F.lit(1 / len(languages)) for k in range(len(languages))]
        return [((F.col(f"{own}{k}") + PRIOR_WEIGHT * up[k]) / (n + PRIOR_WEIGHT)) for k in range(len(languages))]

    sums = lambda name: [F.sum(f"n{k}").alias(f"{name}{k}") for k in range(len(languages))]
    whole = counts.agg(*sums("a")).select(*[c.alias(f"p{k}") for k, c in enumerate(smoothed("a", None))])
    by_suffix = counts.groupBy("suffix").agg(*sums("s")).join(F.broadcast(whole)).select("suffix", *[c.alias(f"q{k}") for k, c in enumerate(smoothed("s", "p"))])
    by_suffix = by_suffix.withColumnRenamed("suffix", "of_suffix")
    joined = counts.join(by_suffix, F.col("suffix").eqNullSafe(F.col("of_suffix")))
    return stored(joined.select("host", "suffix", F.array(*smoothed("n", "q")).alias("prior")), "host_priors")


def identify(
    docs: DataFrame, model: TextModel, text_col: str = "text", declared_col: str | None = None,
    host_col: str | None = None, suffix_col: str | None = None, out: str = "identified",
) -> DataFrame:
    """``docs`` with a struct column ``out``: language, probability, and
    text_language, which the text alone would get.

    Any evidence may be missing or NULL: an absent declaration or suffix says
    nothing, and documents without a host share one prior. Without any text,
    the other evidence decides. Columns of ``docs`` stay as they are, but for
    one named ``out``, which is replaced.
    """
    names = model.languages
    of = lambda c: F.col(c).cast("string") if c else F.lit(None).cast("string")
    host, suffix, declared = of(host_col), of(suffix_col), of(declared_col)
    priors = host_priors(docs, host, suffix, declared, names)
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), host.alias("own_host"), suffix.alias("own_suffix"), declared.alias("declared"))
    joined = rows.join(priors, F.col("own_host").eqNullSafe(F.col("host")) & F.col("own_suffix").eqNullSafe(F.col("suffix")), "left")

    @F.arrow_udf("struct<language: string, probability: double, text_language: string>")
    def fused(texts: pa.Array, prior: pa.Array, declared: pa.Array, suffix: pa.Array) -> pa.Array:
        text = model.evidence(texts)
        total = text + np.log(np.array([p or [1 / len(names)] * len(names) for p in prior.to_pylist()]).reshape(-1, len(names)))
        wrong = (1 - DECLARED_RIGHT) / max(1, len(names) - 1)
        for told in (declared.to_pylist(), [SUFFIXES.get((s or "").lower()) for s in suffix.to_pylist()]):
            for i, name in enumerate(told):
                if name in names:
                    total[i] += np.where(np.array(names) == name, np.log(DECLARED_RIGHT), np.log(max(wrong, 1e-9)))
        odds = np.exp(total - total.max(1, keepdims=True))
        odds /= odds.sum(1, keepdims=True)
        pick = np.array(names, object)
        return pa.StructArray.from_arrays(
            [pa.array(pick[odds.argmax(1)], pa.string()), pa.array(odds.max(1)), pa.array(np.where(text.any(1), pick[text.argmax(1)], None), pa.string())],
            ["language", "probability", "text_language"],
        )

    return joined.select("row", fused("text", "prior", "declared", "own_suffix").alias("found")).select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c != out], F.col("found").alias(out)
    )


def identify_documents(docs: DataFrame) -> DataFrame:
    """Documents with their language: the source acts as the host, the
    language column as the declaration."""
    model = fit_text_model(docs, "text", "lang")
    return identify(docs, model, declared_col="lang", host_col="source")


def page_text(html: Column) -> Column:
    """The text between the tags, without scripts, styles and comments."""
    return F.regexp_replace(html, MARKUP, " ")


def declared_language(html: Column) -> Column:
    """The language that the html element declares, or else a content-language
    meta element; without its region, in lower case. NULL if there is none."""
    read = F.regexp_replace(html, NOT_READ, " ")
    meta = F.regexp_extract(F.regexp_extract(read, META, 0), META_LANGUAGE, 1)
    told = [F.nullif(found, F.lit("")) for found in (F.regexp_extract(read, HTML_LANGUAGE, 1), meta)]
    return F.lower(F.coalesce(*told))


def identify_pages(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """The columns of ``pages`` but for the markup, and ``identified``: the
    declaration comes from the markup, host and suffix from the address."""
    kept = [c for c in pages.columns if c not in (html_col, "identified")]
    host = F.nullif(F.regexp_replace(url_host(F.col(url_col)), r"^.*@|:\d*$", ""), F.lit(""))
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"), page_text(F.col(html_col)).alias("text"), declared_language(F.col(html_col)).alias("declared"),
        host.alias("host"), F.nullif(F.regexp_extract(host, r"([^.]+)\.?$", 1), F.lit("")).alias("suffix"),
    )
    model = fit_text_model(rows, "text", "declared")
    found = identify(rows, model, declared_col="declared", host_col="host", suffix_col="suffix")
    return found.select(*[F.col(f"page.`{c}`") for c in kept], "identified")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every page and how sure it is."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return identify_pages(pages).select("page_id", "identified.*")


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without texts that hold no word or whose language stays open
    (probability below ``least``)."""
    found = identify_documents(docs)
    return found.where(F.col("text").rlike(r"\S") & (F.col("identified.probability") >= least)).select(*docs.columns)
