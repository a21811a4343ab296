"""Toxicity of texts, scored by a weighted finite-state pattern grammar.

Small transducers read a clause word by word: one each for insults, threats,
a target ("you"), negation and reported speech. Composed, they form one
automaton whose end state says what a clause holds, such as an insult that
is aimed at someone or a reported, negated threat. A text's matched clauses
are counted by end state and weighed by a logistic model; single words have
no weight of their own.

The insult and threat words start from short lists and are completed from
labelled texts: word beginnings (which cover inflected and compound forms)
that toxic texts hold and clean texts don't.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# English, German, French and Spanish words of each class. A word ending in
# "-" stands for all words that begin so.
INSULTS = "idiot- moron- stupid- scum loser- trash pathetic worthless disgusting clown- arschloch- dummkopf- abschaum connard- ordure- imbécile- cabrón- basura imbécil-".split()
THREATS = "kill- murder- strangle- umbringen töten erwürgen tuer étrangler égorger matar matarte estrangular".split()
TARGETS = "you your youre u they them he she du dich dir ihr euch tu toi te vous ils elle usted ustedes ti él ella".split()
NEGATIONS = "not never no isnt arent dont nicht kein keine nie ne pas jamais aucun nunca ni ningún".split()
REPORTS = "said says wrote called quoted reported sagte schrieb nannte dit écrit cité dijo escribió llamó".split()

INSULT, THREAT, TARGET, NEGATION, REPORT = (1 << i for i in range(5))
STATES = 32
# Fits use at most about this many labelled texts, chosen by a hash of the ID.
MOST_TRAINING_TEXTS = 10_000
LEAST_TEXTS = 4
HITS_PER_TEXT = 4
WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]")


def compose(*marks: int) -> list[list[int]]:
    """The composed automaton: ``table[state][mark]`` is the next state.

    Each transducer has two states, seen and not seen. Negation and reported
    speech only count ahead of what they govern: once an insult or threat is
    found, a later negation doesn't take it back.
    """
    core = INSULT | THREAT
    table = [[state] * STATES for state in range(STATES)]
    for state in range(STATES):
        for mark in marks:
            governed = mark in (NEGATION, REPORT) and state & core
            table[state][mark] = state if governed else state | mark
    return table


AUTOMATON = compose(INSULT, THREAT, TARGET, NEGATION, REPORT)


@dataclass
class Grammar:
    """The word beginnings and words of each class, and the clause weights."""

    cores: dict[str, int]
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.words = {w: mark for words, mark in ((TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT)) for w in words}
        self.finder = ahocorasick.Automaton()
        for core in self.cores:
            self.finder.add_word(core.rstrip("-"), core)
        self.finder.make_automaton()

    def __reduce__(self):
        return Grammar, (self.cores, self.weights, self.bias)

    def clauses(self, text: str | None) -> np.ndarray:
        """How many clauses of the text end in each state; clauses without
        an insult or threat don't count."""
        found = np.zeros(STATES)
        text = (text or "").lower()
        done = 0
        for end, core in self.finder.iter(text):
            first = end + 2 - len(core) if core[-1] == "-" else end + 1 - len(core)
            if first < done or first and text[first - 1].isalpha() or core[-1] != "-" and text[end + 1 : end + 2].isalpha():
                continue
            begin = first
            while begin > done and not CLAUSE_END.match(text, begin - 1):
                begin -= 1
            close = CLAUSE_END.search(text, end)
            done = close.end() if close else len(text)
            found[self._end_state(text[begin:done])] += 1
        return found

    def _mark(self, word: str) -> int:
        if word in self.words:
            return self.words[word]
        if word in self.cores:
            return self.cores[word]
        return next((self.cores[p] for n in range(2, len(word) + 1) if (p := word[:n] + "-") in self.cores), 0)

    def _end_state(self, clause: str) -> int:
        state = 0
        for word in WORD.findall(clause):
            state = AUTOMATON[state][self._mark(word)]
        return state

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.bias + np.log1p(self.clauses(text)) @ self.weights))))


def _beginnings(words: set[str]) -> set[str]:
    return {w[:n] + "-" for w in words for n in range(4, min(len(w), 10) + 1)} | words


def learn_words(texts: list[str], toxic: list[int]) -> dict[str, int]:
    """Insult and threat words, completed from labelled texts.

    Words and word beginnings that clean texts (next to) never hold are taken
    in the order of how many toxic texts still want them; a text wants
    ``HITS_PER_TEXT`` of them. So words that many toxic texts share come
    before rare words of one text and its copies.
    """
    cores = {w: INSULT for w in INSULTS} | {w: THREAT for w in THREATS}
    unique = dict(zip(texts, toxic))
    bad = [_beginnings(set(WORD.findall(t.lower()))) for t, y in unique.items() if y]
    support = Counter(b for found in bad for b in found)
    least = max(LEAST_TEXTS, len(bad) // 100)
    support = Counter({b: n for b, n in support.items() if n >= least})
    for text, y in unique.items():
        if not y:
            for b in _beginnings(set(WORD.findall(text.lower()))) & support.keys():
                support[b] -= 20  # one clean text outweighs twenty toxic ones
    good = {b for b, n in support.items() if n >= least}
    wants = [(HITS_PER_TEXT, found & good) for found in bad]
    while True:
        count = Counter(b for want, found in wants if want > 0 for b in found)
        if not count or (best := max(count, key=lambda b: (count[b], -len(b), b)))and count[best] < least:
            return cores
        cores.setdefault(best, INSULT)
        stem = best.rstrip("-")
        covers = {b for b in good if b.startswith(stem)} if best[-1] == "-" else {best, *(b for b in good if b[-1] == "-" and stem.startswith(b[:-1]))}
        wants = [(want - (best in found), found - covers if best in found else found) for want, found in wants]


def fit_grammar(texts: list[str], toxic: list[int]) -> Grammar:
    """A grammar with clause weights fitted by logistic regression (Newton
    steps with a small ridge penalty). Without labels of both kinds, insults
    and threats get a fixed weight."""
    core_states = np.array([(s & (INSULT | THREAT)) != 0 for s in range(STATES)], float)
    grammar = Grammar({w: INSULT for w in INSULTS} | {w: THREAT for w in THREATS}, 6.0 * core_states, -3.0)
    if len(set(toxic)) < 2:
        return grammar
    grammar = Grammar(learn_words(texts, toxic), grammar.weights, grammar.bias)
    x = np.log1p(np.array([grammar.clauses(t) for t in texts]))
    # A column for any matched clause carries what rare end states can't learn.
    x = np.column_stack([x, x.sum(1), np.ones(len(x))])
    y, w = np.array(toxic, float), np.zeros(STATES + 2)
    ridge = np.diag([1.0] * STATES + [0.1, 0.01])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge, x.T @ (p - y) + ridge @ w)
    return Grammar(grammar.cores, w[:STATES] + w[STATES], float(w[-1]))


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING_TEXTS) -> tuple[list[str], list[int]]:
    """About ``most`` labelled texts at most, spread over all of them by a
    hash of the document's ID; rows without a text or label are left out."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, most / max(1, known.count()))
    some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(some), "doc_id").select("text", "toxic").toPandas()
    return rows["text"].tolist(), rows["toxic"].astype(int).tolist()


def toxicity(text: Column, grammar: Grammar) -> Column:
    """The text's score from 0 to 1; a NULL text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.score(t) for t in texts.to_pylist()], pa.float64())

    return score(text)


def held_out(doc_id: Column, fold: int) -> Column:
    """Whether a document is in the fifth of all documents kept for tests."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5, F.lit(-1)) == fold


def training_grammar(spark: SparkSession, docs: DataFrame, root: str) -> Grammar:
    """The grammar fitted to the labels outside the held-out fifth."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id"), 0))
    return fit_grammar(*labelled_texts(docs, labels))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, with the held-out fifth marked."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 0).alias("held_out"), toxicity(F.col("text"), training_grammar(spark, docs, root)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more."""
    return docs.where(toxicity(F.col("text"), grammar) < 0.5)
