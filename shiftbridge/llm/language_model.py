"""Text probabilities under a hierarchical Pitman-Yor language model.

In the Chinese restaurant view, every context is a restaurant whose customers
are the words that followed it; its tables are customers of one shared parent
restaurant, which holds the words of all contexts. Seatings are sampled by
Gibbs sweeps, and a text's probability averages the predictions of several.

Every word is a context of its own, and so is the start of a text. The pairs of
context and word are dealt to parts by their context's hash, and each part is
seated on its own. The parent is dealt by word: each part tells how many tables
its words have, and gets their number over all parts back. A common context (at
least a five-hundredth of all tokens) would be too much for one part; its pairs
are dealt by word, and only its totals are shared by all parts.

Texts are read in chunks. A chunk asks each part once for the pairs that it
holds, however often they occur in it, and then adds up its texts. Pairs of
held-out texts are listed too, without customers, so that a part knows what the
parent makes of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbridge.llm.toxicity import held_out
from shiftbridge.llm.work import hash_words, mix, result_only, slices, stored

COMMON_SHARE = 500
PART_TOKENS = 1_000_000
LEAST_ADDED = 500_000
CHUNK_BYTES = 4 << 20
MOST_CHUNK_TEXTS = 1 << 16
QUESTION_TURNS = 4
SWEEPS, KEPT = 3, 2
STRENGTH = 10.0
END = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Seating:
    """Totals after a sweep: customers and tables of each context at hand, and
    last those of all other contexts together; the words known, and the
    discounts."""

    customers: np.ndarray
    tables: np.ndarray
    known: int
    discount: float
    parent_discount: float

    def parent(self, tables: np.ndarray | float) -> np.ndarray:
        """The parent's probability of words with so many tables; of all
        unknown words together for 0."""
        total = STRENGTH + self.tables.sum()
        return np.where(np.asarray(tables) > 0, np.asarray(tables) - self.parent_discount, STRENGTH + self.parent_discount * self.known) / total

    def probability(self, context: np.ndarray, count: np.ndarray, seated: np.ndarray, word_tables: np.ndarray) -> np.ndarray:
        passed_on = STRENGTH + self.discount * self.tables[context]
        return (count - self.discount * seated + passed_on * self.parent(word_tables)) / (STRENGTH + self.customers[context])


def seat(word: np.ndarray, context: np.ndarray, count: np.ndarray, state: Seating | None, seed: int, word_tables: np.ndarray | None = None) -> np.ndarray:
    """Tables of each (word, context) with ``count`` customers, drawn one
    customer after the other given the last sweep's totals; without any, one
    table each. ``word_tables`` are each word's tables in all contexts, by
    default one for each entry. After 16 customers they come in groups of an
    eighth of those seated, whose chances are taken as equal."""
    tables = np.minimum(count, 1).astype(np.int64)
    if state is None or not len(count):
        return tables
    random = np.random.default_rng(seed)
    active, seated = np.flatnonzero(count > 1), 1
    by_word = np.bincount(word) if word_tables is None else word_tables
    pull = np.zeros(len(count))
    pull[active] = (STRENGTH + state.discount * state.tables[context[active]]) * state.parent(by_word[word[active]])
    while len(active):
        group = np.minimum(max(1, seated // 8 if seated >= 16 else 1), count[active] - seated)
        new = pull[active] / (pull[active] + np.maximum(seated - state.discount * tables[active], 1e-9))
        tables[active] += random.binomial(group, new)
        seated += max(1, seated // 8 if seated >= 16 else 1)
        active = active[count[active] > seated]
    return tables


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of the texts, an end after each: hash and context, which is
    the word before or, at the start of a text, an end; and each text's number
    of tokens."""
    hashed, counts = hash_words(column)
    words = np.full(len(hashed) + len(counts), END)
    inner = np.ones(len(words), bool)
    inner[np.cumsum(counts + 1) - 1] = False
    words[inner] = hashed
    return words, np.roll(words, 1), counts + 1


def common_words(docs: DataFrame) -> tuple[np.ndarray, int]:
    """The sorted hashes of the common words (the end is one), and the number
    of all tokens. Tasks count all words and pass on those that are common
    among their own; at most 1,000 per batch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0), CHUNK_BYTES):
                words, n = np.unique(hash_words(part)[0], return_counts=True)
                total = int(n.sum()) + len(part)
                often = n * 2 * COMMON_SHARE >= total
                yield pa.record_batch([pa.array(np.append(words[often], END).view(np.int64)), pa.array(np.append(n[often], len(part))), pa.array([0] * int(often.sum()) + [total])], names=["word", "n", "total"])

    counts = stored(docs.select("text").mapInArrow(count, "word long, n long, total long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "word_counts")
    total = counts.agg(F.sum("total")).first()[0] or 0
    often = counts.where((F.col("n") * COMMON_SHARE >= total) | (F.col("total") > 0)).select("word").toPandas()["word"]
    words = np.sort(often.to_numpy(np.int64).view(np.uint64))
    return (words if len(words) else np.array([END])), total


# Arrays travel as compressed bytes, as these need a fraction of the space.
KINDS = {
    "contexts": np.uint64, "lengths": np.uint32, "words": np.uint64, "places": np.uint32, "counts": np.uint32,
    "tables": np.uint32, "chances": np.float32, "customers": np.int64, "keys": np.int64, "sums": np.int64,
}
# Rows of a part come in turn: its pairs, the parent's answers, the chunks' questions.
PAIRS, QUESTION = -1, 2**31 - 1
ROW = "part int, turn int, chunk bigint, " + ", ".join(f"{c} binary" for c in KINDS)


# Columns of hashes that occur more than once: these are listed once.
REPEATING = {"words"}


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes behind its length. Bytes of one rank stand
    together, as the high ones of small numbers are all zero."""
    ranked = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(ranked, codec="zstd", asbytes=True)


def unpack(data: memoryview, kind: type) -> np.ndarray:
    length, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    ranked = np.frombuffer(pa.decompress(data[8:], length * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(ranked.reshape(width, length).T).view(kind).reshape(length)


def pack_repeating(values: np.ndarray) -> bytes:
    """The different values, and the place of each among them."""
    different, place = np.unique(values, return_inverse=True)
    places = pack(place.astype(np.uint32))
    return len(places).to_bytes(8, "little") + places + pack(different)


def unpack_repeating(data: memoryview, kind: type) -> np.ndarray:
    end = 8 + int.from_bytes(data[:8], "little")
    return unpack(data[end:], kind)[unpack(data[8:end], np.uint32)]


def _batch(rows: list[dict]) -> pa.RecordBatch:
    numbers = {"part": pa.int32(), "turn": pa.int32(), "chunk": pa.int64()}
    of = lambda r, c: r.get(c) if c in numbers or c not in r else (pack_repeating if c in REPEATING else pack)(np.ascontiguousarray(r[c], KINDS[c]))
    names = [*numbers, *KINDS]
    return pa.record_batch([pa.array([of(r, c) for r in rows], numbers.get(c, pa.binary())) for c in names], names=names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of ``_batch``, without columns that are NULL."""
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        for i in range(len(batch)):
            there = {c: v[i] for c, v in columns.items() if v[i].is_valid}
            yield {c: (unpack_repeating if c in REPEATING else unpack)(memoryview(v.as_buffer()), KINDS[c]) if c in KINDS else v.as_py() for c, v in there.items()}


def _chunks(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    for at, part in slices(column, CHUNK_BYTES):
        for lo in range(0, len(part), MOST_CHUNK_TEXTS):
            yield at + lo, part.slice(lo, MOST_CHUNK_TEXTS)


def _place(hashed: np.ndarray, parts: int) -> np.ndarray:
    return ((hashed >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _runs(place: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each value of a sorted array, and where it begins and ends."""
    used, first = np.unique(place, return_index=True)
    for part, lo, hi in zip(used.tolist(), first, np.append(first[1:], len(place))):
        yield part, slice(lo, hi)


def _among(common: np.ndarray, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands or would stand among the common ones, and
    whether it is one."""
    at = np.minimum(np.searchsorted(common, hashed), len(common) - 1)
    return at, common[at] == hashed


def _by_context(contexts: np.ndarray, words: np.ndarray) -> dict[str, np.ndarray]:
    """Pairs sorted by context, with each context written once."""
    first = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1])[: len(contexts)])
    return {"contexts": contexts[first], "lengths": np.diff(np.append(first, len(contexts))), "words": words}


def distinct(contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different pair once, in order, and the place of each given one."""
    order = np.lexsort((words, contexts))
    contexts, words = contexts[order], words[order]
    new = np.ones(len(order), bool)
    new[1:] = (contexts[1:] != contexts[:-1]) | (words[1:] != words[:-1])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return contexts[new], words[new], place


def _dealt(contexts: np.ndarray, words: np.ndarray, common: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs sorted by part, context and word, with their part,
    and the place of each given pair among them."""
    contexts, words, place = distinct(contexts, words)
    part = _place(np.where(_among(common, contexts)[1], words, contexts), parts)
    order = np.argsort(part, kind="stable")
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    return contexts[order], words[order], part[order], moved[place]


def _in_turn(rows: DataFrame) -> DataFrame:
    """All rows of a part one after the other in one task."""
    return rows.repartition("part").sortWithinPartitions("part", "turn")


@dataclass
class Shared:
    """What all parts know after a sweep: customers and tables of the common
    contexts and of all contexts together, the words known, the discounts."""

    customers: np.ndarray
    tables: np.ndarray
    all_customers: int
    all_tables: int
    known: int
    discount: float
    parent_discount: float


@dataclass
class Part:
    """The pairs of one part, sorted by context and word. ``places`` are those
    of the pairs' words among ``words``; ``chances`` add up over kept sweeps."""

    part: int
    contexts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    places: np.ndarray
    counts: np.ndarray
    tables: np.ndarray
    chances: np.ndarray | None = None

    @classmethod
    def of(cls, part: int, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> Part:
        own, places = np.unique(words, return_inverse=True)
        named = _by_context(contexts, words)
        return cls(part, named["contexts"], named["lengths"], own, places, counts, seat(places, places, counts, None, 0))

    def context(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.contexts)), self.lengths)

    def row(self) -> pa.RecordBatch:
        return _batch([{c: v for c, v in vars(self).items() if v is not None} | {"turn": PAIRS}])

    def told(self, common: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
        """For the parent, the tables and customers of the part's words, by
        word; and below part 0 what the part adds to the shared totals."""
        customers, tables = (np.bincount(self.places, x, len(self.words)) for x in (self.counts, self.tables))
        yield _batch([{"part": to, "turn": self.part, "words": self.words[own], "customers": customers[own], "tables": tables[own]} for to, own in _runs(_place(self.words, parts))])
        at, there = _among(common, self.contexts)
        context = self.context()
        totals = [np.bincount(at[there], np.bincount(context, x, len(at))[there], len(common)) for x in (self.counts, self.tables)]
        yield _batch([{"part": -1, "sums": np.concatenate([*totals, [(self.counts == 1).sum(), (self.counts == 2).sum()]])}])

    def sweep(self, word_tables: np.ndarray, common: np.ndarray, shared: Shared, number: int) -> None:
        """Add the chances under the present tables, if this sweep is kept, and
        draw the next ones, unless it is the last."""
        context = self.context()
        customers, tables = (np.bincount(context, x, len(self.contexts)) for x in (self.counts, self.tables))
        at, there = _among(common, self.contexts)
        customers[there], tables[there] = shared.customers[at[there]], shared.tables[at[there]]
        state = Seating(np.append(customers, shared.all_customers - customers.sum()), np.append(tables, shared.all_tables - tables.sum()), shared.known, shared.discount, shared.parent_discount)
        if number > SWEEPS - KEPT:
            now = (state.probability(context, self.counts, self.tables, word_tables[self.places]) / KEPT).astype(np.float32)
            self.chances = now if self.chances is None else self.chances + now
        if number < SWEEPS:
            self.tables = seat(self.places, context, self.counts, state, self.part * 100 + number, word_tables)


def _counted(texts: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """A row for each part, before the first sweep. Counts are added up as
    they arrive, never gathered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, chunk in _chunks(batch.column(0)):
                words, context, lengths = tokens(chunk)
                trained = np.repeat(~batch.column(1).slice(at, len(chunk)).to_numpy(zero_copy_only=False).astype(bool), lengths)
                contexts, words, part, place = _dealt(context, words, common, parts)
                n = np.bincount(place, trained, len(words))
                yield _batch([{"part": to, "counts": n[own]} | _by_context(contexts[own], words[own]) for to, own in _runs(part)])
            pa.default_memory_pool().release_unused()

    def summed(held: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        contexts, words, n = map(np.concatenate, zip(*held))
        contexts, words, place = distinct(contexts, words)
        return contexts, words, np.bincount(place, n, len(words)).astype(np.uint32)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, size, added = None, [], 0, 0
        for row in _rows(batches):
            if row["part"] != part:
                if held:
                    yield Part.of(part, *summed(held)).row()
                part, held, size, added = row["part"], [], 0, 0
            held.append((np.repeat(row["contexts"], row["lengths"]), row["words"], row["counts"]))
            added += len(row["words"])
            if added > size + LEAST_ADDED:
                held, added = [summed(held)], 0
                size = len(held[0][0])
        if held:
            yield Part.of(part, *summed(held)).row()

    return _in_turn(texts.select("text", "held_out").mapInArrow(count, ROW)).mapInArrow(add, ROW)


def _answers(told: DataFrame, number: int, parts: int) -> DataFrame:
    """The parent: for each part that told of its words, their customers and
    tables over all parts; and below part 0 the totals of contexts and words."""

    def answered(to: int, held: list[dict]) -> pa.RecordBatch:
        _, place = np.unique(np.concatenate([r["words"] for r in held]), return_inverse=True)
        customers, tables = (np.bincount(place, np.concatenate([r[c] for r in held])) for c in ("customers", "tables"))
        ends = np.cumsum([len(r["words"]) for r in held])
        out = [{"part": r["turn"], "turn": number * parts + to, "customers": customers[own], "tables": tables[own]} for r, own in zip(held, np.split(place, ends[:-1]))]
        return _batch([*out, {"part": -2, "sums": np.array([customers.sum(), tables.sum(), (tables > 0).sum(), (tables == 1).sum(), (tables == 2).sum()])}])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for row in _rows(batches):
            if row["part"] < 0:
                yield _batch([row])
                continue
            if row["part"] != part:
                if held:
                    yield answered(part, held)
                part, held = row["part"], []
            held.append(row)
        if held:
            yield answered(part, held)

    return _in_turn(told).mapInArrow(answer, ROW)


def _shared(answers: DataFrame, common: np.ndarray, before: Shared | None) -> Shared:
    """The totals over all parts, from one short row of each."""
    totals = {-1: np.zeros(2 * len(common) + 2, np.int64), -2: np.zeros(5, np.int64)}
    for row in _rows(answers.where("part < 0").select("part", "sums").toArrow().to_batches()):
        totals[row["part"]] += row["sums"]
    *contexts, once, twice = totals[-1]
    customers, tables, known, word_once, word_twice = totals[-2].tolist()
    share = lambda one, two: float(min(0.95, max(0.05, one / max(1, one + 2 * two))))
    discounts = (before.discount, before.parent_discount) if before else (share(once, twice), share(word_once, word_twice))
    return Shared(*np.array(contexts).reshape(2, -1), customers, tables, known, *discounts)


def _swept(rows: Iterator[dict], common: np.ndarray, sweeps: list[Shared]) -> Iterator[tuple[Part, np.ndarray, Iterator[dict]]]:
    """Each part after the sweeps so far, with its words' customers and the
    questions that follow; these must be read before the next part. Sweeps are
    drawn anew from the parent's answers, which are far fewer than the pairs."""
    for _, own in groupby(rows, lambda r: r["part"]):
        first, customers, tables, rest = next(own), [], [], iter(())
        for row in own:
            if row["turn"] == QUESTION:
                rest = chain([row], own)
                break
            customers.append(row["customers"])
            tables.append(row["tables"])
        part = Part(**{c: first[c] for c in Part.__dataclass_fields__ if c in first})
        if sweeps:
            customers = np.concatenate(customers)[: len(part.words)]
            for number, word_tables in enumerate(np.concatenate(tables).reshape(len(sweeps), -1)):
                part.sweep(word_tables, common, sweeps[number], number)
        yield part, customers, rest


def _questions(texts: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """For each chunk of texts, its different pairs by part; and in one row
    below part 0, the texts' keys and lengths and the place of each token's
    pair."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, chunk_texts in _chunks(batch.column(1)):
                keys = batch.column(0).slice(at, len(chunk_texts)).to_numpy()
                # Equal for a repeated task; chunks of equal rows may share it.
                chunk = int(mix(keys.view(np.uint64) + np.arange(len(keys), dtype=np.uint64)).sum(dtype=np.uint64).astype(np.int64))
                words, context, lengths = tokens(chunk_texts)
                contexts, words, part, place = _dealt(context, words, common, parts)
                out = [{"part": -1 - chunk % parts, "turn": QUESTION, "chunk": chunk, "keys": keys, "lengths": lengths, "places": place}]
                yield _batch(out + [{"part": to, "turn": QUESTION, "chunk": chunk} | _by_context(contexts[own], words[own]) for to, own in _runs(part)])
            pa.default_memory_pool().release_unused()

    return texts.select("key", "text").mapInArrow(ask, ROW)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fold: int = 1) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score and score, the latter two log10 probabilities of the text.

    A text's tokens are its words (A-Z lower-cased) and an end; NULL counts
    as empty. The model learns from all rows but the held-out fifth.
    ``base_score`` is a single-word model with half a count added to each
    word. Both give all words that training lacks one common probability.
    Repeated rows are scored each; rows with a NULL ID are trained on.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", held_out(F.col("doc_id"), fold).alias("held_out"), F.xxhash64("doc_id", "text").alias("key"))
    scores = result_only(lambda: _scores(rows), "text_scores")
    return rows.select("key", "doc_id", "held_out").join(scores, "key").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _scores(rows: DataFrame) -> DataFrame:
    """The numbers of ``score_texts`` for each different key of ``rows``."""
    common, total = common_words(rows)
    parts = total // PART_TOKENS + 1

    known = stored(_counted(rows, common, parts), "word_pairs")
    sweeps: list[Shared] = []
    for number in range(SWEEPS + 1):

        def tell(batches: Iterator[pa.RecordBatch], sweeps=tuple(sweeps)) -> Iterator[pa.RecordBatch]:
            for part, _, _ in _swept(_rows(batches), common, sweeps):
                yield from part.told(common, parts)
                pa.default_memory_pool().release_unused()

        answers = stored(_answers(_in_turn(known).mapInArrow(tell, ROW), number, parts), "word_tables")
        sweeps.append(_shared(answers, common, sweeps[-1] if sweeps else None))
        known = known.unionByName(answers.where("part >= 0"))
    shared = sweeps[-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for row in rows:
            if row["part"] >= 0:
                rows = chain([row], rows)
                break
            yield _batch([row])
        for part, customers, questions in _swept(rows, common, sweeps):
            pairs = part.context() * len(part.words) + part.places
            for row in questions:
                context = np.repeat(np.searchsorted(part.contexts, row["contexts"]), row["lengths"])
                word = np.searchsorted(part.words, row["words"])
                found = np.searchsorted(pairs, context * len(part.words) + word)
                yield _batch([{"part": part.part, "chunk": row["chunk"], "chances": np.log10(part.chances[found]), "customers": customers[word]}])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in groupby(_rows(batches), lambda r: r["chunk"]):
            # Chunks of equal rows get equal answers.
            texts, answers = [], {}
            for row in own:
                if "keys" in row:
                    texts.append(row)
                else:
                    answers[row["part"]] = row
            log, count = (np.concatenate([answers[p][c] for p in sorted(answers)]) for c in ("chances", "customers"))
            for row in texts:
                text, place = np.repeat(np.arange(len(row["keys"])), row["lengths"]), row["places"]
                sums = [np.bincount(text, x[place], len(row["keys"])) for x in (log, np.log10(count + 0.5), count > 0)]
                yield pa.record_batch([pa.array(row["keys"]), pa.array(row["lengths"].astype(float)), *map(pa.array, sums)], names=["key", "n_tokens", "score", "base", "n_known"])

    # The questions take more room than the pairs, so they come in several turns.
    sums = None
    for turn in range(QUESTION_TURNS):
        some = rows.where(F.pmod("key", F.lit(QUESTION_TURNS)) == turn)
        scored = _in_turn(known.unionByName(_questions(some, common, parts))).mapInArrow(score, ROW)
        scored = scored.repartition("chunk").sortWithinPartitions("chunk", "part")
        # Equal rows share a key and have equal sums.
        found = scored.mapInArrow(add, "key long, n_tokens double, score double, base double, n_known double").groupBy("key").agg(
            *[F.avg(c).alias(c) for c in ("n_tokens", "score", "base", "n_known")]
        )
        found = stored(found, "text_sums")
        sums = sums.unionByName(found) if sums is not None else found
    train_tokens = shared.all_customers
    scale = float(np.log10(train_tokens + 0.5 * (shared.known + 1)))
    return sums.select(
        "key", F.round("n_tokens").cast("long").alias("n_tokens"), F.round("n_known").cast("long").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * scale).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability, with a fifth of them held out."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"))
