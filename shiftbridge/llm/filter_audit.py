"""What each document filter removes, in every order that filters can have.

A document fails a filter whatever the others do, so it is enough to know which
combination of filters each document fails. Copies of a text are found by a
semi join of the table with itself; its IDs are united with the failures that a
text shows by itself. Combinations are counted per source, and the effect of
every order follows from these few counts.

| filter | a document fails it if |
| --- | --- |
| A | it has under 50 words |
| B | under 65 % of its words are distinct |
| C | over 5 % of its characters are capital letters A-Z |
| D | it holds one of # $ % & * and the vertical bar |
| E | a document with a smaller doc_id has the same text |
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "[#$%&*|]"
SPACES = r"[\x20\x09-\x0D]+"


def own_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits (A: 1, B: 2 and so on)."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    failed = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    ]
    return sum(f.cast("int") * (1 << nth) for nth, f in enumerate(failed))


def letters(bits: Column) -> Column:
    """The filters of a combination, in alphabetical order."""
    return F.concat(*[F.when(bits.bitwiseAND(1 << nth) > 0, name).otherwise("") for nth, name in enumerate(FILTERS)])


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows (doc_id, text_hash, text and others) whose text also stands in
    a row with a smaller doc_id.

    One row per text, the one with its smallest doc_id, is enough to meet: it is
    found by a grouped minimum, combined before the shuffle. The join never
    makes more rows than it gets, and Spark splits the partition of a text that
    very many rows share."""
    first = texts.groupBy("text_hash", "text").agg(F.min("doc_id").alias("first_id"))
    a, b = texts.alias("a"), first.alias("b")
    same = (F.col("a.text_hash") == F.col("b.text_hash")) & (F.col("a.text") == F.col("b.text"))
    return a.join(b, same & (F.col("b.first_id") < F.col("a.doc_id")), "left_semi")


def failures(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, part, bits (the filters it fails) and documents (the
    number of rows equal in doc_id, source and text)."""
    texts = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    key = ["doc_id", "part", "text_hash"]
    own = texts.select(*key, own_failures(F.col("text")).alias("bits"), F.lit(1).alias("one"))
    copies = later_copies(texts).select(*key, F.lit(COPY).alias("bits"), F.lit(0).alias("one"))
    return own.unionByName(copies).groupBy(*key).agg(F.bit_or("bits").alias("bits"), F.sum("one").alias("documents"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part (source), filter_order and step: what this step keeps and removes.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic.
    Columns: kept (after the step), removed (by it), redundant (failing its
    filter, but removed earlier), unique_fails (failing its filter only),
    good_lost and toxic_lost (removed here and labelled so) and shapley (removed
    by its filter, summed over all orders).

    A NULL text is empty, a NULL source is the part ''. Each repeated row counts
    as a document; rows with the same doc_id aren't copies of each other, and one
    with a NULL doc_id neither has labels nor takes part in filter E. A document
    labelled twice has both labels. An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max("quality"), F.lit(0)).alias("quality"), F.coalesce(F.max("toxic"), F.lit(0)).alias("toxic")
    )
    counted = failures(docs).join(marks, "doc_id", "left").groupBy("part", "bits").agg(
        F.sum("documents").alias("n"),
        F.coalesce(F.sum(F.when(F.col("quality") == 1, F.col("documents"))), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("toxic") == 1, F.col("documents"))), F.lit(0)).alias("toxic"),
    )
    # At most 32 combinations per part, so a part's counts fit one row.
    parts = counted.groupBy("part").agg(F.collect_list(F.struct(letters(F.col("bits")).alias("fails"), "n", "good", "toxic")).alias("counts"))
    orders = F.split(F.lit(" ".join("".join(p) for p in permutations(FILTERS))), " ")
    steps = (
        parts.select("part", "counts", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
        .withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("earlier", F.substring("filter_order", F.lit(1), F.col("step") - 1))
    )

    def total(where, value=lambda c: c["n"]) -> Column:
        return F.aggregate(F.filter("counts", where), F.lit(0).cast("long"), lambda sum_, c: sum_ + value(c))

    def failing(c: Column) -> Column:
        return F.contains(c["fails"], F.col("letter"))

    def gone(c: Column) -> Column:
        """Removed before this step: an earlier filter is among those failed."""
        return F.call_function("translate", F.col("earlier"), c["fails"], F.lit("")) != F.col("earlier")

    def here(c: Column) -> Column:
        return failing(c) & ~gone(c)

    # Of all orders, one in k has a given one of k failed filters come first.
    orders_won = F.lit(len(list(permutations(FILTERS))))
    return steps.select(
        "part",
        "filter_order",
        "step",
        total(lambda c: ~failing(c) & ~gone(c)).alias("kept"),
        total(here).alias("removed"),
        total(lambda c: failing(c) & gone(c)).alias("redundant"),
        total(lambda c: c["fails"] == F.col("letter")).alias("unique_fails"),
        total(here, lambda c: c["good"]).alias("good_lost"),
        total(here, lambda c: c["toxic"]).alias("toxic_lost"),
        total(failing, lambda c: (c["n"] * orders_won / F.length(c["fails"])).cast("long")).alias("shapley"),
    )


def filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents."""
    return audit(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))


FILTER_AUDIT_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), f AS (
  SELECT d.doc_id, part, coalesce(quality, 0) = 1 AS good, coalesce(toxic, 0) = 1 AS bad,
         [len(words) < 50, 100 * len(list_distinct(words)) < 65 * len(words),
          100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text), regexp_matches(text, '[#$%&*|]'),
          d.doc_id > min(d.doc_id) OVER (PARTITION BY text)] AS fails
  FROM d LEFT JOIN labels USING (doc_id)
), a AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l), o AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order FROM a, a b, a c, a d, a e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), s AS (
  SELECT part, filter_order, step, substr(filter_order, step, 1) AS letter, good, bad, fails[ascii(letter) - 64] AS failing,
         list_bool_or([false] || [fails[ascii(substr(filter_order, i, 1)) - 64] FOR i IN range(1, step)]) AS gone,
         len([x FOR x IN fails IF x]) AS n_fails
  FROM f, o, range(1, 6) r(step)
), g AS (
  SELECT part, filter_order, step::INT AS step, letter, count(*) FILTER (NOT failing AND NOT gone) AS kept,
         count(*) FILTER (failing AND NOT gone) AS removed, count(*) FILTER (failing AND gone) AS redundant,
         count(*) FILTER (failing AND n_fails = 1) AS unique_fails, count(*) FILTER (failing AND NOT gone AND good) AS good_lost,
         count(*) FILTER (failing AND NOT gone AND bad) AS toxic_lost
  FROM s GROUP BY ALL
)
SELECT * EXCLUDE letter, (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM g
"""
