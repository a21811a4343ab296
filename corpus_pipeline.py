"""From raw documents to packed training sequences.

Every stage works on all documents that the one before it kept. Each result
is written as Parquet and read again, so a restart or a lost executor repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftbridge.llm import jaccard, language, mixing, packing, toxicity
from shiftbridge.llm.work import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out toxic documents, by a grammar fitted to the labels."""
    return toxicity.drop_toxic(docs, toxicity.training_grammar(spark, docs, root))


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents without words or without a clear language."""
    return language.keep_identified(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents up to their source's share, some twice, in mixed order."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
