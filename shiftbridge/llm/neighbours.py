"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt into blocks, and every block of queries
meets every block of candidates once, as a tile. A tile's cosines first come
from the product of 8-bit vectors, with a bound on the rounding error; only
pairs that can still be among the nearest are recomputed in double precision.
Heaps merge the tiles of one task, a top-k by query the tasks.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbridge.llm.work import stored

NEAREST = 5
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
STRIP = 1024


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: all parts finite, not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers from -127 to 127 (held as floats, whose
    products stay exact), their scale, and the length of what rounding lost."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(1, keepdims=True) / 127
    rounded = np.rint(unit / scale)
    return rounded.astype(np.float32 if vectors.shape[1] <= 1000 else np.float64), scale[:, 0], np.linalg.norm(unit - rounded * scale, axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, nearest: int) -> list[list[tuple[float, int]]]:
    """For each query, its nearest candidates as (-cosine, id), in order."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    q, q_scale, q_lost = quantise(queries)
    q_norm = np.sqrt((queries * queries).sum(1))
    for at in range(0, len(ids), STRIP):
        own_ids, own = ids[at : at + STRIP], vectors[at : at + STRIP]
        c, c_scale, c_lost = quantise(own)
        norm = np.sqrt((own * own).sum(1))
        cosine = (q @ c.T) * np.outer(q_scale, c_scale)
        bound = q_lost[:, None] + (1 + q_lost[:, None]) * c_lost[None] + 1e-9
        cosine[query_ids[:, None] == own_ids[None]] = -np.inf
        k = min(nearest, len(own_ids))
        # The k-th best lower bound: whoever can't reach it is out.
        floor = np.partition(cosine - bound, len(own_ids) - k, axis=1)[:, len(own_ids) - k]
        for i, (row, least) in enumerate(zip(cosine + bound, floor)):
            if len(heaps[i]) == nearest:
                least = max(least, -heaps[i][-1][0])
            pick = np.flatnonzero((row >= least) & (row > -np.inf))
            if len(pick):
                exact = (own[pick] * queries[i]).sum(1) / (norm[pick] * q_norm[i])
                heaps[i] = heapq.nsmallest(nearest, [*heaps[i], *zip((-exact).tolist(), own_ids[pick].tolist())])
    return heaps


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` to each row of ``queries`` by
    cosine: query_id, rank (from 1), the neighbour's ID and score.

    Ties go to the smaller ID; a query isn't its own neighbour, nor are rows
    with its ID. NULL IDs and vectors without a direction (NULL, empty, zero,
    or with a NULL or non-finite part) take no part, nor do pairs of different
    length. Rows repeated whole count once. IDs are integers.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")]
    own = lambda rows, name: stored(rows.select(*columns).where(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(), name)
    queries, vectors = own(queries, "query_vectors"), own(vectors, "candidate_vectors")
    query_blocks = queries.count() // QUERY_BLOCK + 1
    blocks = vectors.count() // CANDIDATE_BLOCK + 1
    # Block numbers are int on both sides: grouping doesn't convert keys, and an
    # equal long would be sent to another partition.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.select(dealt(query_blocks).alias("query_block"), F.size("vector").alias("width"), "id", "vector").withColumn("block", every(blocks))
    right = vectors.select(dealt(blocks).alias("block"), F.size("vector").alias("width"), "id", "vector").withColumn("query_block", every(query_blocks))
    keys = ["query_block", "block", "width"]

    def tile(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(q) and len(c):
            matrix = lambda part: np.stack(part["vector"].to_numpy()).astype(np.float64)
            found = nearest_in_tile(q["id"].to_numpy(), matrix(q), c["id"].to_numpy(), matrix(c), nearest)
            rows = [(query, i, -negative) for query, best in zip(q["id"], found) for negative, i in best]
        return pd.DataFrame(rows, columns=["query_id", id_col, "score"])

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(tile, f"query_id long, {id_col} long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", id_col, "score")


def neighbour_report(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
