"""Approximate nearest neighbours by cross-polytope hashing.

Each table rotates all unit vectors by its own fast pseudo-rotation (three
rounds of random signs and a Hadamard transform) and puts each vector into the
bucket of its nearest signed axis. A query looks into the buckets of its
``probes`` nearest axes in every table, and everything found there is ranked
by exact cosine in double precision.

Buckets are the groups of a shuffle. Large ones are cut into blocks of bounded
size that each query of the bucket visits, so a vector that a third of the
rows resemble makes more tasks, not a longer one, and nothing is left out.
Each block hands on its ``k`` best per query only.

Defined cases: vectors that are null, zero or hold null or non-finite
components are neither queries nor candidates; equal scores go to the smaller
id; a table with fewer candidates than ``k`` gives them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.llm.unions import in_blocks
from laurel.llm.vectors import unit_rows, usable_vectors
from laurel.session import stored

TABLES = 16
PROBES = 6


def _hadamard(x: np.ndarray) -> np.ndarray:
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), n // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def nearest_axes(unit: np.ndarray, table: int, count: int, seed: int) -> np.ndarray:
    """The ``count`` nearest signed axes of each row after the table's rotation."""
    size = 1 << max(0, unit.shape[1] - 1).bit_length()
    random = np.random.default_rng([seed, table])
    x = np.pad(unit, ((0, 0), (0, size - unit.shape[1])))
    for _ in range(3):
        x = _hadamard(x * random.choice([-1.0, 1.0], size))
    axes = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :count]
    return axes * 2 + (np.take_along_axis(x, axes, 1) > 0)


def _with_buckets(vectors: DataFrame, tables: int, probes: int, seed: int) -> DataFrame:
    """One row per vector and bucket it is in (or looks into)."""
    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            unit = unit_rows(part["vector"]) if len(part) else np.zeros((0, 1))
            found = [nearest_axes(unit, t, probes, seed) + (t << 32) for t in range(tables)]
            yield part.assign(buckets=list(np.concatenate(found, 1)))

    return (vectors.mapInPandas(add, "vec_id long, vector array<double>, buckets array<long>")
            .select("vec_id", "vector", F.explode("buckets").alias("bucket")))


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of one block, ties to the smaller id."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(rows):
        a, b, ids = unit_rows(queries["vector"]), unit_rows(rows["vector"]), rows["vec_id"].to_numpy()
        own = queries["vec_id"].to_numpy()
        for at in range(0, len(a), 256):
            near = a[at:at + 256] @ b.T
            near[own[at:at + 256, None] == ids] = -2
            limit = np.partition(near, -k, axis=1)[:, -k, None] if near.shape[1] > k else np.full((len(near), 1), -1.5)
            q, v = np.nonzero((near >= limit - 1e-9) & (near > -1.5))
            # Summed the same way wherever the pair meets, so equal pairs get equal scores.
            score = (a[at + q] * b[v]).sum(1)
            order = np.lexsort((ids[v], -score, q))
            q, v, score = q[order], v[order], score[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            top = place < k
            out["query_id"].append(own[at + q[top]])
            out["vec_id"].append(ids[v[top]])
            out["score"].append(score[top])
    return pd.DataFrame({name: np.concatenate(parts) if parts else [] for name, parts in out.items()})


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 5, tables: int = TABLES, probes: int = PROBES,
                       seed: int = 5) -> DataFrame:
    """The ``k`` nearest rows of each query row: ``query_id``, ``rank``, ``vec_id``, ``score`` (cosine).

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.
    """
    vectors = stored(usable_vectors(rows), "nearest")
    queries = vectors.where(is_query)

    def search(asked: DataFrame, index: DataFrame) -> DataFrame:
        """The best answers among the rows that share a bucket with their query."""
        asked, index = in_blocks(asked, index, "bucket", "vec_id")
        keys = ["bucket", "_l", "_r"]
        found = (asked.groupBy(*keys).cogroup(index.groupBy(*keys))
                 .applyInPandas(lambda q, r: _best(q, r, k), "query_id long, vec_id long, score double"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

    answers = stored(search(_with_buckets(queries, tables, probes, seed), _with_buckets(vectors, tables, 1, seed)), "nearest")
    answered = answers.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(answered, "vec_id", "left_anti").withColumn("bucket", F.lit(0).cast("long"))
    if short.isEmpty():
        return answers
    # In small tables, buckets can hold fewer than k rows: such queries see every row, in blocks.
    whole = search(short, vectors.withColumn("bucket", F.lit(0).cast("long")))
    return answers.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(whole)
