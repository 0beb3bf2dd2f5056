"""Nearest neighbours by cosine, through a block matrix join in 8-bit integers.

A tile product of quantised vectors gives every cosine of a query block and a tile up to a
known error. Only pairs whose upper bound reaches the best lower bounds are computed
again from the original vectors, in double precision.
"""

from __future__ import annotations

from heapq import nsmallest

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.llm.common import load
from orthoplex.llm.vector_blocks import best_matches, usable

NEIGHBOURS = 5
QUERY_EVERY = 50
LEVELS = 127
# Components per product: sums of so many 8-bit products are exact in single precision.
CHUNK = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit vectors and the scale of each row, for rows of length 1."""
    scale = LEVELS / np.abs(unit).max(axis=1)
    return np.rint(unit * scale[:, None]).astype(np.int8), scale


def tile_bounds(queries: np.ndarray, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Approximate cosines of all query and tile rows, and how far each may be off."""
    (q, q_scale), (x, x_scale) = quantise(queries), quantise(tile)
    product = np.zeros((len(q), len(x)))
    for i in range(0, q.shape[1], CHUNK):
        product += q[:, i : i + CHUNK].astype(np.float32) @ x[:, i : i + CHUNK].astype(np.float32).T
    q_sum, x_sum = (np.abs(v.astype(np.int64)).sum(axis=1) for v in (q, x))
    # Every component is off by half a level at most, on either side of the product.
    off = (q_sum[:, None] + x_sum[None, :]) / 2 + q.shape[1] / 4
    scale = q_scale[:, None] * x_scale[None, :]
    return product / scale, off / scale + 1e-9


def scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors brought near 1 by a power of two, which changes no cosine, and their norms."""
    near = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return near, np.sqrt((near * near).sum(axis=1))


def nearest(k: int):
    """Search of one tile for the ``k`` largest cosines of each query."""

    def search(ids: np.ndarray, tile: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> tuple[list, list, list]:
        (tile, tile_norm), (queries, query_norm) = scaled(tile), scaled(queries)
        about, off = tile_bounds(queries / query_norm[:, None], tile / tile_norm[:, None])
        about[query_ids[:, None] == ids[None, :]] = -np.inf
        lower = about - off
        cut = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
        survives = (about + off >= cut[:, None]) & (about > -np.inf)
        found: tuple[list, list, list] = ([], [], [])
        for i, query in enumerate(queries):
            at = np.flatnonzero(survives[i])
            cosine = (tile[at] * query).sum(axis=1) / (tile_norm[at] * query_norm[i])
            for negative, vec_id in nsmallest(k, zip((-cosine).tolist(), ids[at].tolist())):
                for column, value in zip(found, (int(query_ids[i]), vec_id, -negative)):
                    column.append(value)
        return found

    return search


def neighbours(vectors: DataFrame, is_query, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest other vectors of each query.

    ``vectors`` has ``vec_id`` and ``vector``. Rows without an id and vectors that are NULL,
    zero or hold NULL or non-finite components take no part. Rows that repeat an id count once.
    """
    taking_part = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    return best_matches(vectors.where(taking_part), is_query, k, "double", nearest(k))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    vectors = load(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours(vectors, F.col("vec_id") % QUERY_EVERY == 0)
