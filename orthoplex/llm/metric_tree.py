"""Exact search for the largest inner products with an M-tree.

Vectors are kept in pages. An entry of an inner page stands for a whole page below it: a
centre, the radius that covers all vectors there, and the distance to the centre of its own
page. The inner product of a query with anything in a ball is at most its product with the
centre plus its length times the radius. Pages are visited best bound first, and the stored
distances rule out entries before their own product is computed.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush, heappushpop

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orthoplex.llm.common import load
from orthoplex.llm.vector_blocks import best_matches, usable

RESULTS = 5
QUERY_EVERY = 50
LEVELS = 256
PAGE = 64


@dataclass
class Page:
    """Entries of a page: vectors or centres, their radii, distances to the page's own centre."""

    vectors: np.ndarray
    radii: np.ndarray
    to_centre: np.ndarray
    below: list[Page] | np.ndarray  # pages, or the ids of a leaf


def distance(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - centre) ** 2).sum(axis=1))


def build(ids: np.ndarray, vectors: np.ndarray, centre: np.ndarray) -> Page:
    """A tree over the vectors, whose top page has the given centre."""
    if len(ids) <= PAGE:
        return Page(vectors, np.zeros(len(ids)), distance(vectors, centre), ids)
    # Centres are spread evenly over the distances from the page's centre.
    ranked = np.argsort(distance(vectors, centre), kind="stable")
    parts = min(PAGE, -(-len(ids) // (PAGE // 2)))
    centres = vectors[ranked[np.linspace(0, len(ids) - 1, parts).astype(int)]]
    square = (centres**2).sum(axis=1)
    owner = np.argmin(square - 2 * vectors @ centres.T, axis=1)
    if np.bincount(owner).max() > len(ids) // 2:  # many equal vectors: cut by count instead
        owner[ranked] = np.arange(len(ids)) * parts // len(ids)
    groups = [np.flatnonzero(owner == i) for i in np.unique(owner)]
    centres = centres[np.unique(owner)]
    return Page(
        centres,
        np.array([distance(vectors[g], c).max() for g, c in zip(groups, centres)]),
        distance(centres, centre),
        [build(ids[g], vectors[g], c) for g, c in zip(groups, centres)],
    )


def search(top: Page, query: np.ndarray, own_id: int, k: int) -> list[tuple[float, int]]:
    """The ``k`` largest ``(product, -id)`` over all vectors but the query's own."""
    length = np.sqrt(query @ query) * (1 + 1e-9)  # room for rounding in the stored distances
    best: list[tuple[float, int]] = []
    least = -np.inf
    waiting: list[tuple[float, int, float, Page]] = [(-np.inf, 0, np.inf, top)]
    pushed = 0
    while waiting:
        bound, _, at_centre, page = heappop(waiting)
        if -bound < least:
            break
        open_entries = np.flatnonzero(at_centre + length * (page.to_centre + page.radii) + 1e-6 >= least)
        product = page.vectors[open_entries] @ query
        if isinstance(page.below, list):
            upper = product + length * page.radii[open_entries] + 1e-6
            for i in np.flatnonzero(upper >= least):
                pushed += 1
                heappush(waiting, (-upper[i], pushed, product[i], page.below[open_entries[i]]))
            continue
        for i in np.flatnonzero(product >= least):
            entry = (float(product[i]), -int(page.below[open_entries[i]]))
            if entry[1] == -own_id:
                continue
            if len(best) < k:
                heappush(best, entry)
            elif entry > best[0]:
                heappushpop(best, entry)
        least = best[0][0] if len(best) == k else -np.inf
    return best


def highest(k: int):
    """Search of one tile, through a tree of its own, for the ``k`` largest products."""

    def search_tile(ids: np.ndarray, tile: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> tuple[list, list, list]:
        top = build(ids, tile, tile.mean(axis=0))
        rows = [(int(q), -i, int(s)) for q, query in zip(query_ids, queries) for s, i in search(top, query, int(q), k)]
        return tuple(map(list, zip(*rows))) if rows else ([], [], [])

    return search_tile


def highest_products(vectors: DataFrame, is_query, k: int = RESULTS) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` largest inner products of each query.

    ``vectors`` has ``vec_id`` and ``vector`` with whole-number components; products are exact
    below 2**53. Rows without an id and vectors that are NULL or hold NULL or non-finite
    components take no part. Rows that repeat an id count once.
    """
    return best_matches(vectors.where(usable(F.col("vector"))), is_query, k, "long", highest(k))


def embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest products of every fiftieth embedding, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * LEVELS).cast("double"))
    vectors = load(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    return highest_products(vectors.select("vec_id", steps.alias("vector")), F.col("vec_id") % QUERY_EVERY == 0)
