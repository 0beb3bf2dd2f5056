"""Meeting a set of query vectors with all vectors, block by block.

All vectors are dealt to tiles and the queries to blocks, both by a hash of the id and
both of bounded size. Every tile meets every block once, in a task of its own, which keeps
only the best few rows for each query; a ranking over those gives the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 4096
BLOCK_ROWS = 4096

# From tile ids, tile vectors, query ids and query vectors to (query_id, vec_id, score) columns.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[list, list, list]]


def usable(vector: Column) -> Column:
    """True for vectors that have components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a group, by id; of rows that repeat an id the least vector stays."""
    ids = table["vec_id"].to_numpy()
    flat = pa.chunked_array([c.flatten() for c in table["vector"].chunks]).to_numpy()
    vectors = flat.astype(np.float64).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if len(ids) > 1 and (np.diff(ids[order]) == 0).any():
        order = np.lexsort([*vectors.T[::-1], ids])
        order = order[np.append(True, np.diff(ids[order]) != 0)]
    return ids[order], vectors[order]


def best_matches(vectors: DataFrame, is_query: Column, k: int, score_type: str, search: Search) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest scores of each query.

    ``vectors`` has ``vec_id`` and ``vector``. Ties go to the smaller id. Vectors meet only
    vectors of their own length.
    """
    named = vectors.where(F.col("vec_id").isNotNull()).withColumn("length", F.size("vector"))
    rows, asked = named.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    tiles, blocks = max(1, -(-rows // TILE_ROWS)), max(1, -(-asked // BLOCK_ROWS))

    def deal(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumns(
            {own: F.pmod(F.xxhash64("vec_id"), F.lit(n)), other: F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<long>"))}
        )

    def meet(tile: pa.Table, block: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if tile.num_rows and block.num_rows:
            found = search(*matrix(tile), *matrix(block))
        kind = pa.int64() if score_type == "long" else pa.float64()
        columns = [pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), kind))]
        return pa.Table.from_arrays(columns, ["query_id", "vec_id", "score"])

    keys = ["length", "tile", "block"]
    left = deal(named, "tile", tiles, "block", blocks).groupBy(*keys)
    right = deal(named.where(is_query), "block", blocks, "tile", tiles).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(meet, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
