"""The inferred pair graph: connected components and Markov clustering.

Both are iterative DataFrame jobs; Markov clustering takes only large components that way, and
clusters each small one in a task. Every round is one set of joins and
aggregates keyed by vertex, its result checkpointed into the session's
checkpoint folder so the plan stays one round deep and a lost executor never
replays earlier rounds. The Spark driver reads only one number per round to decide
whether to stop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orthoplex.schemas import PAIR_KINDS

# Components of up to so many vertices are clustered as one matrix in a task.
MATRIX_VERTICES = 1000
# The neighbours of a vertex are looked through in so many parts, in different tasks.
HUB_PARTS = 64


def pair_edges(rows: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` for both directions of every inferred pair row.

    Better hits are not pairs and are left out. The weight is the normalized
    score, or the unnormalized one where the normalized score is NULL.
    Repeated rows give repeated edges; callers aggregate as they need.
    """
    pairs = rows.where(F.col("kind").isin(*PAIR_KINDS)).select(
        "sequence_id_a",
        "sequence_id_b",
        F.coalesce("normalized_score", "unnormalized_score").alias("weight"),
    )
    fwd = pairs.select(F.col("sequence_id_a").alias("src"), F.col("sequence_id_b").alias("dst"), "weight")
    bwd = pairs.select(F.col("sequence_id_b").alias("src"), F.col("sequence_id_a").alias("dst"), "weight")
    return fwd.unionByName(bwd)


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(vertex, label)`` with label the least vertex of its component.

    Every round turns the graph into flatter stars around lesser vertices, first for each
    vertex's greater neighbours, then for its lesser ones. Links merge on the way, so the
    table shrinks, and no step gathers a component in one place. Rounds stop when the
    links stay as they are, and an error is raised if they do not within ``max_rounds``.
    An edge is enough in one direction.
    """
    ends = edges.where(F.col("src") != F.col("dst"))
    links = ends.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    before = None
    for _ in range(max_rounds):
        # A vertex with very many neighbours has one link per part left when its links come together.
        links = _join_lesser(_join_lesser(_join_greater(links), HUB_PARTS)).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            centres = links.select(F.col("low").alias("vertex")).distinct()
            return links.select(F.col("high").alias("vertex"), F.col("low").alias("label")).unionByName(
                centres.withColumn("label", F.col("vertex"))
            )
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _join_greater(links: DataFrame) -> DataFrame:
    """Link every vertex's greater neighbours to the least vertex around it, itself included."""
    lesser = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("_centre"))
    return links.join(lesser, "low", "left").select("high", F.coalesce("_centre", "low").alias("low"))


def _join_lesser(links: DataFrame, parts: int = 1) -> DataFrame:
    """Link every vertex and its lesser neighbours to the least of them.

    A vertex's link to the least one stands for the vertex itself, its other links for those neighbours.
    With several ``parts``, the neighbours are dealt into so many and each part is joined by itself.
    """
    dealt = links.withColumn("_part", F.pmod(F.xxhash64("low"), F.lit(parts))).repartition("high", "_part").distinct()
    around = dealt.withColumn("_centre", F.min("low").over(Window.partitionBy("high", "_part")))
    vertex = F.when(F.col("low") == F.col("_centre"), F.col("high")).otherwise(F.col("low"))
    return around.select(vertex.alias("high"), F.col("_centre").alias("low")).distinct()


def component_table(labels: DataFrame) -> DataFrame:
    """``(sequence_id, component_id, component_size)`` from vertex labels."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("vertex").alias("sequence_id"), F.col("label").alias("component_id"), "component_size"
    )


def _normalize_columns(m: DataFrame) -> DataFrame:
    """Scale every column (``dst``) of a sparse matrix to sum 1."""
    sums = m.groupBy("dst").agg(F.sum("weight").alias("_col"))
    return m.join(sums, "dst").select("src", "dst", (F.col("weight") / F.col("_col")).alias("weight"))


def markov_matrix(
    weights: np.ndarray, inflation: float, prune_below: float, max_rounds: int, tolerance: float
) -> tuple[np.ndarray, bool]:
    """The final matrix of Markov clustering from one of weights, and whether it settled."""

    def normalized(columns: np.ndarray) -> np.ndarray:
        sums = columns.sum(axis=0)
        return columns / np.where(sums > 0, sums, 1)

    np.fill_diagonal(weights, weights.max(axis=0))
    m = normalized(weights)
    for _ in range(max_rounds):
        inflated = (m @ m) ** inflation
        inflated[inflated < prune_below * inflated.max(axis=0)] = 0
        before, m = m, normalized(inflated)
        if np.abs(m - before).max() <= tolerance:
            return m, True
    return m, False


def _clusters_in_task(edges: DataFrame, inflation: float, prune_below: float, max_rounds: int, tolerance: float) -> DataFrame:
    """``(vertex, label, settled)`` of components given as ``(component, src, dst, weight)``, each edge in one direction."""

    def cluster(component: pa.Table) -> pa.Table:
        # Vertices in ascending order, so that the result doesn't depend on the order of the rows.
        names = pc.unique(pa.chunked_array(component["src"].chunks + component["dst"].chunks))
        names = names.take(pc.sort_indices(names))
        weights = np.zeros((len(names), len(names)))
        src, dst = (pc.index_in(component[end], names).to_numpy() for end in ("src", "dst"))
        weights[src, dst] = weights[dst, src] = component["weight"].to_numpy()
        m, settled = markov_matrix(weights, inflation, prune_below, max_rounds, tolerance)
        a, b = np.nonzero(m)
        label, before = np.arange(len(names)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
        return pa.table({"vertex": names, "label": names.take(pa.array(label)), "settled": pa.array([settled] * len(names))})

    vertex = edges.schema["src"].dataType.simpleString()
    return edges.groupBy("component").applyInArrow(cluster, f"vertex {vertex}, label {vertex}, settled boolean")


def markov_clusters(
    edges: DataFrame,
    inflation: float = 2.0,
    prune_below: float = 1e-3,
    max_rounds: int = 100,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Markov clustering of a weighted undirected graph: ``(vertex, cluster_id)``.

    An edge is enough in one direction, and travels in one only; of repeated ones the heaviest counts.
    The matrix is a sparse ``(src, dst, weight)`` table with one column per
    vertex, self-loops weighted by the column's heaviest edge, and columns
    normalized to sum 1. Components don't affect each other, so each settles by itself, and those
    of up to ``MATRIX_VERTICES`` vertices do so within a task. Each round expands (sparse matrix square: a join on
    the shared index and a sum per cell), inflates (entrywise power, then
    column normalization) and drops entries below ``prune_below`` times the heaviest of their
    column, so that the equal entries of a large family all stay. An error is raised when
    the rounds run out. Rounds stop when no entry moves by more than
    ``tolerance``: past that point a column split evenly between two
    attractors only drifts apart by rounding, doubling each round. Clusters are the connected components of the final matrix,
    named by their least vertex; every vertex of the input lands in one.
    """
    ends = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), "weight"
    )
    weights = ends.groupBy("src", "dst").agg(F.max("weight").alias("weight")).where(F.col("weight") > 0).checkpoint()
    components = connected_components(weights)
    small = components.groupBy("label").agg((F.count(F.lit(1)) <= MATRIX_VERTICES).alias("small"))
    placed = components.join(small, "label").select(F.col("vertex").alias("src"), F.col("label").alias("component"), "small")
    weights = weights.join(placed, "src")
    found = _clusters_in_task(
        weights.where("small").select("component", "src", "dst", "weight"), inflation, prune_below, max_rounds, tolerance
    ).checkpoint()
    if not found.where("not settled").isEmpty():
        raise RuntimeError(f"clusters did not settle in {max_rounds} rounds")
    labels = found.select("vertex", "label")
    large = weights.where("not small").select("src", "dst", "weight")
    if not large.isEmpty():
        large = large.unionByName(large.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
        labels = labels.unionByName(_clusters_by_rounds(large, inflation, prune_below, max_rounds, tolerance))
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    return vertices.join(labels, "vertex", "left").select(
        "vertex", F.coalesce("label", "vertex").alias("cluster_id")
    )


def _clusters_by_rounds(
    weights: DataFrame, inflation: float, prune_below: float, max_rounds: int, tolerance: float
) -> DataFrame:
    """``(vertex, label)`` of Markov clustering with one set of joins per round, without clusters of one vertex."""
    loops = weights.groupBy("dst").agg(F.max("weight").alias("weight")).select(
        F.col("dst").alias("src"), "dst", "weight"
    )
    m = _normalize_columns(weights.unionByName(loops)).checkpoint()
    for _ in range(max_rounds):
        left = m.select(F.col("src"), F.col("dst").alias("_mid"), F.col("weight").alias("_a"))
        right = m.select(F.col("src").alias("_mid"), F.col("dst"), F.col("weight").alias("_b"))
        expanded = left.join(right, "_mid").groupBy("src", "dst").agg(F.sum(F.col("_a") * F.col("_b")).alias("weight"))
        inflated = expanded.select("src", "dst", F.pow("weight", inflation).alias("weight"))
        heaviest = inflated.groupBy("dst").agg(F.max("weight").alias("_most"))
        kept = inflated.join(heaviest, "dst").where(F.col("weight") >= prune_below * F.col("_most"))
        pruned = _normalize_columns(kept.select("src", "dst", "weight")).checkpoint()
        moved = (
            pruned.join(m.withColumnRenamed("weight", "_old"), ["src", "dst"], "full_outer")
            .where(F.abs(F.coalesce("weight", F.lit(0.0)) - F.coalesce("_old", F.lit(0.0))) > tolerance)
            .limit(1)
            .count()
        )
        m = pruned
        if moved == 0:
            break
    else:
        raise RuntimeError(f"clusters did not settle in {max_rounds} rounds")
    attractor_edges = m.select("src", "dst", "weight").unionByName(
        m.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    return connected_components(attractor_edges)
