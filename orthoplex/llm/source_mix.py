"""Mixing overlapping sources to target weights by min-cost flow.

Documents are aggregated by membership pattern, the set of sources that hold them. Word
capacity flows from patterns to source quotas, and each further repetition of a pattern
costs more than the one before, so documents repeat only where a quota needs it. The flow
is then turned into documents: a seeded hash puts each document into one of many thin
slices of its pattern, and every unit of flow takes a run of slices.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orthoplex.llm.common import WORD, load, with_own_columns

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
# Slices per pattern: the mix misses a quota by half a slice, or half a document if that is more.
SLICES = 4096
SEED = 17

Source = str | None


def target_words(
    words: Mapping[Source, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE, cap: float = MAX_COPIES
) -> dict[Source, float]:
    """Share ``share`` times all words among the sources by weight.

    Sources, in code-point order with NULL last, take ``weights`` in turn. No target passes
    ``cap`` times the source's own words; what is above is shared again among the others.
    """
    order = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[Source, float] = {}
    left, free = share * sum(words.values()), list(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > cap * words[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        targets |= {s: float(cap * words[s]) for s in full}
        left -= sum(cap * words[s] for s in full)
        free = [s for s in free if s not in targets]
    return targets


def min_cost_flow(arcs: list[tuple], start, end) -> list[int]:
    """Largest flow of least cost; ``arcs`` are ``(from, to, capacity, cost)``.

    Sends flow along the cheapest open path until none is left. The graph has one node
    per pattern and source, so it is small whatever the number of documents.
    """
    ends, room, price, leaving = [], [], [], {}
    for a, b, capacity, cost in arcs:
        for node, other, space, c in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving.setdefault(node, []).append(len(ends))
            ends.append(other)
            room.append(space)
            price.append(c)
    while True:
        best, via, waiting = {start: 0}, {}, deque([start])
        while waiting:
            node = waiting.popleft()
            for i in leaving.get(node, ()):
                cost = best[node] + price[i]
                if room[i] > 0 and cost < best.get(ends[i], float("inf")):
                    best[ends[i]], via[ends[i]] = cost, i
                    waiting.append(ends[i])
        if end not in via:
            return [room[2 * k + 1] for k in range(len(arcs))]
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = ends[via[node] ^ 1]
        amount = min(room[i] for i in path)
        for i in path:
            room[i] -= amount
            room[i ^ 1] += amount


def route(
    patterns: Mapping[tuple[Source, ...], int], quotas: Mapping[Source, float], max_copies: int = MAX_COPIES
) -> dict[tuple[Source, ...], list[tuple[Source, int]]]:
    """Words that each pattern gives to each of its sources."""
    arcs = [("start", ("pattern", p), words, copy) for p, words in patterns.items() for copy in range(max_copies)]
    given = [(p, s) for p in patterns for s in dict.fromkeys(p)]
    arcs += [(("pattern", p), ("source", s), max_copies * patterns[p], 0) for p, s in given]
    arcs += [(("source", s), "end", round(words), 0) for s, words in quotas.items()]
    flow = min_cost_flow(arcs, "start", "end")[max_copies * len(patterns) :]
    routed: dict = {p: [] for p in patterns}
    for (p, s), words in zip(given, flow):
        if words:
            routed[p].append((s, words))
    return routed


def mix(
    df: DataFrame,
    quota_rule: Callable[[Mapping[Source, int]], Mapping[Source, float]] = target_words,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Add ``taken_for`` to documents: the source that each copy in the mix counts for.

    ``df`` has ``doc_id``, ``size`` (words) and ``members``, an array of the sources that
    hold the document, in which NULL is a source of its own. ``quota_rule`` maps the words
    of each source to its target. A document that the mix leaves out has an empty array;
    a source's target and words are added as ``target`` and ``source_size`` when the
    document has just one source. The driver sees one row per pattern. The same
    seed selects the same documents again.
    """
    spark = df.sparkSession
    df = df.withColumns(
        {
            "members": F.array_sort(F.array_distinct("members")),
            "_slice": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLICES)).cast("int"),
        }
    )
    slices = df.groupBy("members", "_slice").agg(F.sum("size").alias("words")).checkpoint()
    patterns = {tuple(r[0]): r[1] for r in slices.groupBy("members").agg(F.sum("words")).collect()}
    words: dict[Source, int] = {}
    for members, n in patterns.items():
        for s in members:
            words[s] = words.get(s, 0) + n
    quotas = quota_rule(words)
    flow = []
    for members, given in route(patterns, quotas, max_copies).items():
        end = 0
        for source, n in given:
            flow.append((list(members), patterns[members], source, end, end := end + n))
    flow_table = spark.createDataFrame(
        flow, "members array<string>, mass long, source string, first_word long, end_word long"
    )
    # Slices of a pattern lie end to end, once per copy; a run of flow takes those whose middle it covers.
    before = Window.partitionBy("members").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    middles = slices.withColumn("middle", F.coalesce(F.sum("words").over(before), F.lit(0)) + F.col("words") / 2)
    runs = (
        middles.withColumn("copy", F.explode(F.array(*(F.lit(i) for i in range(max_copies)))))
        .join(F.broadcast(flow_table), "members")
        .where((F.col("copy") * F.col("mass") + F.col("middle")).between(F.col("first_word"), F.col("end_word") - 0.25))
        .groupBy("members", "copy", "source")
        .agg(F.min("_slice").alias("low"), F.max("_slice").alias("high"))
        .groupBy("members")
        .agg(F.sort_array(F.collect_list(F.struct("copy", "low", "high", "source"))).alias("_runs"))
    )
    source_table = spark.createDataFrame(
        [([s], words[s], float(quotas[s])) for s in words],
        "members array<string>, source_size long, target double",
    )
    here = F.filter("_runs", lambda r: F.col("_slice").between(r["low"], r["high"]))
    return (
        df.join(F.broadcast(runs), "members", "left")
        .join(F.broadcast(source_table), "members", "left")
        .withColumn("taken_for", F.coalesce(F.transform(here, lambda r: r["source"]), F.array().cast("array<string>")))
        .drop("_runs", "_slice")
    )


def with_membership(docs: DataFrame) -> DataFrame:
    """Documents with their word count (NULL text: 0) and their source as the only member."""
    return docs.withColumns(
        {
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
            "members": F.array("source"),
        }
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    docs = with_membership(load(spark, tables_dir, "documents")).select("doc_id", "size", "members")
    return mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("taken_for")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document once for every copy taken, with its own columns."""
    repeat = lambda df: mix(with_membership(df)).withColumn("_copy", F.explode("taken_for"))
    return with_own_columns(docs, ["doc_id", "text", "source"], repeat)
