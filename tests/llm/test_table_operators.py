"""Sharding, mixing, vector search and the pipeline."""

import itertools
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from orthoplex.llm import block_neighbours, hilbert_shards, metric_tree, source_mix


def test_curve_visits_every_cell_in_single_steps(spark):
    for dims, bits in ((2, 3), (3, 2)):
        cells = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=dims)), [f"c{i}" for i in range(dims)])
        at = hilbert_shards.hilbert_index([F.col(c).cast("int") for c in cells.columns], bits)
        walk = [tuple(r)[:-1] for r in cells.withColumn("at", at).orderBy("at").collect()]
        assert [r.at for r in cells.select(at.alias("at")).orderBy("at").collect()] == list(range(len(walk)))
        assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(walk, walk[1:]))


def test_shards_are_even_and_gapless(spark):
    rows = [(i // 2, f"s{i % 5}" if i % 7 else None, "en", i * i % 90, 1 + i % 13, i // 2) for i in range(333)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, size long, text_crc32 long")
    for law in ("rows", "bytes"):
        got = hilbert_shards.shard(docs, law=law).collect()
        slots = {}
        for r in got:
            slots.setdefault(r.shard, []).append(r)
        assert len(got) == 333 and all(sorted(r.slot for r in s) == list(range(len(s))) for s in slots.values())
        sizes = [len(s) if law == "rows" else sum(r.size for r in s) for s in slots.values()]
        assert max(sizes) - min(sizes) <= (1 if law == "rows" else 26)
    assert hilbert_shards.shard(docs.limit(0)).count() == 0


def test_targets_stop_at_twice_a_source():
    got = source_mix.target_words({"b": 1000, "a": 10, None: 400})
    assert got["a"] == 20 and abs(sum(got.values()) - 1.5 * 1410) < 1e-6
    assert got["b"] < 2000 and abs(got[None] / got["b"] - 2) < 1e-6 or got[None] == 800


def test_flow_repeats_only_where_a_quota_needs_it():
    patterns = {("a",): 100, ("a", "b"): 100, ("b",): 10}
    routed = source_mix.route(patterns, {"a": 100, "b": 110})
    assert routed == {("a",): [("a", 100)], ("a", "b"): [("b", 100)], ("b",): [("b", 10)]}
    short = source_mix.route(patterns, {"a": 0, "b": 220})
    assert sum(n for _, n in short[("b",)]) == 20 and short[("a", "b")] == [("b", 200)]


def test_mix_meets_quotas_of_overlapping_sources(spark):
    rows = [(i, 10 + i % 7, [["a"], ["b"], ["a", "b"], [None]][i % 4]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, members array<string>")
    quotas = {"a": 20000.0, "b": 9000.0, None: 13000.0}
    taken = source_mix.mix(docs, lambda words: quotas).collect()
    words = Counter()
    for r in taken:
        assert len(r.taken_for) <= 2 and set(r.taken_for) <= set(r.members)
        words.update({s: r.size * r.taken_for.count(s) for s in set(r.taken_for)})
    assert len(taken) == 4000 and all(abs(words[s] - q) < 0.01 * q for s, q in quotas.items())
    assert source_mix.mix(docs.limit(0)).count() == 0


def vectors(spark, seed):
    rng = np.random.default_rng(seed)
    found = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)).round(2))]
    found += [(300 + i, found[0][1]) for i in range(20)]  # ties
    odd = [(400, None), (450, [0.0] * 8), (401, [float("nan")] + [1.0] * 7), (402, [None] + [1.0] * 7), (None, [1.0] * 8), (403, [])]
    repeated = [found[5]]
    return found, spark.createDataFrame(found + odd + repeated, "vec_id long, vector array<double>")


def ranked(score, found, k):
    for q, query in found:
        if q % 50 == 0:
            best = sorted((-score(np.array(query), np.array(v)), i) for i, v in found if i != q)[:k]
            yield from ((q, rank, i) for rank, (_, i) in enumerate(best, 1))


def test_neighbours_equal_brute_force(spark):
    found, table = vectors(spark, 5)
    got = block_neighbours.neighbours(table, F.col("vec_id") % 50 == 0).collect()
    cosine = lambda a, b: round(float((a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum())), 12)
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == set(ranked(cosine, found, 5))


def test_tree_finds_the_highest_products(spark):
    found, table = vectors(spark, 6)
    whole = table.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 100).cast("double")))
    steps = [(i, np.floor(np.array(v) * 100).tolist()) for i, v in found]
    got = metric_tree.highest_products(whole.where("vec_id is null or vec_id != 450"), F.col("vec_id") % 50 == 0).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == set(ranked(lambda a, b: int(a @ b), steps, 5))
