"""Search runs through time: as-of joins, run comparison and runs that stall while hits stream in."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orthoplex.operators import comparisons as cmp
from orthoplex.operators import runs as rn
from orthoplex.schemas import HITS_SCHEMA, SEARCH_RUNS_SCHEMA
from orthoplex.streaming import stalls
from orthoplex.streaming.batches import read_batches

from helpers import bag

DAY = dt.datetime(2026, 5, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def runs_df(spark, rows):
    """Runs from ``(run_id, species, status, finished, n_queries)``, times in days."""
    return spark.createDataFrame(
        [(r, taxon, "v1", "db", -5, n, DAY, day(done), status) for r, taxon, status, done, n in rows], SEARCH_RUNS_SCHEMA
    )


RUNS = [
    (1, 9, "finished", 2, 10),
    (2, 9, "finished", 5, 10),
    (3, 9, "finished", 5, 10),  # a tie: the greater id counts
    (4, 9, "failed", 6, 10),
    (5, 9, "finished", 8, 10),
    (6, 9, "running", None, 10),
    (7, 4, "running", None, 10),
    (8, 4, "finished", None, 10),
    (9, 6, "finished", 3, None),
]


def test_current_run_is_the_latest_finished_one(spark):
    rows = [(i, taxon, day(at)) for i, (taxon, at) in enumerate([(9, n) for n in range(10)] + [(4, 5), (6, 3), (6, 2), (None, 5), (9, None), (77, 5)])]
    asked = spark.createDataFrame(rows, "id int, taxon bigint, at timestamp")
    got = {r.id: r.run for r in rn.with_current_run(asked, "taxon", "at", runs_df(spark, RUNS), "run").collect()}

    def latest(taxon, at):
        done = [(d, r) for r, t, status, d, _ in RUNS if status == "finished" and d is not None and t == taxon and at and day(d) <= at]
        return max(done)[1] if done else None

    assert got == {i: latest(taxon, at) for i, taxon, at in rows}
    assert got[5] == 3 and got[1] is None


def test_previous_run_is_the_one_that_was_replaced(spark):
    assert bag(rn.previous_runs(runs_df(spark, RUNS)).collect()) == bag([(9, 3)])


def test_pair_changes_add_up_to_both_results(spark):
    schema = "kind string, sequence_id_a string, sequence_id_b string, unnormalized_score double"
    before = [("ortholog", "a", "b", 5.0), ("ortholog", "a", "b", 4.0), ("inparalog", "c", "d", 1.0), ("coortholog", "e", "f", 2.0), ("betterhit", "x", "y", None)]
    after = [("ortholog", "a", "b", 5.0000001), ("inparalog", "c", "d", 1.1), ("ortholog", "e", "f", 2.0), ("ortholog", "g", "h", 3.0)]
    got = {(r[0], r[1]): r.change for r in cmp.pair_changes(*(spark.createDataFrame(r, schema) for r in (before, after))).collect()}
    assert got == {("a", "b"): "kept", ("c", "d"): "changed", ("e", "f"): "changed", ("g", "h"): "gained"}
    back = {(r[0], r[1]): r.change for r in cmp.pair_changes(*(spark.createDataFrame(r, schema) for r in (after, before))).collect()}
    assert back == got | {("g", "h"): "lost"}


def test_stalled_runs_are_reported_withdrawn_and_never_doubled(spark, scratch):
    runs = runs_df(spark, [(1, 9, "running", None, 3), (2, 4, "running", None, 2), (3, 6, "failed", 1, 5), (4, 6, "running", None, None)])

    def arrive(*rows):
        """Hits of ``(run, query, day)`` in one new file."""
        hits = [(q, "4|s", 9, 4, 1.0, -9, 90.0, 90.0, run, day(at)) for run, q, at in rows]
        spark.createDataFrame(hits, HITS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/hits")
        found = stalls.stalled_runs_stream(spark, f"{scratch}/hits", runs, f"{scratch}/out").collect()
        return {r.run_id: r.n_seen for r in found}

    assert arrive((1, "9|a", 0), (1, "9|a", 0), (2, "9|a", 1), (2, "9|b", 1), (3, None, 0), (4, "9|a", 0)) == {}
    assert arrive((7, "9|a", 4.5)) == {1: 1, 3: 0}  # run 2 is complete, and run 4 has no number of queries
    assert arrive((3, "9|c", 1.6)) == {1: 1}  # a late row counts, and run 3 is not silent for long enough
    assert arrive((1, "9|b", 5)) == {3: 1}  # run 1 goes on
    assert arrive((7, "9|b", 8)) == {3: 1}  # exactly 72 hours are not too long
    assert arrive((7, "9|b", 8.1)) == {1: 2, 3: 1}
    judged = read_batches(spark, f"{scratch}/out/judged", stalls._schema(spark, stalls.JUDGED))
    for batch_id in range(6):  # repeating a batch after a restart gives the same judgements
        stored = judged.where(F.col("batch_id") == batch_id).drop("batch_id")
        assert bag(stalls.judge_runs(spark, f"{scratch}/out", batch_id).collect()) == bag(stored.collect())


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_no_hits_stall_no_runs(spark, scratch, rows):
    hits = [(None, None, 9, 4, 1.0, -9, 90.0, 90.0, 1, None) for _ in rows]
    spark.createDataFrame(hits, HITS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/hits")
    assert stalls.stalled_runs_stream(spark, f"{scratch}/hits", runs_df(spark, RUNS), f"{scratch}/out").count() == 0


def test_hit_counts_of_one_level_at_a_time_equal_counting_by_hand(spark):
    from itertools import product

    from orthoplex.operators.summaries import hit_count_cube

    hits = [(q, s, int(q[0]), int(s[0]), 1.0, e, 90.0, 90.0, 1, DAY) for q, s, e in [("9|a", "4|x", -9), ("9|a", "4|y", -1), ("9|b", "9|a", -9), ("4|x", "9|b", -9), ("4|x", "9|b", -9)]]
    hits.append((None, "9|b", 4, 9, 1.0, -9, 90.0, 90.0, 1, DAY))
    cube = hit_count_cube(spark.createDataFrame(hits, HITS_SCHEMA), -9)
    assert "Expand" not in cube._jdf.queryExecution().toString()  # no row is copied for every level
    want = {}
    for (q, _, a, b, _, e, *_), summed in product(hits, product((False, True), repeat=3)):
        key = tuple(None if out else v for v, out in zip((a, b, q and e <= -5), summed))
        want.setdefault((sum(bit for bit, out in zip((4, 2, 1), summed) if out), *key), []).append(q)
    assert {tuple(r) for r in cube.collect()} == {(*k, len(v), len(set(v) - {None})) for k, v in want.items()}
