"""Restarts, replays, approximate answers and sampling, checked against exact results."""

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from orthoplex.operators import summaries as sm
from orthoplex.plans import group_jobs, stream_jobs
from orthoplex.plans.pair_jobs import infer_pairs, run_pair_inference
from orthoplex.plans.pairs import PairInference, StageStop, pair_rows
from orthoplex.plans.tables import load_hits, load_search_runs
from orthoplex.sources.hit_store import HitStore
from orthoplex.sources.hits import invalid_hits, valid_hits
from orthoplex.operators.runs import latest_run_hits
from orthoplex.streaming import batches
from orthoplex.streaming import hits as sh

from helpers import bag


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_pair_inference_resumes_after_a_stop(spark, small, scratch):
    hits = load_hits(spark, small)
    job = f"{scratch}/job"
    with pytest.raises(StageStop):
        PairInference(spark, hits, job, stop_after="better_hits").run()
    resumed = PairInference(spark, hits, job, resume=True)
    rows = pair_rows(resumed.run())
    assert "orthologs" not in resumed.computed and "coorthologs" in resumed.computed
    fresh = run_pair_inference(spark, hits, f"{scratch}/fresh")
    assert bag(rows.collect()) == bag(fresh.collect())


def test_stream_validation_is_exactly_once_across_restarts(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 1)
    src = f"{scratch}/src"
    hits = load_hits(spark, small)
    # Three input files arrive one per batch.
    for i in range(3):
        hits.where(F.pmod(F.hash("query_id", "subject_id", "reported_at"), F.lit(3)) == i).coalesce(1).write.parquet(
            f"{src}/part{i}"
        )
    files = sorted(
        os.path.join(root, f) for root, _, fs in os.walk(src) for f in fs if f.endswith(".parquet")
    )
    flat = f"{scratch}/flat"
    os.makedirs(flat)
    for i, f in enumerate(files):
        os.link(f, f"{flat}/hits-{i}.parquet")
    out = f"{scratch}/out"
    first = sh.validate_hits_stream(spark, flat, out).count()
    again = sh.validate_hits_stream(spark, flat, out)
    assert first == again.count()
    assert bag(again.collect()) == bag(valid_hits(hits).collect())
    assert sh.read_quarantine(spark, out).count() == invalid_hits(hits).count()


def test_a_backlog_of_small_files_is_one_batch(spark, small, scratch):
    load_hits(spark, small).repartition(6).write.parquet(f"{scratch}/hits")
    assert sh.validate_hits_stream(spark, f"{scratch}/hits", f"{scratch}/out").count() == valid_hits(load_hits(spark, small)).count()
    assert len([name for name in os.listdir(f"{scratch}/out/hits") if name.startswith("batch_id=")]) == 1


@pytest.mark.parametrize(
    ("table", "key", "stream", "batch"),
    [
        ("hits", "reported_at", stream_jobs.stream_infer_pairs, infer_pairs),
        ("group_lines", "line_no", stream_jobs.stream_ancestor_report, group_jobs.ancestor_report),
    ],
)
def test_derived_streams_take_up_files_that_arrive_later(spark, small, scratch, table, key, stream, batch):
    for name in ("taxonomy", "clade_panels"):
        os.symlink(f"{small}/{name}.parquet", f"{scratch}/{name}.parquet")
    rows = spark.read.parquet(f"{small}/{table}.parquet")

    def arrive(part):
        rows.where(F.pmod(F.hash(key), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{scratch}/{table}.parquet")

    arrive(0)
    arrive(1)
    early = stream(spark, scratch, f"{scratch}/out").count()
    arrive(2)
    late = stream(spark, scratch, f"{scratch}/out")
    assert 0 < early < late.count()
    assert bag(late.collect()) == bag(batch(spark, small).collect())


def test_hit_store_replay_changes_nothing(spark, small, scratch):
    hits = valid_hits(load_hits(spark, small))
    runs = load_search_runs(spark, small)
    store = HitStore(spark, f"{scratch}/store")
    halves = [hits.where(F.col("reported_at") < "2026-06-01"), hits.where(F.col("reported_at") >= "2026-06-01")]
    assert store.merge("b1", halves[0])
    assert store.merge("b2", halves[1])
    assert not store.merge("b1", halves[0])
    assert bag(store.read(runs).collect()) == bag(latest_run_hits(hits, runs).collect())


def test_approx_distinct_queries_within_tolerance(spark, data_root):
    hits = valid_hits(load_hits(spark, os.path.join(data_root, "sf0.01")))
    est = {r[0]: r[1] for r in sm.approx_distinct_queries_per_taxon(hits).collect()}
    exact = {r[0]: r[1] for r in hits.groupBy("query_taxon_id").agg(F.count_distinct("query_id")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n <= 100 else 0.15 * n)


def test_heavy_taxa_include_every_large_share(spark, data_root):
    hits = valid_hits(load_hits(spark, os.path.join(data_root, "sf0.01")))
    total = hits.count()
    heavy = {r["query_taxon_id"]: r["n_est"] for r in sm.heavy_query_taxa(hits).collect()}
    exact = {r[0]: r[1] for r in hits.groupBy("query_taxon_id").count().collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in heavy and abs(heavy[k] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert k not in heavy


def test_score_quantiles_are_close_in_rank(spark):
    rows = [(1, 2, float(v)) for v in range(1, 201)] + [(3, 4, 5.0)]
    orth = spark.createDataFrame(rows, "taxon_id_a bigint, taxon_id_b bigint, unnormalized_score double")
    got = {(r[0], r[1]): r for r in sm.approx_ortholog_score_quantiles(orth).collect()}
    r = got[(1, 2)]
    assert r["n"] == 200
    assert abs(r["p50"] - 100) <= 2 and abs(r["p90"] - 180) <= 2
    assert got[(3, 4)]["p50"] == 5.0


def test_sample_is_reproducible_and_about_one_percent(spark, data_root):
    hits = valid_hits(load_hits(spark, os.path.join(data_root, "sf0.01")))
    a = sm.sample_hits(hits)
    assert bag(a.collect()) == bag(sm.sample_hits(hits.repartition(5)).collect())
    counts = {r[0]: r[1] for r in hits.groupBy("query_taxon_id").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("query_taxon_id").count().collect()}
    for k, n in counts.items():
        assert abs(kept.get(k, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_markov_clusters_cover_every_vertex_and_refine_components(spark):
    from orthoplex.operators.graph import connected_components, markov_clusters

    # Two triangles joined by one weak edge, and a separate pair (made-up ids).
    edges = [("a", "b", 1.0), ("b", "c", 1.0), ("a", "c", 1.0), ("d", "e", 1.0), ("e", "f", 1.0),
             ("d", "f", 1.0), ("c", "d", 0.05), ("x", "y", 1.0)]
    both = edges + [(d, s, w) for s, d, w in edges]
    df = spark.createDataFrame(both, "src string, dst string, weight double")
    clusters = {r["vertex"]: r["cluster_id"] for r in markov_clusters(df).collect()}
    assert set(clusters) == set("abcdefxy")
    assert clusters["a"] == clusters["b"] == clusters["c"] == "a"
    assert clusters["d"] == clusters["e"] == clusters["f"] == "d"
    assert clusters["x"] == clusters["y"] == "x"
    comps = {r["vertex"]: r["label"] for r in connected_components(df).collect()}
    assert len(set(comps.values())) == 2


def test_components_settle_each_by_itself_and_as_in_joint_rounds(spark, monkeypatch):
    import random

    from orthoplex.operators import graph

    pick = random.Random(7)
    families = [[f"f{f}s{i}" for i in range(pick.randrange(2, 9))] for f in range(12)]
    edges = [(a, b, pick.uniform(0.2, 2)) for names in families for a, b in zip(names, names[1:])]
    edges += [(*pick.sample(names, 2), pick.uniform(0.2, 2)) for names in families for _ in range(4)]
    both = spark.createDataFrame(edges + [(b, a, w) for a, b, w in edges], "src string, dst string, weight double")

    with monkeypatch.context() as patch:
        patch.setattr(graph, "_clusters_by_rounds", None)  # small components need no joint rounds
        alone = bag(graph.markov_clusters(both).collect())
    monkeypatch.setattr(graph, "MATRIX_VERTICES", 0)
    assert alone == bag(graph.markov_clusters(both).collect())
    assert len({cluster for _, cluster in alone}) >= 12


def test_classifier_beats_the_evalue_ranking(spark, data_root):
    from orthoplex.operators.classifier import fit_ortholog_classifier
    from orthoplex.plans.pair_jobs import _repaired
    from orthoplex.plans.tables import load_curated_pairs

    tables = os.path.join(data_root, "sf0.01")
    result = fit_ortholog_classifier(_repaired(spark, tables), load_curated_pairs(spark, tables))
    assert result.n_held_out > 0
    assert result.held_out_auc >= result.baseline_auc
    p = result.scored.agg(F.min("p_ortholog"), F.max("p_ortholog")).first()
    assert 0.0 <= p[0] <= p[1] <= 1.0


def test_hourly_counts_match_a_batch_count(spark, small, scratch):
    got = sh.hourly_hit_counts_stream(spark, os.path.join(small, "hits.parquet"), f"{scratch}/h")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    want = con.execute(
        f"SELECT count(*) FROM read_parquet('{small}/hits.parquet') WHERE query_id IS NOT NULL "
        "AND subject_id IS NOT NULL AND evalue_exp IS NOT NULL AND evalue_mant >= 0 "
        "AND percent_match BETWEEN 0 AND 100 "
        "AND TRY_CAST(regexp_extract(query_id, '^([0-9]+)[|]', 1) AS BIGINT) = query_taxon_id "
        "AND TRY_CAST(regexp_extract(subject_id, '^([0-9]+)[|]', 1) AS BIGINT) = subject_taxon_id"
    ).fetchall()[0][0]
    assert got.agg(F.sum("n_hits")).first()[0] == want


def test_grouping_agreement_matches_pair_enumeration(spark):
    from itertools import combinations

    # Two made-up groupings of sequences s1..s7; s7 is only in the first.
    first = [("s1", "A"), ("s2", "A"), ("s3", "A"), ("s4", "B"), ("s5", "B"), ("s6", "C"), ("s7", "C")]
    second = [("s1", "X"), ("s2", "X"), ("s3", "Y"), ("s4", "Y"), ("s5", "Y"), ("s6", "Z")]
    got = sm.grouping_agreement(
        spark.createDataFrame(first, "sequence_id string, group string"),
        spark.createDataFrame(second, "sequence_id string, group string"),
    ).first()
    shared = {s for s, _ in first} & {s for s, _ in second}

    def together(grouping):
        by = {}
        for s, g in grouping:
            if s in shared:
                by.setdefault(g, set()).add(s)
        return {frozenset(p) for members in by.values() for p in combinations(sorted(members), 2)}

    p1, p2 = together(first), together(second)
    assert (got["n_sequences"], got["pairs_first"], got["pairs_second"], got["pairs_both"]) == (
        len(shared),
        len(p1),
        len(p2),
        len(p1 & p2),
    )
    assert got["precision"] == len(p1 & p2) / len(p1)
    assert got["recall"] == len(p1 & p2) / len(p2)


def test_hit_store_keeps_rows_of_a_run_that_is_chosen_later(spark, small, scratch):
    import datetime as dt

    runs = load_search_runs(spark, small).limit(1).withColumn("query_taxon_id", F.lit(9).cast("bigint"))
    runs = runs.withColumns({"run_id": F.lit(7).cast("bigint"), "status": F.lit("running"), "finished_at": F.lit(None).cast("timestamp")})
    older = runs.withColumns({"run_id": F.lit(6).cast("bigint"), "status": F.lit("finished"), "finished_at": F.lit(dt.datetime(2026, 5, 2))})
    hits = valid_hits(load_hits(spark, small)).limit(2).withColumns(
        {"query_taxon_id": F.lit(9).cast("bigint"), "run_id": F.lit(7).cast("bigint")}
    )
    store = HitStore(spark, f"{scratch}/store")
    store.merge("first", hits)
    assert store.read(runs.unionByName(older)).count() == 0
    store.merge("second", hits)
    finished = runs.withColumns({"status": F.lit("finished"), "finished_at": F.lit(dt.datetime(2026, 6, 2))})
    assert store.read(finished.unionByName(older)).count() == 4


def test_markov_clustering_keeps_a_large_family_whole(spark):
    from orthoplex.operators.graph import markov_clusters

    clique = [(f"s{i:02}", f"s{j:02}", 1.0) for i in range(12) for j in range(12) if i != j]
    edges = spark.createDataFrame(clique, "src string, dst string, weight double")
    assert {r.cluster_id for r in markov_clusters(edges, prune_below=0.1).collect()} == {"s00"}
    path = [("a", "b", 1.0), ("b", "a", 1.0), ("b", "c", 0.5), ("c", "b", 0.5)]
    with pytest.raises(RuntimeError):
        markov_clusters(spark.createDataFrame(path, "src string, dst string, weight double"), max_rounds=1)


def test_components_of_a_long_chain_and_a_hub(spark):
    from orthoplex.operators.graph import connected_components

    chain = [(i, i + 1) for i in range(0, 200)]
    hub = [(1000, i) for i in range(1001, 1200)]
    labels = connected_components(spark.createDataFrame(chain + hub, "src long, dst long")).collect()
    assert {(r.vertex, r.label) for r in labels} == {(i, 0) for i in range(201)} | {(i, 1000) for i in range(1000, 1200)}


def test_pair_tables_keep_outer_white_space_tabs_and_quotes(spark, scratch):
    from orthoplex.schemas import BETTER_HIT
    from orthoplex.sources.pair_tables import read_table, write_table

    rows = [("10|a ", ' 10|"b"', 10, -5, 1.5), ("10|\tc", "10|d\n", 10, -6, 0.1)]
    table = spark.createDataFrame(rows, "query_id string, subject_id string, taxon_id long, evalue_exp int, evalue_mant double")
    write_table(table, f"{scratch}/better", BETTER_HIT)
    assert bag(read_table(spark, f"{scratch}/better", BETTER_HIT).collect()) == bag(rows)


def test_resumable_job_sees_replaced_input(spark, small, scratch):
    from orthoplex.plans.pair_jobs import infer_pairs, infer_pairs_resumable

    hits = load_hits(spark, small)
    hits.write.parquet(f"{scratch}/hits.parquet")
    infer_pairs_resumable(spark, scratch)
    hits.where("query_taxon_id % 2 = 0").write.mode("overwrite").parquet(f"{scratch}/hits.parquet")
    assert bag(infer_pairs_resumable(spark, scratch).collect()) == bag(infer_pairs(spark, scratch).collect())


def test_rollup_of_no_pairs_has_a_total(spark):
    none = spark.createDataFrame([], "kind string, taxon_id_a long")
    assert [tuple(r) for r in sm.pair_count_rollup(none).collect()] == [("all", None, None, 0)]
