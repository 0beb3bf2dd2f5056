"""The hit store: pruned reads, compaction and replays."""

import os
import shutil

from pyspark.sql import functions as F

from orthoplex.operators.runs import chosen_runs, latest_run_hits
from orthoplex.plans.tables import load_hits, load_search_runs
from orthoplex.sources.hit_store import HitStore
from orthoplex.sources.hits import valid_hits

from helpers import bag


def test_compaction_drops_superseded_runs_and_nothing_else(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    hits, runs = valid_hits(load_hits(spark, small)), load_search_runs(spark, small)
    store = HitStore(spark, f"{scratch}/store")
    store.compact(runs)  # an empty store
    early, late = hits.where("reported_at < '2026-06-01'"), hits.where("reported_at >= '2026-06-01'")
    assert store.merge("early", early)
    store.compact(runs)
    shutil.rmtree(f"{scratch}/store/batches/batch=early")
    assert store.merge("late", late) and not store.merge("early", early) and not store.merge("late", late)
    want = bag(latest_run_hits(hits, runs).collect())
    assert bag(store.read(runs).collect()) == want
    store.compact(runs)
    assert bag(store.read(runs).collect()) == want
    ended = runs.where("status != 'running'").join(chosen_runs(runs), "query_taxon_id").where("run_id != chosen_run_id")
    kept = hits.join(ended.select("query_taxon_id", "run_id"), ["query_taxon_id", "run_id"], "left_anti")
    assert hits.count() > kept.count() and bag(store.stored().collect()) == bag(kept.select(*hits.columns).collect())


def test_reading_a_species_opens_only_its_chosen_run(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    hits, runs = valid_hits(load_hits(spark, small)), load_search_runs(spark, small)
    store = HitStore(spark, f"{scratch}/store")
    store.merge("all", hits)
    taxon = runs.join(hits.select("run_id").distinct(), "run_id").groupBy("query_taxon_id").count().orderBy(F.desc("count")).first()[0]
    rows = store.read_species(taxon, runs)
    assert bag(rows.collect()) == bag(latest_run_hits(hits, runs).where(F.col("query_taxon_id") == taxon).collect())
    scan = rows._jdf.queryExecution().executedPlan().toString()
    filters = scan[scan.index("PartitionFilters") :].split("PushedFilters")[0]
    assert "query_taxon_id" in filters and "run_id" in filters
