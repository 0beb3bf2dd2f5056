"""Plan checks: no Python UDFs, no Cartesian products, pushed-down scans."""

import os

import pytest

from orthoplex.plans import group_jobs, pair_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [pair_jobs.orthologs, pair_jobs.better_hits, pair_jobs.best_hit_ranks, group_jobs.group_sizes]
)
def test_no_python_udf_and_no_cartesian_product(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = pair_jobs.distinct_queries(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<query_id:string,subject_id:string,query_taxon_id:bigint" in plan
    assert "percent_identity" not in plan.split("ReadSchema")[1].split(">")[0]
