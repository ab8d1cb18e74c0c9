"""Plan shape: no Python evaluation, one scan per input, pruned columns."""

import inspect

import pytest

from roadtally.plans import quality_jobs, report_jobs, summary_jobs

PURE_JOBS = [f for m in (summary_jobs, report_jobs, quality_jobs)
             for n, f in inspect.getmembers(m, inspect.isfunction)
             if f.__module__ == m.__name__ and not n.startswith("_")
             and n not in ("month_export_rows", "published_summary", "boundaries",
                           "list_months", "scan_month_summary")]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS, ids=[f.__name__ for f in PURE_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = physical_plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_summary_scans_and_prunes(spark, sf001):
    plan = physical_plan(summary_jobs.commune_month_summary_frame(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    caract = [s for s in scans if "caract.parquet" in s]
    vehicules = [s for s in scans if "vehicules.parquet" in s]
    usagers = [s for s in scans if "usagers.parquet" in s]
    assert len(caract) == len(vehicules) == 1 and len(usagers) == 2
    assert "ReadSchema: struct<num_acc:string,mois:string,com:string>" in caract[0]
    assert "IsNotNull(com)" in caract[0]
    assert "ReadSchema: struct<num_acc:string>" in vehicules[0]
    # One scan feeds the child aggregate, the other only the long-text path.
    assert any("ReadSchema: struct<num_acc:string,grav:string,sexe:string>" in s for s in usagers)
    assert any("ReadSchema: struct<num_acc:string,grav:string>" in s for s in usagers)


def test_child_aggregate_is_hash_based(spark, sf001):
    plan = physical_plan(summary_jobs.enriched_accidents(spark, sf001))
    sort_aggs = [line for line in plan.splitlines() if "SortAggregate" in line]
    assert all("max(grav" in line for line in sort_aggs)
    assert "HashAggregate(keys=[num_acc" in plan


def test_child_aggregate_is_partial_before_shuffle(spark, sf001):
    plan = physical_plan(summary_jobs.enriched_accidents(spark, sf001))
    assert "partial_count" in plan
