"""Shape of the physical plans: no Cartesian product, one Python step, pruned scans."""

from __future__ import annotations

from cepdim import jobs
from tests.conftest import data_dir

# A salt made up for the tests.
SALT = "fixture-salt"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_has_no_product_and_no_python(spark):
    plan = plan_text(jobs.consolidate_addresses(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert "Window" not in plan


def test_exact_merge_deals_rows_out_before_it_hashes_them(spark):
    plan = plan_text(jobs.consolidate_addresses_exact(spark, data_dir("sf0.001")))
    after_dealing, before_dealing = plan.split("REBALANCE_PARTITIONS_BY_COL")
    assert after_dealing.count("HashAggregate(") == 2 and "Union" not in after_dealing
    assert "Union" in before_dealing


def test_dimension_has_one_python_step(spark):
    plan = plan_text(jobs.build_postal_dimension(spark, data_dir("sf0.001"), SALT))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_street_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.consolidate_addresses(spark, data_dir("sf0.001")))
    assert "log_complemento" not in plan and "dt_atualizacao" not in plan
