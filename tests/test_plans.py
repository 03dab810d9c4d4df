"""Plan-shape checks: what the text jobs must not do at scale."""

import re

import pytest

from marklink import jobs
from marklink.operators import tokenize
from marklink.rules import ATOM_PATTERN
from tests.conftest import tables_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    """The whole final plan; those of subqueries, which stand within it, have initial plans of their own."""
    return re.split(r"(?m)^\+- == Initial Plan ==", _plan(df))[0]


@pytest.mark.parametrize("name", ["brand_sellers", "brand_mentions", "tokenize_text", "segment_profiles"])
def test_text_jobs_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The atom regex runs once per text, never re-inlined into a per-element lambda.
    assert plan.count("regexp_extract_all(text#") == 1
    assert ATOM_PATTERN in plan


def test_seller_job_shuffles_profiles_once(spark):
    df = jobs.brand_sellers(spark, tables_dir("sf0.001"))
    df.collect()
    final = _final_plan(df)
    scans = [line for line in final.splitlines() if "FileScan" in line and "company_profile" in line]
    assert len(scans) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(id#", final)) == 1


@pytest.mark.parametrize("name", ["tokenize_text", "brand_mentions", "ambiguous_brand_usage", "statistical_tokenize", "brand_sellers",
                                  "confirmed_sellers", "upsert_seller_brands", "seller_brand_history"])
def test_tokenising_tasks_grow_in_number_with_the_text(spark, name, monkeypatch):
    monkeypatch.setattr(tokenize, "TASK_CHARS", 500)
    dealt = []
    repartition = type(spark.range(0)).repartition
    monkeypatch.setattr(type(spark.range(0)), "repartition", lambda self, n, *keys: dealt.append(n) or repartition(self, n, *keys))
    getattr(jobs, name)(spark, tables_dir("sf0.001"))
    assert max(n for n in dealt if isinstance(n, int)) > 4


@pytest.mark.parametrize("name", ["applicant_seller_brands", "trader_approval_rates"])
def test_loan_jobs_read_orders_once_and_their_applicants_once(spark, name):
    df = getattr(jobs, name)(spark, tables_dir("sf0.001"))
    df.collect()
    final = _final_plan(df)
    columns = [re.sub(r"#\d+L?", "", c).split(",") for c in re.findall(r"FileScan parquet \[(order_id[^]]*)\]", final)]
    assert sorted(map(len, columns))[:-1] == [2] and ["order_id", "company"] in columns
