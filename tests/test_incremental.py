"""The seller table kept up to date over several runs."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marklink import jobs
from marklink.operators.profiles import latest_profiles
from marklink.plans.incremental import upsert_seller_brands
from marklink.plans.sellers import SELLER_COLUMNS, brand_sellers
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def inputs(spark):
    return jobs.Inputs(spark, tables_dir("sf0.001"))


def rows(df):
    return sorted(tuple(map(str, r)) for r in df.select(*SELLER_COLUMNS).collect())


def test_runs_merge_only_newer_versions(spark, inputs, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    raw, views = inputs.table("company_profile"), inputs.prepared_views
    middle = raw.agg(F.percentile_approx("updated_at", 0.5)).first()[0]

    def run(profiles):
        return rows(upsert_seller_brands(profiles, views, store))

    def batches():
        return sorted(x for x in os.listdir(store) if x.startswith("batch="))

    assert run(raw.where(F.col("updated_at") < F.lit(middle))) == rows(
        brand_sellers(latest_profiles(raw.where(F.col("updated_at") < F.lit(middle))), views))
    complete = rows(brand_sellers(latest_profiles(raw), views))
    assert run(raw) == complete
    written = batches()
    assert run(raw) == complete and batches() == written  # nothing left to do

    seller = upsert_seller_brands(raw, views, store).first()["id"]
    one = latest_profiles(raw).where(F.col("id") == seller)
    empty = {c: F.lit(None).cast("string") for c in ("company_name", "description", "company_intro", "products")}
    late = one.withColumns({**empty, "updated_at": F.lit(datetime(2001, 1, 1))})
    assert run(late) == complete
    newer = one.withColumns({**empty, "updated_at": F.col("updated_at") + F.expr("interval 1 day")})
    assert run(newer) == [r for r in complete if r[0] != str(seller)]
    assert run(raw) == [r for r in complete if r[0] != str(seller)]  # the older version doesn't come back
