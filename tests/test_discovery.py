"""Brand discovery on small made-up tables where one registry brand is on no list."""

import os

from pyspark.sql import functions as F

from marklink import jobs
from tests import fixtures as fx


def test_unlisted_registry_brand_is_found(spark, scratch_dir):
    # Made-up profiles: 澜峰 is registered but on no brand list; 格力 is listed.
    profiles = spark.createDataFrame(
        [(1, "R1", "甲公司", "销售澜峰空调", None, None),
         (2, "R2", "乙公司", None, None, "澜峰冰箱、格力空调"),
         (3, "R3", "丙公司", "销售格力空调", None, None)],
        "id long, reg_code string, company_name string, description string, company_intro string, "
        "products string").withColumn("updated_at", F.to_timestamp(F.lit("2025-01-01 00:00:00")))
    brands = spark.createDataFrame([(1, "澜峰电器有限公司", "澜峰"), (2, "格力公司", "格力")],
                                   "id long, company_name string, name string")
    tables = {"company_profile": profiles, "core_dictionary": fx.core_dictionary(spark),
              "word_list": fx.word_list(spark), "brand": brands}
    for name, df in tables.items():
        df.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    rows = {r.candidate: r for r in jobs.new_brand_discovery(spark, scratch_dir).collect()}
    assert set(rows) == {"澜峰"}
    assert rows["澜峰"].companies == 2 and rows["澜峰"].followed_by == ["冰箱", "空调"]
