"""The streaming jobs, fed file by file and restarted from their checkpoints."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marklink import jobs
from marklink.streaming import applicants as sa
from marklink.streaming import sellers as ss
from tests.conftest import tables_dir


def _split(src, out_dir, parts):
    """Write the rows of one Parquet table as ``parts`` files, in row order."""
    os.makedirs(out_dir)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out_dir, f"part-{i:03d}.parquet"))


def _run(start, *args, **kw):
    q = start(*args, max_files_per_trigger=1, **kw)
    q.awaitTermination()


def test_seller_stream_survives_restart(spark, scratch_dir):
    d = tables_dir("sf0.01")
    src = os.path.join(scratch_dir, "profiles")
    _split(os.path.join(d, "company_profile.parquet"), src, 4)
    inp = jobs.Inputs(spark, d)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    files = sorted(os.listdir(src))
    for f in files[:2]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    _run(ss.start_seller_stream, spark, staged, inp.prepared_views, sink, ckpt)
    for f in files[2:]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    _run(ss.start_seller_stream, spark, staged, inp.prepared_views, sink, ckpt)
    got = sorted((r.id, tuple(r.sell_brands), r.desc_abstract, r.intro_abstract)
                 for r in ss.current_sellers(spark, sink).collect())
    expected = sorted((r.id, tuple(r.sell_brands), r.desc_abstract, r.intro_abstract)
                      for r in jobs.brand_sellers(spark, d).collect())
    assert got == expected


def test_applicant_stream_survives_restart(spark, scratch_dir):
    d = tables_dir("sf0.01")
    src = os.path.join(scratch_dir, "orders")
    _split(os.path.join(d, "loan_order.parquet"), src, 6)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    files = sorted(os.listdir(src))
    for f in files[:3]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    _run(sa.start_applicant_stream, spark, staged, sink, ckpt)
    for f in files[3:]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    _run(sa.start_applicant_stream, spark, staged, sink, ckpt)
    got = {r.window_start: (r.orders, r.applicants, r.amount_cents, r.approved)
           for r in sa.current_counts(spark, sink).collect()}
    orders = jobs.dedupe_loan_orders(spark, d)
    exp = (orders.groupBy(F.date_trunc("hour", "apply_time").alias("h"))
           .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("company").alias("a"),
                F.sum("amount_cents").alias("s"),
                F.sum((F.upper("status") == "APPROVED").cast("long")).alias("ok")).collect())
    assert got == {r.h: (r.n, r.a, r.s, r.ok) for r in exp}


def test_applicant_stream_reads_a_table_of_many_files(spark, scratch_dir):
    d = tables_dir("sf0.001")
    _split(os.path.join(d, "loan_order.parquet"), os.path.join(scratch_dir, "loan_order.parquet"), 3)
    got, expected = (sorted(jobs.stream_applicant_counts(spark, x).collect()) for x in (scratch_dir, d))
    assert got == expected and got


def test_seller_stream_reads_a_table_of_many_files(spark, scratch_dir):
    d = tables_dir("sf0.001")
    _split(os.path.join(d, "company_profile.parquet"), os.path.join(scratch_dir, "company_profile.parquet"), 3)
    for name in ("core_dictionary.parquet", "word_list.parquet"):
        os.symlink(os.path.join(d, name), os.path.join(scratch_dir, name))
    got, expected = (sorted(jobs.stream_seller_brands(spark, x).collect()) for x in (scratch_dir, d))
    assert got == expected and got
