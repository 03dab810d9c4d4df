"""Run a job over a tables folder and write its result.

Usage::

    python -m marklink.cli JOB --tables DIR --out DIR [--master local[8]] [--table NAME=PLACE ...]

Jobs that publish tables write them under ``--out`` with the names and file
counts their consumers expect; any other job writes ``<out>/<job>`` as Parquet.
"""

from __future__ import annotations

import argparse
import os

from pyspark import StorageLevel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marklink import jobs
from marklink.operators.tokenize import PreparedLexicon
from marklink.plans import sellers as sl
from marklink.session import build_session
from marklink.sources.tables import locations, write_table

# job -> (table name, number of output files; None keeps the plan's partitioning)
OUTPUTS: dict[str, tuple[str, int | None]] = {
    "brand_mentions": ("company_brand_seg", 50),
    "brand_sellers": ("company_sell_brand", 50),
    "name_keywords": ("company_name_seg", None),
    "segment_profiles": ("company_profile_seg", 50),
    "segment_applicant_names": ("applicant_name_seg", 50),
    "build_brand_dictionary": ("proc_brand2", 1),
    "build_unique_brands": ("proc_brand", 1),
    "load_core_dictionary": ("core_nature_dictionary", None),
    "load_word_lists": ("custom_dictionary", None),
    "latest_profiles": ("company_profile_current", None),
    "company_brand_edges": ("company_brand_edge", None),
    "related_companies": ("company_relation", None),
}

FUNCTIONS = {
    "load_core_dictionary": jobs.load_core_dictionary_job,
    "load_word_lists": jobs.load_word_lists_job,
}


def job_function(name: str):
    return FUNCTIONS.get(name) or getattr(jobs, name)


def write_brand_word_lists(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the curated brand words as two sorted lists: plain words and spaced words."""
    words = jobs.export_brand_lexicon(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    for spaced, name in ((False, "brand_words"), (True, "brand_words_spaced")):
        (words.where(F.col("has_space") == spaced).orderBy("position").select("brand_name")
         .coalesce(1).write.mode("overwrite").text(os.path.join(out_dir, name)))
    words.unpersist()


def registry_to_sellers(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Curate the registry and find sellers with its words, writing both tables from one run."""
    inp = jobs.Inputs(spark, tables_dir)
    dictionary = jobs.build_brand_dictionary(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    write_table(dictionary, os.path.join(out_dir, "proc_brand2"), 1)
    views = PreparedLexicon(jobs.registry_to_sellers_views(inp, dictionary), "view")
    write_table(sl.brand_sellers(inp.profiles, views), os.path.join(out_dir, "company_sell_brand"), 50)
    views.release()
    dictionary.unpersist()


def run(spark: SparkSession, name: str, tables_dir: str, out_dir: str) -> None:
    if name == "export_brand_lexicon":
        write_brand_word_lists(spark, tables_dir, out_dir)
        return
    if name == "registry_to_sellers":
        registry_to_sellers(spark, tables_dir, out_dir)
        return
    if name == "upsert_seller_brands":
        store = os.path.join(out_dir, "company_sell_brand_log")
        write_table(jobs.upsert_seller_brands(spark, tables_dir, store), os.path.join(out_dir, "company_sell_brand"), 50)
        return
    if name == "seller_brand_history":
        store = os.path.join(out_dir, "seller_history_store")
        write_table(jobs.seller_brand_history(spark, tables_dir, store), os.path.join(out_dir, name))
        return
    table, files = OUTPUTS.get(name, (name, None))
    write_table(job_function(name)(spark, tables_dir), os.path.join(out_dir, table), files)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("job")
    ap.add_argument("--tables", required=True, help="folder with one Parquet table per input")
    ap.add_argument("--table", action="append", default=[], metavar="NAME=PLACE",
                    help="an input that lies elsewhere: a Parquet path, catalog:NAME or text:PATH")
    ap.add_argument("--out", required=True, help="folder for the result tables")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(args.master)
    others = dict(given.split("=", 1) for given in args.table)
    run(spark, args.job, locations(args.tables, **others) if others else args.tables, args.out)


if __name__ == "__main__":
    main()
