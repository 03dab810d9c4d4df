"""Company-profile versions: the current profile per company and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.schemas import COMPANY_PROFILE, check_schema

PROFILE_COLUMNS = [f.name for f in COMPANY_PROFILE.fields]
TEXT_FIELDS = ("company_name", "description", "company_intro", "products")
TRACKED = ("reg_code", "company_name", "description", "company_intro", "products")


def latest_profiles(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per id: the version with the greatest ``updated_at``.

    ``max_by`` aggregates partially before the shuffle, so repeated rows and late
    arrivals cost nothing extra, and the output is hash-partitioned by ``id`` for
    the tokenising and joining steps that follow. ``tasks`` fixes the number of
    partitions, for steps that make far more of the rows than their size tells.
    """
    check_schema(raw, COMPANY_PROFILE, "company_profile")
    others = [c for c in PROFILE_COLUMNS if c != "id"]
    latest = F.max_by(F.struct(*others), F.col("updated_at")).alias("v")
    known = raw.where(F.col("id").isNotNull())
    return ((known.repartition(tasks, "id") if tasks else known)
            .groupBy("id").agg(latest)
            .select("id", *[F.col("v." + c).alias(c) for c in others]))


def profile_version_changes(raw: DataFrame) -> DataFrame:
    """Companies with several versions: count, first and last time, changed columns.

    Rows equal in ``id`` and ``updated_at`` are copies, so distinct versions are
    distinct timestamps. A NULL against a value is a change; NULL against NULL is not.
    """
    row = F.struct(*TRACKED)
    agg = raw.groupBy("id").agg(
        F.count_distinct("updated_at").alias("versions"),
        F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"),
        F.min_by(row, F.col("updated_at")).alias("first"),
        F.max_by(row, F.col("updated_at")).alias("last"),
    )
    changed = F.filter(
        F.array(*[F.when(~F.col("first." + c).eqNullSafe(F.col("last." + c)), F.lit(c)) for c in TRACKED]),
        lambda x: x.isNotNull())
    return agg.where(F.col("versions") >= 2).select(
        "id", "versions", "first_at", "last_at", changed.alias("changed"))


def validate_profiles(raw: DataFrame) -> DataFrame:
    """Profile versions that break what the segmentation jobs rely on, as a quarantine list.

    One row per (id, updated_at) with a problem: ``copies`` (rows that hold it) and ``problems``, sorted:
    ``repeated``, ``no_name`` (null or only white space), ``name_padding`` (white space or a zero-width space at
    an end), ``fullwidth_latin``, ``no_reg_code``, ``bad_reg_code`` (not 18 digits and capitals), ``no_text``
    (no scope, introduction or products). Fails on a missing or retyped column.
    """
    check_schema(raw, COMPANY_PROFILE, "company_profile")
    versions = raw.groupBy("id", "updated_at").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value(F.struct(*TRACKED)).alias("v"))
    name, code = F.col("v.company_name"), F.col("v.reg_code")
    texts = [F.col("v." + c).isNull() for c in ("description", "company_intro", "products")]
    checks = {
        "bad_reg_code": ~code.rlike(r"\A[0-9A-Z]{18}\z"),
        "fullwidth_latin": name.rlike(r"[\uFF10-\uFF5A]"),
        "name_padding": name.rlike(r"(?U)\A[\s\u200B]|[\s\u200B]\z"),
        "no_name": name.isNull() | ~name.rlike(r"(?U)\S"),
        "no_reg_code": code.isNull(),
        "no_text": texts[0] & texts[1] & texts[2],
        "repeated": F.col("copies") > 1,
    }
    problems = F.filter(F.array(*[F.when(found, F.lit(code)) for code, found in checks.items()]), lambda x: x.isNotNull())
    return versions.select("id", "updated_at", "copies", problems.alias("problems")).where(F.size("problems") > 0)


# DuckDB reference SQL over the raw tables (as views named after them).
LATEST_PROFILES_SQL = """
SELECT id, reg_code, company_name, description, company_intro, products, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
      FROM company_profile WHERE id IS NOT NULL)
WHERE rn = 1
"""

PROFILE_VERSION_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT * FROM company_profile),
agg AS (
  SELECT id, count(DISTINCT updated_at) AS versions, min(updated_at) AS first_at, max(updated_at) AS last_at,
         arg_min({'reg_code': reg_code, 'company_name': company_name, 'description': description,
                  'company_intro': company_intro, 'products': products}, updated_at) AS f,
         arg_max({'reg_code': reg_code, 'company_name': company_name, 'description': description,
                  'company_intro': company_intro, 'products': products}, updated_at) AS l
  FROM v GROUP BY id)
SELECT id, versions, first_at, last_at,
       list_filter([CASE WHEN f.reg_code IS DISTINCT FROM l.reg_code THEN 'reg_code' END,
                    CASE WHEN f.company_name IS DISTINCT FROM l.company_name THEN 'company_name' END,
                    CASE WHEN f.description IS DISTINCT FROM l.description THEN 'description' END,
                    CASE WHEN f.company_intro IS DISTINCT FROM l.company_intro THEN 'company_intro' END,
                    CASE WHEN f.products IS DISTINCT FROM l.products THEN 'products' END],
                   lambda x: x IS NOT NULL) AS changed
FROM agg WHERE versions >= 2
"""
