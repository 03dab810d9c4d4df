"""Declared schemas of the input tables and an up-front schema check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

COMPANY_PROFILE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("reg_code", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("company_intro", T.StringType()),
    T.StructField("products", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

LOAN_ORDER = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("reg_code", T.StringType()),
    T.StructField("apply_time", T.TimestampType()),
    T.StructField("amount_cents", T.LongType()),
    T.StructField("term_months", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("channel", T.StringType()),
])

BRAND = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("name", T.StringType()),
])

BRAND_SUPPLEMENT = T.StructType([
    T.StructField("brand_id", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("brand_supplement_name", T.StringType()),
])

CORE_DICTIONARY = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

WORD_LIST = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

MENTION_LABEL = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("is_brand", T.BooleanType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

PRODUCT_LISTING = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price_cents", T.LongType()),
    T.StructField("listed_at", T.TimestampType()),
])

CORE_BIGRAM = CORE_DICTIONARY

PERSON_LABEL = T.StructType([
    T.StructField("text_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("names", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("name", T.StringType()), T.StructField("tag", T.StringType())]))),
    T.StructField("labeled_at", T.TimestampType()),
])

TABLES: dict[str, T.StructType] = {
    "company_profile": COMPANY_PROFILE,
    "loan_order": LOAN_ORDER,
    "brand": BRAND,
    "brand_supplement": BRAND_SUPPLEMENT,
    "core_dictionary": CORE_DICTIONARY,
    "core_bigram": CORE_BIGRAM,
    "word_list": WORD_LIST,
    "mention_label": MENTION_LABEL,
    "product_listing": PRODUCT_LISTING,
    "person_label": PERSON_LABEL,
}

TOKEN = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("tag", T.StringType()),
])
TOKENS = T.ArrayType(TOKEN)
TOKENS_DDL = "array<struct<word:string,tag:string>>"
TAG_FREQS_DDL = "array<struct<tag:string,freq:bigint>>"


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or holds it with another type."""


def check_schema(df: DataFrame, expected: T.StructType, name: str = "input") -> DataFrame:
    """Fail fast unless ``df`` has every column of ``expected`` with a compatible type.

    Extra columns are allowed; they are pruned by the projection that follows.
    Timestamp columns may arrive with or without a time zone.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
            continue
        got = actual[f.name]
        want = f.dataType
        stamp = (T.TimestampType, T.TimestampNTZType)
        if isinstance(want, stamp) and isinstance(got, stamp):
            continue
        if got != want:
            problems.append(f"{f.name} is {got.simpleString()}, expected {want.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df
