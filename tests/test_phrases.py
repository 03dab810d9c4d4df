"""Brand-like strings in product titles."""

import collections
import math
import re

import pytest
from pyspark.sql import functions as F

from marklink import jobs
from marklink.operators.phrases import score_strings, unlisted_brands
from tests.conftest import tables_dir

# Made-up titles: 澜峰 and Zorvex are brands, 冰箱, 空调 and 手机 are goods.
TITLES = ["澜峰冰箱", "澜峰空调 2024型", "销售澜峰手机", "空调(澜峰)", "Zorvex冰箱", "手机,Zorvex空调", "Zorvex手机", None, "", " ", "2024"]


def plain_scores(titles, longest, support):
    count, total, left, right = collections.Counter(), 0, {}, {}
    for t in filter(None, titles):
        for m in re.finditer("[一-龥]+|[A-Za-z]+(?: [A-Za-z]+)*", t):
            run, after = m.group(), t[m.end():m.end() + 1]
            latin = run[0].isascii()
            goes_on = after and (after in ")）" or bool(re.match("[一-龥]" if latin else "[A-Za-z]", after)))
            total += 0 if latin else len(run)
            cuts = [(0, len(run))] if latin else [(i, j) for i in range(len(run)) for j in range(i + 1, min(len(run), i + longest) + 1)]
            for i, j in cuts:
                s = run[i:j]
                count[s] += 1
                left.setdefault(s, []).append(run[i - 1] if i else None)
                right.setdefault(s, []).append(run[j] if j < len(run) else ")" if goes_on else None)

    def entropy(neighbours):
        n, own = len(neighbours), collections.Counter(x for x in neighbours if x not in (None, ")"))
        return -sum(c / n * math.log(c / n) for c in own.values()) + (n - sum(own.values())) / n * math.log(n)

    return {s: (n, None if len(s) == 1 or s[0].isascii() else
                min(n * total / count[s[:k]] / count[s[k:]] for k in range(1, len(s))),
                min(entropy(left[s]), entropy(right[s])), right[s].count(None) / n)
            for s, n in count.items() if n >= support}


def test_scores_equal_a_plain_version(spark):
    rows = spark.createDataFrame([(t, 1) for t in TITLES * 2], "text string, string int")
    found = {r.string: (r.n, r.cohesion, r.variety, r.closes) for r in score_strings(rows, 3, 2).collect()}
    expected = plain_scores(TITLES * 2, 3, 2)
    assert found.keys() == expected.keys()
    for s, own in expected.items():
        assert found[s] == pytest.approx(own), s


def test_brands_and_not_goods_or_known_words(spark):
    texts = spark.createDataFrame([(t,) for t in TITLES], "text string")
    known = spark.createDataFrame([("销售",)], "word string")
    assert {r.candidate for r in unlisted_brands(texts, known, cohesion=2).collect()} == {"澜峰", "Zorvex"}
    more = known.unionByName(spark.createDataFrame([("澜峰",)], "word string"))
    assert {r.candidate for r in unlisted_brands(texts, more, cohesion=2).collect()} == {"Zorvex"}
    assert unlisted_brands(texts.limit(0), known).count() == 0


def test_nearly_all_found_in_listings_are_registered_brands(spark):
    """The registry isn't used by the job, so it tells how many of its finds are right."""
    d = tables_dir("sf0.01")
    found = {r.candidate for r in jobs.listing_brand_discovery(spark, d).collect()}
    parts = F.explode(F.regexp_extract_all("name", F.lit("[一-龥]+|[A-Za-z]+(?: [A-Za-z]+)*"), F.lit(0)))
    registered = {r[0] for r in jobs.Inputs(spark, d).brands.select(parts).collect()}
    assert len(found) >= 40 and len(found & registered) >= 0.95 * len(found)
