"""Registry curation on the hand-built registry with known results.

All company names and brand words below are made up for the test.
"""

import pytest

from marklink.operators import curation as cu
from marklink.operators.lexicon import core_lexicon, lookup_word_tags
from marklink.sources.dictionaries import load_core_dictionary, load_word_lists

REGISTRY = [
    (1, "珠海格力电器有限公司", "格力GREE"),
    (2, "长城汽车有限公司", "长城GWMotor"),
    (3, "完美(中国)有限公司", "完美"),
    (4, "森马服饰有限公司", "森马"),
    (5, "甲公司", "奥迪"),
    (6, "乙公司", "IBM"),
    (7, "丙公司", "TCL"),
    (8, "丁公司", "58同城"),
    (9, "京东公司", "京东2008"),
    (10, "戊公司", "新能源wifi"),
    (11, "甲公司", "好太太"),
    (12, "乙公司", "好太太"),
    (13, "丙公司", "好太太"),
    (14, "己公司", "Air Jordan"),
]
CORE = ["格力\tnz\t10", "长城\tns\t10", "完美\ta\t10", "奥迪\tn\t10", "汽车\tn\t10"]
LISTS = {"short_han": ["奥迪", "森马"], "short_other": ["IBM"], "keep_whole": ["58同城"],
         "block_internet": ["京东"], "block_han": ["新能源"], "block_other": ["wifi"]}


@pytest.fixture(scope="module")
def registry(spark):
    brands = spark.createDataFrame(REGISTRY, "id long, company_name string, name string")
    core = load_core_dictionary(spark.createDataFrame(list(enumerate(CORE, 1)), "line_no long, line string"))
    rows = [(k, i + 1, w) for k, ws in LISTS.items() for i, w in enumerate(ws)]
    wl = load_word_lists(spark.createDataFrame(rows, "list_name string, line_no int, line string"))
    return brands, core, wl


def _dictionary(spark, registry):
    brands, core, wl = registry
    screened = cu.screen_candidates(cu.split_brand_scripts(brands, wl), wl)
    tags = lookup_word_tags(core.select("word"), core)
    resolved = cu.resolve_short_brands(screened, tags, wl, core_lexicon(core))
    valid = cu.drop_invalid_brands(resolved, screened, wl)
    return cu.drop_shared_brands(valid, core)


def test_brand_dictionary(spark, registry):
    got = {(r.brand_id, r.brand_name, r.is_normal_word, r.is_change) for r in _dictionary(spark, registry).collect()}
    assert got == {
        (1, "格力", True, False), (1, "GREE", False, False),
        (2, "长城汽车", False, True), (2, "GWMotor", False, True),
        (5, "奥迪", True, False), (6, "IBM", False, False), (8, "58同城", False, False),
        (14, "Air Jordan", False, False),
    }


def test_supplement_and_export(spark, registry):
    supplement = spark.createDataFrame([(1, "珠海格力电器有限公司", "格力")],
                                       "brand_id long, company_name string, brand_supplement_name string")
    merged = cu.merge_supplement(_dictionary(spark, registry), supplement)
    rows = {(r.brand_name, r.is_normal_word, r.is_change) for r in merged.where("brand_id = 1").collect()}
    assert rows == {("格力", True, False), ("格力", False, True), ("GREE", False, False)}
    exported = {r.brand_name: (r.has_space, r.position) for r in cu.export_brand_words(merged).collect()}
    plain = sorted(w for w, (s, _) in exported.items() if not s)
    assert [exported[w][1] for w in plain] == list(range(1, len(plain) + 1))
    assert exported["Air Jordan"] == (True, 1)


def test_split_keeps_middle_dot_in_both_runs(spark, registry):
    _, _, wl = registry
    brands = spark.createDataFrame([(1, "x", "科金·鸿屹德"), (2, None, None)], "id long, company_name string, name string")
    rows = [(r.pos, r.kind, r.candidate) for r in cu.split_brand_scripts(brands, wl).orderBy("pos").collect()]
    assert rows == [(1, "han", "科金·鸿屹德"), (2, "other", "·")]
