"""The mention, seller and keyword jobs on the small hand-built tables."""

import pytest

from marklink.operators.lexicon import compose_lexicon, lexicon_views
from marklink.operators.profiles import latest_profiles
from marklink.operators.tokenize import PreparedLexicon
from marklink.plans.mentions import brand_mentions, name_keywords
from marklink.plans.sellers import brand_sellers, clause_evidence
from marklink.sources.dictionaries import load_core_dictionary, load_word_lists
from tests import fixtures as fx


@pytest.fixture(scope="module")
def inputs(spark):
    core = load_core_dictionary(fx.core_dictionary(spark))
    wl = load_word_lists(fx.word_list(spark))
    return {
        "profiles": latest_profiles(fx.profiles(spark)),
        "lexicon": compose_lexicon(core, wl),
        "views": lexicon_views(core, wl),
    }


def test_brand_mentions(inputs):
    rows = {r.id: r for r in brand_mentions(inputs["profiles"], inputs["lexicon"]).collect()}
    assert sorted(rows) == [1, 4, 7, 9, 10, 11]
    assert rows[1].brand_in_name == ["格力"] and rows[1].brand_in_desc == ["海尔"]
    assert rows[4].brand_in_desc == ["海尔", "美的", "格力"]
    assert rows[4].brand_in_intro == ["华为", "海尔"]
    assert rows[7].brand_in_product == ["华为"] and rows[7].company_name is None
    assert rows[7].name_words is None
    assert rows[9].brand_in_name == ["格力", "海尔"]
    assert rows[10].brand_in_desc == ["Air Jordan"]
    assert rows[11].brand_in_intro == ["海尔"]
    assert rows[4].company_name == "苏州科技有限公司"
    assert rows[1].name_words == ["绵阳/ns", "格力/bn", "空调/n", "销售/vn", "有限公司/nis"]


def test_brand_sellers(inputs):
    rows = {r.id: r for r in brand_sellers(inputs["profiles"], PreparedLexicon(inputs["views"], "view")).collect()}
    assert sorted(rows) == [1, 4, 5, 7]
    assert rows[1].sell_brands_in_desc == ["格力", "海尔"] and rows[1].desc_abstract == ""
    assert rows[4].sell_brands == ["稻草人", "美的", "华为"]
    assert rows[4].sell_brands_in_product == ["稻草人"]
    assert rows[4].sell_brands_in_desc == ["美的"]
    assert rows[4].sell_brands_in_intro == ["华为"]
    assert rows[4].desc_abstract == "销售美的空调。"
    assert rows[4].intro_abstract == "主营华为手机。"
    assert rows[5].sell_brands == ["统一"] and rows[5].sell_brands_in_product == []
    assert rows[7].sell_brands == ["华为"]
    pairs = sum(len(r.sell_brands) for r in rows.values())
    assert pairs == 2 + 3 + 1 + 1
    for r in rows.values():
        merged = list(dict.fromkeys(r.sell_brands_in_product + r.sell_brands_in_desc + r.sell_brands_in_intro))
        assert merged == r.sell_brands


def test_name_keywords(inputs):
    name_view = inputs["views"].where("view = 'name'").drop("view")
    rows = {r.id: r for r in name_keywords(inputs["profiles"], name_view).collect()}
    assert {k: v.id_word for k, v in rows.items()} == {1: "格力", 2: "格力亚", 3: "华为", 11: "统一"}
    assert rows[2].key_words == ["格力/bn", "亚/x"]


def test_clause_evidence(inputs):
    intro_view = inputs["views"].where("view = 'intro'").drop("view")
    rows = {r.id: r for r in clause_evidence(inputs["profiles"], intro_view).collect()}
    assert rows[4].brands == ["华为"] and rows[4].abstract == "主营华为手机。"
    assert rows[11].brands == [] and rows[11].abstract == ""
