"""A small Chinese lexicon and profile table with known results.

All names, brands and texts below are made up for the tests.
"""

from pyspark.sql import functions as F

CORE_WORDS = {
    "nis": ["有限公司", "分公司", "专卖店", "报名处"],
    "n": ["空调", "冰箱", "手机", "设备", "科技", "产品", "箱包", "饮料", "物业"],
    "vn": ["销售", "贸易", "培训", "代理", "主营", "批发", "维修", "管理", "使用", "生产"],
    "r": ["本公司"],
    "udeng": ["等"],
    "ude1": ["的"],
    "cc": ["和"],
    "nrf": ["丘萨克"],
}
BRANDS = ["格力", "美的", "华为", "海尔"]
SPACED = ["Air Jordan"]
PLACES = ["深圳", "苏州", "绵阳"]
AMBIGUOUS = ["稻草人", "统一"]
NAME_CONTEXT = ["统一"]

PROFILES = [
    (1, "绵阳格力空调销售有限公司", "维修海尔冰箱", None, None),
    (2, "格力亚空调销售有限公司", "本公司销售格力亚空调等设备", None, None),
    (3, "深圳培训有限公司华为报名处", None, None, None),
    (4, "苏州科技(华为)有限公司", "生产海尔冰箱，销售美的空调（代理格力产品）",
     "<p>主营华为手机。使用海尔设备。代理稻草人箱包</p>", "稻草人箱包"),
    (5, "深圳贸易有限公司", "批发统一饮料", None, "统一饮料"),
    (6, "深圳物业有限公司", "销售统一管理", None, None),
    (7, None, None, None, "华为手机"),
    (8, "苏州设备有限公司", None, None, "格力、美的"),
    (9, "深圳格力空调海尔冰箱专卖店", None, None, None),
    (10, "苏州箱包有限公司", "销售Air Jordan产品", None, None),
    (11, "深圳统一饮料有限公司", None, "专卖店海尔冰箱", None),
]


def core_dictionary(spark):
    lines = []
    for tag, words in CORE_WORDS.items():
        for w in words:
            lines.append(f"{w}\t{tag}\t10")
    return spark.createDataFrame([(i + 1, l) for i, l in enumerate(lines)], "line_no long, line string")


def word_list(spark):
    lists = {"brand_base": BRANDS, "brand_spaced": SPACED, "place": PLACES,
             "brand_ambiguous": AMBIGUOUS, "name_context": NAME_CONTEXT}
    rows = []
    for name, words in lists.items():
        for i, w in enumerate(words):
            rows.append((name, i + 1, w))
    return spark.createDataFrame(rows, "list_name string, line_no int, line string")


def profiles(spark):
    rows = [(i, f"R{i}", n, d, intro, p) for i, n, d, intro, p in PROFILES]
    df = spark.createDataFrame(rows, "id long, reg_code string, company_name string, description string, "
                                     "company_intro string, products string")
    return df.withColumn("updated_at", F.to_timestamp(F.lit("2025-01-01 00:00:00")))
