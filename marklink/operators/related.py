"""The companies most related to each company by the brands both sell.

Comparing all sellers of a common brand with each other is out of the question, and not
needed. Of all companies that sell a given set of brands, those with the least total
weight are the most similar to any other company that shares just this set. So every
company looks up each subset of its brands in a table that holds the few lightest sellers
of that subset, and finds its best partners there for certain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marklink.session import checkpoint_dir

#: The weight of a brand that one company sells; others weigh this divided by their number of sellers.
RARE_WEIGHT = 1_000_000_000
#: Companies with more brands than this have too many subsets, and are compared with every company that shares a brand.
MOST_BRANDS = 10


def _weighted(edges: DataFrame) -> DataFrame:
    """``id, items, total``: each company's brands in code-point order with their weights, and the sum of these."""
    sellers = edges.groupBy("brand").agg(F.count(F.lit(1)).alias("n"))
    weights = sellers.select("brand", F.floor(F.lit(RARE_WEIGHT) / F.col("n")).alias("weight"))
    return edges.join(weights, "brand").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("brand", "weight"))).alias("items"), F.sum("weight").alias("total"))


def _subsets(companies: DataFrame) -> DataFrame:
    """``id, total, shared, weight``: every set of brands that a company sells, with its weight."""
    kind = "array<struct<shared:array<string>,weight:bigint>>"
    none = F.array(F.struct(F.array().cast("array<string>").alias("shared"), F.lit(0).cast("bigint").alias("weight"))).cast(kind)

    def doubled(found, item):
        return F.concat(found, F.transform(found, lambda s: F.struct(
            F.array_append(s["shared"], item["brand"]).alias("shared"), (s["weight"] + item["weight"]).alias("weight"))))

    return companies.select("id", "total", F.inline(F.aggregate("items", none, doubled))).where(F.size("shared") > 0)


def related_companies(sellers: DataFrame, n: int = 10, most_brands: int = MOST_BRANDS) -> DataFrame:
    """The ``n`` companies most related to each seller: ``id, position, related_id, score, shared_brands``.

    ``sellers`` holds ``id, sell_brands``, one row per company. The score is the weight of the brands both sell, divided by
    the weight of those at least one sells; a brand weighs the less the more companies sell it. Companies that share no
    brand are not related. Equal scores are ordered by ``related_id``.
    """
    checkpoint_dir(sellers.sparkSession)
    edges = sellers.select("id", F.explode("sell_brands").alias("brand")).distinct().checkpoint()
    companies = _weighted(edges).checkpoint()
    few = F.size("items") <= most_brands

    subsets = _subsets(companies.where(few))
    place = F.row_number().over(Window.partitionBy("shared").orderBy("total", "id"))
    # One more than wanted, as a company finds itself, too.
    lightest = subsets.withColumn("place", place).where(F.col("place") <= n + 1) \
        .groupBy("shared").agg(F.collect_list(F.struct(F.col("id").alias("related_id"), F.col("total").alias("other"))).alias("found"))
    pairs = subsets.join(lightest, "shared").select("id", "total", "shared", "weight", F.inline("found"))

    def items(alias: str, given: DataFrame) -> DataFrame:
        return given.select(F.col("id").alias(alias), F.col("total").alias(f"{alias}_total"), F.inline("items"))

    common = items("a", companies.where(~few)).join(items("b", companies).drop("weight"), "brand").where("a <> b") \
        .groupBy("a", "b", "a_total", "b_total").agg(F.array_sort(F.collect_list("brand")).alias("shared"), F.sum("weight").alias("weight"))
    both = [common.select(F.col(x).alias("id"), F.col(f"{x}_total").alias("total"), "shared", "weight",
                          F.col(y).alias("related_id"), F.col(f"{y}_total").alias("other")) for x, y in ("ab", "ba")]

    # The heaviest subset that a partner was found by is all that both sell.
    best = pairs.unionByName(both[0]).unionByName(both[1]).where("related_id <> id").groupBy("id", "related_id").agg(
        F.max(F.struct("weight", F.size("shared").alias("n"), "shared", "total", "other")).alias("s"))
    union = F.col("s.total") + F.col("s.other") - F.col("s.weight")
    # Doubles could make different ratios equal; these decimals can't.
    exact = F.col("s.weight").cast("decimal(38,24)") / union.cast("decimal(14,0)")
    position = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("exact"), "related_id"))
    return best.withColumn("exact", exact).withColumn("position", position).where(F.col("position") <= n).select(
        "id", "position", "related_id", (F.col("s.weight") / union).alias("score"), F.col("s.shared").alias("shared_brands"))
