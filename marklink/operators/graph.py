"""The company-brand seller graph: edges, counts, co-selling, components, rank.

Iterative algorithms (connected components, PageRank) run as repeated joins and
aggregations and cut their lineage with ``DataFrame.checkpoint()`` in the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marklink.operators.components import component_labels
from marklink.session import checkpoint_dir


def company_brand_edges(sellers: DataFrame) -> DataFrame:
    """One row per (company, brand sold) with the fields that show it and its rank."""
    return sellers.select(
        "id", F.posexplode("sell_brands").alias("pos", "brand"),
        "sell_brands_in_product", "sell_brands_in_desc", "sell_brands_in_intro",
    ).select(
        "id", "brand",
        F.array_contains("sell_brands_in_product", F.col("brand")).alias("in_product"),
        F.array_contains("sell_brands_in_desc", F.col("brand")).alias("in_desc"),
        F.array_contains("sell_brands_in_intro", F.col("brand")).alias("in_intro"),
        (F.col("pos") + 1).cast("int").alias("rank"))


def brand_seller_counts(edges: DataFrame) -> DataFrame:
    """Companies selling each brand, overall and by field."""
    def n(flag):
        return F.sum(F.col(flag).cast("long"))
    return edges.groupBy("brand").agg(
        F.count(F.lit(1)).alias("sellers"), n("in_product").alias("product_sellers"),
        n("in_desc").alias("desc_sellers"), n("in_intro").alias("intro_sellers"))


def approx_distinct_sellers(edges: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated sellers per brand from mergeable HLL sketches of company ids."""
    return edges.groupBy("brand").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).alias("sellers_approx"))


def brand_cooccurrence(sellers: DataFrame) -> DataFrame:
    """Unordered pairs of brands sold together, with the number of companies selling both.

    Pairs are formed within each company's own (text-bounded) brand list and
    counted with map-side combining.
    """
    brands = F.array_sort(F.array_distinct("sell_brands"))
    pairs = F.flatten(F.transform(brands, lambda a, i: F.transform(
        F.slice(brands, i + 2, F.greatest(F.size(brands) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("brand_a"), b.alias("brand_b")))))
    per_company = sellers.select("id", F.explode(pairs).alias("p"))
    return per_company.groupBy(F.col("p.brand_a").alias("brand_a"), F.col("p.brand_b").alias("brand_b")) \
        .agg(F.count(F.lit(1)).alias("companies"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the bipartite company-brand graph, named by their smallest company id.

    ``edges`` holds ``id, brand``. Every company is linked to the first seller of each of its brands; the
    components of these links are those of the graph. Returns ``node_type, node, component``.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select("id", "brand").distinct().checkpoint()
    first = e.groupBy("brand").agg(F.min("id").alias("first"))
    links = e.join(first, "brand").select(F.col("id").alias("a"), F.col("first").alias("b"))
    labels = component_labels(links).checkpoint()
    companies = e.select("id").distinct().join(labels, F.col("id") == F.col("node"), "left").select(
        F.lit("company").alias("node_type"), F.col("id").cast("string").alias("node"),
        F.coalesce("component", "id").alias("component"))
    brands = first.join(labels, F.col("first") == F.col("node"), "left").select(
        F.lit("brand").alias("node_type"), F.col("brand").alias("node"), F.coalesce("component", "first").alias("component"))
    return companies.unionByName(brands)


def pagerank(pairs: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 300,
             check_every: int = 5) -> DataFrame:
    """Weighted PageRank on an undirected graph ``brand_a, brand_b, companies``.

    rank(b) = (1 - d) / N + d * sum over neighbours c of rank(c) * w(c, b) / W(c).
    Iterates until the L1 change falls below ``tol``, and fails if it doesn't within ``max_iter`` rounds.
    Returns ``brand, rank``.
    """
    spark = pairs.sparkSession
    checkpoint_dir(spark)
    # Both directions and their totals need the pairs, which may come from long work on texts.
    pairs = pairs.checkpoint()
    und = pairs.select(F.col("brand_a").alias("src"), F.col("brand_b").alias("dst"),
                       F.col("companies").cast("double").alias("w"))
    arcs = und.unionByName(und.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    out_w = arcs.groupBy("src").agg(F.sum("w").alias("total"))
    arcs = arcs.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("total")).alias("p")).checkpoint()
    nodes = arcs.select(F.col("src").alias("brand")).distinct()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    for it in range(max_iter):
        contrib = arcs.join(ranks.withColumnRenamed("brand", "src"), "src") \
            .groupBy(F.col("dst").alias("brand")).agg(F.sum(F.col("rank") * F.col("p")).alias("s"))
        new = nodes.join(contrib, "brand", "left").select(
            "brand", ((1 - damping) / n + damping * F.coalesce("s", F.lit(0.0))).alias("rank"))
        if (it + 1) % check_every == 0:
            new = new.checkpoint()
            delta = new.join(ranks.withColumnRenamed("rank", "old"), "brand") \
                .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            ranks = new
            if delta is not None and delta < tol:
                return ranks
        else:
            ranks = new
    raise RuntimeError(f"ranks still change after {max_iter} rounds")
