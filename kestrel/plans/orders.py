"""Order and line-item reports over the star schema (orders, customer, lineitem)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import cents
from kestrel.operators.ranking import top_per_group


def segment_revenue(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Order count, distinct customers and revenue in cents per market segment."""
    joined = orders.select("o_custkey", "o_totalprice").join(
        customer.select("c_custkey", "c_mktsegment"), F.col("o_custkey") == F.col("c_custkey")
    )
    return joined.groupBy(F.col("c_mktsegment").alias("segment")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.countDistinct("o_custkey").alias("n_customers"),
        F.coalesce(F.sum(cents("o_totalprice")), F.lit(0)).cast("bigint").alias("total_cents"),
    )


def order_priority_cube(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Orders and revenue by segment and priority with every subtotal (a CUBE)."""
    joined = orders.select("o_custkey", "o_totalprice", "o_orderpriority").join(
        customer.select("c_custkey", "c_mktsegment"), F.col("o_custkey") == F.col("c_custkey")
    )
    cube = joined.cube(
        F.col("c_mktsegment").alias("segment"), F.col("o_orderpriority").alias("priority")
    ).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.count(F.lit(1)).alias("n_orders"),
        F.coalesce(F.sum(cents("o_totalprice")), F.lit(0)).cast("bigint").alias("total_cents"),
    )
    return cube.withColumn("avg_cents", F.col("total_cents") / F.col("n_orders"))


def top_parts_per_supplier(lineitem: DataFrame, k: int = 3) -> DataFrame:
    """Each supplier's ``k`` best-selling parts by discounted revenue."""
    rev = cents(F.col("l_extendedprice") * (F.lit(1) - F.col("l_discount")))
    per_part = lineitem.groupBy(
        F.col("l_suppkey").alias("suppkey"), F.col("l_partkey").alias("partkey")
    ).agg(
        F.coalesce(F.sum(rev), F.lit(0)).cast("bigint").alias("revenue_cents"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    top = top_per_group(
        per_part, ["suppkey"], [F.col("revenue_cents").desc(), F.col("partkey").asc()], k
    )
    return top.select("suppkey", "rnk", "partkey", "revenue_cents", "n_lines")


def lineitem_price_trend(lineitem: DataFrame) -> DataFrame:
    """Pearson correlation and least-squares line of price on quantity per return flag."""
    rows = lineitem.filter(F.col("l_quantity").isNotNull() & F.col("l_extendedprice").isNotNull())
    agg = rows.groupBy(F.col("l_returnflag").alias("returnflag")).agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("l_quantity").alias("_vx"),
        F.corr("l_quantity", "l_extendedprice").alias("_corr"),
        F.regr_slope("l_extendedprice", "l_quantity").alias("_slope"),
        F.regr_intercept("l_extendedprice", "l_quantity").alias("_icpt"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return agg.select(
        "returnflag",
        "n",
        F.when(ok, F.col("_corr")).alias("corr"),
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_icpt")).alias("intercept"),
    )


def part_pair_association(lineitem: DataFrame, min_support: int = 2, large_basket: int = 1000) -> DataFrame:
    """Association rules between parts bought in the same order: support, confidence, lift.

    A pair can only reach ``min_support`` baskets if each part does, so rare parts are pruned
    (Apriori) first. Pairs are then enumerated inside baskets of at most ``large_basket`` items
    only. A larger basket never has its items paired with each other: it adds to the support of
    the candidate pairs through membership joins, and pairs seen only in large baskets are
    enumerated over the items that occur in two or more large baskets (no pair of a single hot
    basket can reach a support of two on its own).
    """
    baskets = lineitem.select(
        F.col("l_orderkey").alias("basket"), F.col("l_partkey").alias("item")
    ).filter(F.col("item").isNotNull()).distinct()
    n_baskets = baskets.select(F.countDistinct("basket").alias("n_baskets"))
    item_count = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("item_baskets"))
    frequent = item_count.filter(F.col("item_baskets") >= min_support)
    fb = baskets.join(frequent.select("item"), "item")
    size = fb.groupBy("basket").agg(F.count(F.lit(1)).alias("_size"))
    fb = fb.join(size, "basket")
    small = fb.filter(F.col("_size") <= large_basket).select("basket", "item")
    large = fb.filter(F.col("_size") > large_basket).select("basket", "item")

    def pairs_within(rows: DataFrame) -> DataFrame:
        a = rows.select("basket", F.col("item").alias("antecedent"))
        c = rows.select("basket", F.col("item").alias("consequent"))
        return a.join(c, "basket").filter(F.col("antecedent") != F.col("consequent"))

    from_small = pairs_within(small).groupBy("antecedent", "consequent").agg(
        F.count(F.lit(1)).alias("_s")
    )
    # Large baskets holding both parts of a candidate pair.
    la = large.select("basket", F.col("item").alias("antecedent"))
    lc = large.select("basket", F.col("item").alias("consequent"))
    in_large = (
        from_small.select("antecedent", "consequent")
        .join(la, "antecedent")
        .join(lc, ["basket", "consequent"])
        .groupBy("antecedent", "consequent")
        .agg(F.count(F.lit(1)).alias("_l"))
    )
    candidates = from_small.join(in_large, ["antecedent", "consequent"], "left").select(
        "antecedent", "consequent", (F.col("_s") + F.coalesce(F.col("_l"), F.lit(0))).alias("support")
    )
    shared = large.groupBy("item").agg(F.count(F.lit(1)).alias("_k")).filter(F.col("_k") >= 2)
    large_only = (
        pairs_within(large.join(shared.select("item"), "item"))
        .groupBy("antecedent", "consequent")
        .agg(F.count(F.lit(1)).alias("support"))
        .join(from_small.select("antecedent", "consequent"), ["antecedent", "consequent"], "left_anti")
    )
    pairs = candidates.unionByName(large_only).filter(F.col("support") >= min_support)
    ia = frequent.select(F.col("item").alias("antecedent"), F.col("item_baskets").alias("na"))
    ic = frequent.select(F.col("item").alias("consequent"), F.col("item_baskets").alias("nc"))
    out = pairs.join(ia, "antecedent").join(ic, "consequent")
    conf = F.col("support") / F.col("na")
    return out.select(
        "antecedent",
        "consequent",
        "support",
        conf.alias("confidence"),
        (conf / (F.col("nc") / n_baskets.scalar())).alias("lift"),
    )


SEGMENT_REVENUE_SQL = """
SELECT c_mktsegment AS segment, count(*) AS n_orders, count(DISTINCT o_custkey) AS n_customers,
       CAST(coalesce(sum(CAST(round(o_totalprice * 100) AS BIGINT)), 0) AS BIGINT) AS total_cents
FROM orders JOIN customer ON o_custkey = c_custkey
GROUP BY c_mktsegment
"""

ORDER_PRIORITY_CUBE_SQL = """
SELECT c_mktsegment AS segment, o_orderpriority AS priority,
       CAST(grouping(c_mktsegment, o_orderpriority) AS INTEGER) AS grouping_level,
       count(*) AS n_orders,
       CAST(coalesce(sum(CAST(round(o_totalprice * 100) AS BIGINT)), 0) AS BIGINT) AS total_cents,
       coalesce(sum(CAST(round(o_totalprice * 100) AS BIGINT)), 0) / count(*) AS avg_cents
FROM orders JOIN customer ON o_custkey = c_custkey
GROUP BY CUBE (c_mktsegment, o_orderpriority)
"""

TOP_PARTS_PER_SUPPLIER_SQL = """
SELECT suppkey, rnk, partkey, revenue_cents, n_lines FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY suppkey ORDER BY revenue_cents DESC, partkey)
                 AS INTEGER) AS rnk
  FROM (SELECT l_suppkey AS suppkey, l_partkey AS partkey,
               CAST(coalesce(sum(CAST(round(l_extendedprice * (1 - l_discount) * 100) AS BIGINT)), 0)
                    AS BIGINT) AS revenue_cents,
               count(*) AS n_lines
        FROM lineitem GROUP BY ALL)
) WHERE rnk <= 3
"""

LINEITEM_PRICE_TREND_SQL = """
SELECT l_returnflag AS returnflag, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(l_quantity) > 0 THEN corr(l_quantity, l_extendedprice) END AS corr,
       CASE WHEN count(*) >= 2 AND var_pop(l_quantity) > 0 THEN regr_slope(l_extendedprice, l_quantity) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(l_quantity) > 0 THEN regr_intercept(l_extendedprice, l_quantity) END AS intercept
FROM lineitem WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL
GROUP BY l_returnflag
"""

PART_PAIR_ASSOCIATION_SQL = """
WITH b AS (SELECT DISTINCT l_orderkey AS basket, l_partkey AS item FROM lineitem WHERE l_partkey IS NOT NULL),
n AS (SELECT count(DISTINCT basket) AS nb FROM b),
ic AS (SELECT item, count(*) AS c FROM b GROUP BY item),
p AS (SELECT x.item AS antecedent, y.item AS consequent, count(*) AS support
      FROM b x JOIN b y ON x.basket = y.basket AND x.item <> y.item GROUP BY ALL HAVING count(*) >= 2)
SELECT antecedent, consequent, support, support / a.c AS confidence,
       (support / a.c) / (c.c / n.nb) AS lift
FROM p JOIN ic a ON a.item = antecedent JOIN ic c ON c.item = consequent, n
"""
