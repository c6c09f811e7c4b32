"""Recommend to each customer what others with the same purchases bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnflow.operators.running import running_sum
from kilnflow.operators.topk import top_n_per_group
from kilnflow.session import work_root

#: Products that a purchase can speak for.
NEIGHBOURS = 20
#: So many buyers of average taste are added to each product's own, which keeps rare products from shouting.
AVERAGE_BUYERS = 20


def bought_together(bought: DataFrame) -> DataFrame:
    """(product_id, other_product_id, buyers) of all products that share a customer, each pair both ways.

    ``bought`` holds distinct (user_id, product_id) rows.  Each pair is counted once.
    """
    both = (
        bought.join(bought.withColumnRenamed("product_id", "other_product_id"), "user_id")
        .where(F.col("product_id") < F.col("other_product_id"))
        .groupBy("product_id", "other_product_id")
        .agg(F.count("*").alias("buyers"))
    )
    ways = F.array(
        F.struct("product_id", "other_product_id"),
        F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")),
    )
    return both.select(F.inline(ways), "buyers")


def recommendations(bought: DataFrame, products: DataFrame, n: int = 5, taste: float = 1.0) -> DataFrame:
    """The ``n`` products that each customer hasn't bought and is likeliest to buy: (user_id, rank, product_id, score).

    ``bought`` holds distinct (user_id, product_id) rows without NULLs,
    ``products`` the product_id of everything on offer.  The score is the
    share of all customers who bought the product, plus ``taste`` times what
    the customer's own purchases add to it on average.

    The most popular products that a customer lacks are always among the
    candidates: of the first ``n`` plus as many as they bought, at least ``n``
    are new to them.  So everyone is served, with a row for each purchase and
    ``n`` more, never one for each product.
    """
    work_root(bought.sparkSession)
    bought = bought.checkpoint()
    per_customer = bought.groupBy("user_id").agg(F.count("*").alias("own"))
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("customers"))
    share = F.coalesce("customers", F.lit(0)) / F.lit(max(per_customer.count(), 1))
    offer = products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    offer = offer.join(buyers, "product_id", "left").select("product_id", share.alias("share"))
    placed = offer.select("*", (-F.col("share")).alias("order"), F.lit(1).alias("one"))
    popular = running_sum(placed, ["order", "product_id"], "one", "place").select("place", "product_id", "share")
    popular = popular.checkpoint()
    candidates = (
        per_customer.select("user_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("own") + n)).alias("place"))
        .join(popular, "place")
        .select("user_id", "product_id", F.lit(0.0).alias("gain"))
    )
    if taste:
        other = popular.select(F.col("product_id").alias("other_product_id"), "share")
        gain = (F.col("buyers") - F.col("customers") * F.col("share")) / (F.col("customers") + AVERAGE_BUYERS)
        pairs = bought_together(bought).join(buyers, "product_id").join(other, "other_product_id")
        pairs = pairs.select("product_id", "other_product_id", gain.alias("gain")).where("gain > 0")
        near = top_n_per_group(pairs, ["product_id"], NEIGHBOURS, [F.desc("gain"), F.asc("other_product_id")])
        liked = bought.join(near, "product_id").join(per_customer, "user_id")
        candidates = candidates.unionByName(
            liked.select("user_id", F.col("other_product_id").alias("product_id"), (taste * F.col("gain") / F.col("own")).alias("gain"))
        )
    scored = (
        candidates.groupBy("user_id", "product_id")
        .agg(F.sum("gain").alias("gain"))
        .join(bought, ["user_id", "product_id"], "left_anti")
        .join(popular, "product_id")
        .select("user_id", "product_id", (F.col("share") + F.col("gain")).alias("score"))
    )
    top = top_n_per_group(scored, ["user_id"], n, [F.desc("score"), F.asc("product_id")])
    return top.select("user_id", "rank", "product_id", "score")


def hit_rate(recommended: DataFrame, hidden: DataFrame) -> float:
    """The share of ``hidden`` (user_id, product_id) purchases that were recommended to their customers."""
    hits = hidden.join(recommended.withColumn("hit", F.lit(1)), ["user_id", "product_id"], "left")
    return hits.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0] or 0.0
