"""Recommendations serve everyone, beat chance on hidden purchases and follow a customer's taste."""

import random

from pyspark.sql import functions as F

from kilnflow.jobs import retail
from kilnflow.operators.recommend import hit_rate, recommendations
from tests.sqlcheck import data_dir


def test_everyone_is_served_with_products_they_lack(spark):
    src = data_dir("odd")
    orders = spark.read.parquet(f"{src}/shop_orders.parquet").where("user_id IS NOT NULL AND product_id IS NOT NULL")
    offered = {r.id for r in spark.read.parquet(f"{src}/shop_products.parquet").where("id IS NOT NULL").select("id").collect()}
    own = {}
    for user, product in orders.select("user_id", "product_id").collect():
        own.setdefault(user, set()).add(product)
    got = {}
    for r in retail.retail_recommendations(spark, src).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r)
    for user, bought in own.items():
        rows = got.pop(user, [])
        assert [r["rank"] for r in rows] == list(range(1, min(5, len(offered - bought)) + 1))
        assert len({r.product_id for r in rows}) == len(rows) and {r.product_id for r in rows} <= offered - bought
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    assert not got


def test_taste_finds_hidden_purchases(spark):
    # Made-up customers, each of whom buys within one of ten groups of twelve products.
    rng = random.Random(3)
    rows = [(user, 12 * (user % 10) + p) for user in range(400) for p in rng.sample(range(12), 5)]
    orders = spark.createDataFrame([(i, i, *row) for i, row in enumerate(rows)], "id int, created_at int, user_id int, product_id int")
    before, hidden = (df.checkpoint() for df in retail.hidden_purchases(orders))
    assert hidden.count() == 400 and before.count() == 1600
    products = spark.range(120).select(F.col("id").cast("int").alias("product_id"))
    rates = [hit_rate(recommendations(before, products, taste=taste), hidden) for taste in (0.0, 4.0)]
    # Five of the eight products of their group that they lack: 0.625 by chance; 5 of 116 without taste.
    assert rates[0] < 0.15 and rates[1] > 0.5


def test_no_purchases_no_rows(spark):
    none = spark.createDataFrame([], "user_id int, product_id int")
    assert recommendations(none, none.select("product_id")).count() == 0
