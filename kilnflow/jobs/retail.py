"""Shop jobs: bronze and silver views, revenue and customer reports.

Each function takes ``(spark, source_dir)``; ``source_dir`` holds the
``shop_orders``, ``shop_products``, ``shop_users`` and ``shop_reviews``
Parquet tables.  SQL constants next to a report state the same result over
those tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilnflow.operators.recommend import bought_together, hit_rate, recommendations
from kilnflow.operators.topk import top_n_per_group
from kilnflow.plans import retail as m
from kilnflow.session import read_table, work_root
from kilnflow.sinks.tables import materialize_view

RAW_TABLES = ["shop_orders", "shop_products", "shop_users", "shop_reviews"]


def _t(spark, d, name):
    return read_table(spark, d, name)


def retail_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.orders(m.bronze(_t(spark, source_dir, "shop_orders")))


def retail_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.products(m.bronze(_t(spark, source_dir, "shop_products")))


def retail_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.users(m.bronze(_t(spark, source_dir, "shop_users")))


ORDERS_SQL = """
SELECT id, CAST(timezone('UTC', created_at) AS DATE) AS order_date, user_id, product_id, quantity,
       unit_price, quantity * unit_price AS order_amount
FROM shop_orders
"""

PRODUCTS_SQL = """
SELECT id, created_at, title AS product_name, category, ean, vendor, price FROM shop_products
"""

USERS_SQL = """
SELECT id, created_at, city, state, CAST(year(birth_date) AS INTEGER) AS birth_year, source AS sales_channel
FROM shop_users
"""


def publish_bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Publish the four raw shop tables as session views named after them."""
    return {name: materialize_view(m.bronze(_t(spark, source_dir, name)), name) for name in RAW_TABLES}


def retail_bronze_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the bronze views; one row per view with its row count."""
    views = publish_bronze(spark, source_dir)
    counts = [(name, df.count()) for name, df in views.items()]
    return spark.createDataFrame(counts, "view string, rows bigint")


BRONZE_VIEWS_SQL = """
SELECT 'shop_orders' AS view, COUNT(*)::BIGINT AS rows FROM shop_orders
UNION ALL SELECT 'shop_products', COUNT(*)::BIGINT FROM shop_products
UNION ALL SELECT 'shop_users', COUNT(*)::BIGINT FROM shop_users
UNION ALL SELECT 'shop_reviews', COUNT(*)::BIGINT FROM shop_reviews
"""


def retail_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish bronze and silver views over the raw tables; one row per silver model."""
    bronze = publish_bronze(spark, source_dir)
    silver = {
        "retail_orders": materialize_view(m.orders(bronze["shop_orders"]), "retail_orders"),
        "retail_products": materialize_view(m.products(bronze["shop_products"]), "retail_products"),
        "retail_users": materialize_view(m.users(bronze["shop_users"]), "retail_users"),
    }
    counts = [(name, df.count()) for name, df in silver.items()]
    return spark.createDataFrame(counts, "model string, rows bigint")


REFRESH_SQL = """
SELECT 'retail_orders' AS model, COUNT(*)::BIGINT AS rows FROM shop_orders
UNION ALL SELECT 'retail_products', COUNT(*)::BIGINT FROM shop_products
UNION ALL SELECT 'retail_users', COUNT(*)::BIGINT FROM shop_users
"""

_UNIQUE_ORDERS_SQL = """
WITH o AS (
  SELECT DISTINCT id, CAST(timezone('UTC', created_at) AS DATE) AS order_date, created_at, user_id,
         product_id, quantity, unit_price, quantity * unit_price AS order_amount
  FROM shop_orders
)
"""


def _orders(spark, source_dir) -> DataFrame:
    o = _t(spark, source_dir, "shop_orders")
    return m.unique_orders(m.orders(o, keep_time=True))


def retail_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units and revenue per order date."""
    return _orders(spark, source_dir).groupBy("order_date").agg(
        F.count("*").cast("bigint").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("order_amount"), F.lit(0.0)).alias("revenue"),
    )


DAILY_REVENUE_SQL = _UNIQUE_ORDERS_SQL + """
SELECT order_date, COUNT(*)::BIGINT AS orders, COALESCE(SUM(quantity), 0)::BIGINT AS units,
       COALESCE(SUM(order_amount), 0.0) AS revenue
FROM o GROUP BY order_date
"""


def retail_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units and revenue per product category and order month."""
    o = _orders(spark, source_dir)
    p = _t(spark, source_dir, "shop_products").select(F.col("id").alias("product_id"), "category")
    return (
        o.join(p, "product_id", "left")
        .groupBy("category", F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(
            F.count("*").cast("bigint").alias("orders"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
            F.coalesce(F.sum("order_amount"), F.lit(0.0)).alias("revenue"),
        )
    )


REVENUE_BY_CATEGORY_SQL = _UNIQUE_ORDERS_SQL + """
SELECT p.category, strftime(o.order_date, '%Y-%m') AS month, COUNT(*)::BIGINT AS orders,
       COALESCE(SUM(o.quantity), 0)::BIGINT AS units, COALESCE(SUM(o.order_amount), 0.0) AS revenue
FROM o LEFT JOIN shop_products p ON p.id = o.product_id
GROUP BY 1, 2
"""


def retail_revenue_by_channel_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, distinct buyers and revenue per buyer sales channel and state."""
    o = _orders(spark, source_dir)
    u = _t(spark, source_dir, "shop_users").select(
        F.col("id").alias("user_id"), F.col("source").alias("sales_channel"), "state"
    )
    return (
        o.join(u, "user_id", "left")
        .groupBy("sales_channel", "state")
        .agg(
            F.count("*").cast("bigint").alias("orders"),
            F.count_distinct("user_id").cast("bigint").alias("buyers"),
            F.coalesce(F.sum("order_amount"), F.lit(0.0)).alias("revenue"),
        )
    )


REVENUE_BY_CHANNEL_STATE_SQL = _UNIQUE_ORDERS_SQL + """
SELECT u.source AS sales_channel, u.state, COUNT(*)::BIGINT AS orders,
       COUNT(DISTINCT o.user_id)::BIGINT AS buyers, COALESCE(SUM(o.order_amount), 0.0) AS revenue
FROM o LEFT JOIN shop_users u ON u.id = o.user_id
GROUP BY 1, 2
"""


def retail_customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: order count, total spend, first and last order time."""
    o = _orders(spark, source_dir).where(F.col("user_id").isNotNull())
    agg = o.groupBy("user_id").agg(
        F.count("*").alias("orders"),
        F.sum("order_amount").alias("revenue"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
    )
    users = _t(spark, source_dir, "shop_users").select(F.col("id").alias("user_id"))
    return users.join(agg, "user_id", "left").select(
        "user_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "first_order",
        "last_order",
    )


CUSTOMER_LIFETIME_VALUE_SQL = _UNIQUE_ORDERS_SQL + """
SELECT u.id AS user_id, COUNT(o.id)::BIGINT AS orders, COALESCE(SUM(o.order_amount), 0.0) AS revenue,
       MIN(o.created_at) AS first_order, MAX(o.created_at) AS last_order
FROM shop_users u LEFT JOIN o ON o.user_id = u.id
GROUP BY u.id
"""


def retail_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers of each first-order month cohort who order again N months later."""
    o = _orders(spark, source_dir).where(F.col("user_id").isNotNull())
    month_no = F.year("order_date") * 12 + F.month("order_date") - 1
    active = o.select("user_id", month_no.alias("m")).distinct()
    first = active.groupBy("user_id").agg(F.min("m").alias("c"))
    sizes = first.groupBy("c").agg(F.count("*").alias("cohort_size"))
    counts = (
        active.join(first, "user_id")
        .groupBy("c", (F.col("m") - F.col("c")).alias("month_offset"))
        .agg(F.count("*").alias("buyers"))
    )
    label = F.format_string("%04d-%02d", (F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"))
    return counts.join(sizes, "c").select(
        label.alias("cohort"),
        F.col("month_offset").cast("int"),
        F.col("buyers").cast("bigint"),
        F.col("cohort_size").cast("bigint"),
    )


COHORT_RETENTION_SQL = _UNIQUE_ORDERS_SQL + """
, a AS (SELECT DISTINCT user_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM o WHERE user_id IS NOT NULL),
f AS (SELECT user_id, MIN(m) AS c FROM a GROUP BY user_id),
s AS (SELECT c, COUNT(*) AS cohort_size FROM f GROUP BY c)
SELECT printf('%04d-%02d', (f.c // 12)::INTEGER, (f.c % 12 + 1)::INTEGER) AS cohort,
       (a.m - f.c)::INTEGER AS month_offset, COUNT(*)::BIGINT AS buyers, MAX(s.cohort_size)::BIGINT AS cohort_size
FROM a JOIN f USING (user_id) JOIN s ON s.c = f.c
GROUP BY f.c, a.m - f.c
"""


def retail_top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products with the most revenue in each category."""
    o = _orders(spark, source_dir)
    p = _t(spark, source_dir, "shop_products").select(
        F.col("id").alias("product_id"), F.col("title").alias("product_name"), "category"
    )
    rev = o.groupBy("product_id").agg(F.sum("order_amount").alias("revenue"))
    joined = rev.join(p, "product_id")
    top = top_n_per_group(joined, ["category"], 5, [F.desc_nulls_last("revenue"), F.asc("product_id")])
    return top.select("category", "rank", "product_id", "product_name", "revenue")


TOP_PRODUCTS_PER_CATEGORY_SQL = _UNIQUE_ORDERS_SQL + """
, r AS (
  SELECT p.category, p.id AS product_id, p.title AS product_name, SUM(o.order_amount) AS revenue
  FROM o JOIN shop_products p ON p.id = o.product_id
  GROUP BY 1, 2, 3
), k AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS rank FROM r
)
SELECT category, rank::INTEGER AS rank, product_id, product_name, revenue FROM k WHERE rank <= 5
"""


def retail_orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose product or user id is set but unknown."""
    o = _orders(spark, source_dir).select("id", "product_id", "user_id")
    p = _t(spark, source_dir, "shop_products").select(F.col("id").alias("product_id")).withColumn("__p", F.lit(True))
    u = _t(spark, source_dir, "shop_users").select(F.col("id").alias("user_id")).withColumn("__u", F.lit(True))
    flagged = o.join(p, "product_id", "left").join(u, "user_id", "left").select(
        "id",
        "product_id",
        "user_id",
        (F.col("product_id").isNotNull() & F.col("__p").isNull()).alias("missing_product"),
        (F.col("user_id").isNotNull() & F.col("__u").isNull()).alias("missing_user"),
    )
    return flagged.where(F.col("missing_product") | F.col("missing_user"))


ORPHAN_ORDERS_SQL = _UNIQUE_ORDERS_SQL + """
SELECT o.id, o.product_id, o.user_id,
       (o.product_id IS NOT NULL AND p.id IS NULL) AS missing_product,
       (o.user_id IS NOT NULL AND u.id IS NULL) AS missing_user
FROM o LEFT JOIN shop_products p ON p.id = o.product_id LEFT JOIN shop_users u ON u.id = o.user_id
WHERE (o.product_id IS NOT NULL AND p.id IS NULL) OR (o.user_id IS NOT NULL AND u.id IS NULL)
"""


def retail_product_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews, rated reviews and mean rating per reviewed product, with its category."""
    r = _t(spark, source_dir, "shop_reviews")
    agg = r.groupBy("product_id").agg(
        F.count("*").cast("bigint").alias("reviews"),
        F.count("rating").cast("bigint").alias("rated"),
        F.avg("rating").alias("avg_rating"),
    )
    p = _t(spark, source_dir, "shop_products").select(F.col("id").alias("product_id"), "category")
    return agg.join(p, "product_id", "left").select("product_id", "category", "reviews", "rated", "avg_rating")


PRODUCT_RATINGS_SQL = """
SELECT r.product_id, p.category, COUNT(*)::BIGINT AS reviews, COUNT(r.rating)::BIGINT AS rated,
       AVG(r.rating) AS avg_rating
FROM shop_reviews r LEFT JOIN shop_products p ON p.id = r.product_id
GROUP BY r.product_id, p.category
"""


def monthly_category_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold per product category and month number (year * 12 + month - 1)."""
    o = _orders(spark, source_dir)
    p = _t(spark, source_dir, "shop_products").select(F.col("id").alias("product_id"), "category")
    month_no = F.year("order_date") * 12 + F.month("order_date") - 1
    return (
        o.join(p, "product_id", "left")
        .groupBy("category", month_no.alias("m"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    )


def retail_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-month units per category from a least-squares trend over the whole order history.

    The series of each category runs from the shop's first order month to its
    latest, with months without sales counted as 0.  Products without category
    form a category of their own (NULL).  The fit uses the closed-form sums (n, Σx, Σy, Σxy, Σx²),
    all plain aggregates, and the forecast is clipped at 0.
    """
    units = monthly_category_units(spark, source_dir)
    first, last = units.agg(F.min("m"), F.max("m")).first()
    if last is None:
        return spark.createDataFrame([], "category string, forecast_month string, forecast_units double, "
                                         "trend_per_month double, history_months int, last_month_units bigint")
    history_months = last - first + 1
    grid = units.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("m")
    )
    sold = units.select(F.col("category").alias("sold_in"), F.col("m").alias("sold_m"), "units")
    same = F.col("category").eqNullSafe(F.col("sold_in")) & (F.col("m") == F.col("sold_m"))
    series = grid.join(sold, same, "left").select(
        "category", (F.col("m") - first).alias("x"), F.coalesce("units", F.lit(0)).cast("double").alias("y")
    )
    fit = series.groupBy("category").agg(
        F.count("*").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.when(F.col("x") == history_months - 1, F.col("y"))).alias("last_y"),
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    out = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    nxt = last + 1
    label = f"{nxt // 12:04d}-{nxt % 12 + 1:02d}"
    return out.select(
        "category",
        F.lit(label).alias("forecast_month"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.lit(float(history_months))).alias("forecast_units"),
        F.col("slope").alias("trend_per_month"),
        F.lit(history_months).alias("history_months"),
        F.col("last_y").cast("bigint").alias("last_month_units"),
    )


def retail_also_bought(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, the five others that most of its buyers bought, and the share of buyers who did.

    The distinct purchases are checkpointed, so both sides of the join on the
    customer are plain reads, and adaptive execution splits a customer who
    bought very many products.  Each pair of products is counted once and
    listed for both.
    """
    work_root(spark)
    bought = (
        _t(spark, source_dir, "shop_orders")
        .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("user_id", "product_id")
        .distinct()
        .checkpoint()
    )
    top = top_n_per_group(bought_together(bought), ["product_id"], 5, [F.desc("buyers"), F.asc("other_product_id")])
    customers = bought.groupBy("product_id").agg(F.count("*").alias("customers"))
    return top.join(customers, "product_id").select(
        "product_id", "rank", "other_product_id", "buyers", (F.col("buyers") / F.col("customers")).alias("share")
    )


ALSO_BOUGHT_SQL = """
WITH bought AS (
  SELECT DISTINCT user_id, product_id FROM shop_orders WHERE user_id IS NOT NULL AND product_id IS NOT NULL
), customers AS (
  SELECT product_id, COUNT(*) AS customers FROM bought GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, COUNT(*)::BIGINT AS buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
  GROUP BY a.product_id, b.product_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY buyers DESC, other_product_id) AS INTEGER) AS rank
  FROM pairs
)
SELECT product_id, rank, other_product_id, buyers, buyers / customers AS share
FROM ranked JOIN customers USING (product_id) WHERE rank <= 5
"""


#: How much a customer's own purchases count against general popularity; the best on hidden purchases is taken.
TASTES = (0.0, 1.0, 4.0)


def hidden_purchases(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(what customers bought before their latest orders, the products that these orders added).

    Both hold distinct (user_id, product_id) rows.  A customer whose latest
    order repeats an earlier purchase, or is the only one, hides nothing.
    """
    latest = F.max(F.struct("created_at", "id", "product_id"))
    last = orders.groupBy("user_id").agg(latest.alias("last")).select("user_id", "last.id", "last.product_id")
    before = orders.join(last, ["user_id", "id"], "left_anti").select("user_id", "product_id").distinct()
    added = last.select("user_id", "product_id").join(before, ["user_id", "product_id"], "left_anti")
    return before, added.join(before.select("user_id").distinct(), "user_id", "left_semi")


def retail_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products that each customer hasn't bought and is likeliest to buy next.

    How much a customer's own purchases count is decided by hiding every
    customer's latest order and measuring how often the five products contain it.
    """
    work_root(spark)
    orders = _t(spark, source_dir, "shop_orders").where("user_id IS NOT NULL AND product_id IS NOT NULL")
    products = _t(spark, source_dir, "shop_products").select(F.col("id").alias("product_id"))
    before, hidden = (df.checkpoint() for df in hidden_purchases(orders))
    best = max(TASTES, key=lambda taste: hit_rate(recommendations(before, products, taste=taste), hidden))
    return recommendations(orders.select("user_id", "product_id").distinct(), products, taste=best)
