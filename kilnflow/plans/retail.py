"""Shop bronze and silver models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnflow.functions.dates import utc_date


def bronze(df: DataFrame) -> DataFrame:
    """A raw table unchanged: every column, type and row."""
    return df.select("*")


def orders(bronze_orders: DataFrame, keep_time: bool = False) -> DataFrame:
    """Order rows with the UTC order date and the line amount (NULL if a factor is NULL).

    ``keep_time`` also carries the order's ``created_at`` for reports that need it.
    """
    return bronze_orders.select(
        "id",
        utc_date(F.col("created_at")).alias("order_date"),
        *(["created_at"] if keep_time else []),
        "user_id",
        "product_id",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("order_amount"),
    )


def products(bronze_products: DataFrame) -> DataFrame:
    return bronze_products.select(
        "id", "created_at", F.col("title").alias("product_name"), "category", "ean", "vendor", "price"
    )


def users(bronze_users: DataFrame) -> DataFrame:
    return bronze_users.select(
        "id",
        "created_at",
        "city",
        "state",
        F.year("birth_date").alias("birth_year"),
        F.col("source").alias("sales_channel"),
    )


def unique_orders(order_rows: DataFrame) -> DataFrame:
    """Orders with each id once; repeated ids are exact copies, so any copy will do."""
    return order_rows.dropDuplicates(["id"])
