"""Lodging and shop models against independently written SQL over the same tables."""

import pytest

from kilnflow.jobs import lodging, retail, vet
from tests.sqlcheck import assert_same, data_dir, duck

CASES = [
    (vet.vet_feed_rejects, vet.FEED_REJECTS_SQL),
    (lodging.lodging_listings_with_hosts, lodging.LISTINGS_WITH_HOSTS_SQL),
    (lodging.lodging_fact_reviews, lodging.FACT_REVIEWS_SQL),
    (lodging.lodging_price_by_room_type, lodging.PRICE_BY_ROOM_TYPE_SQL),
    (lodging.lodging_sentiment_by_room_type, lodging.SENTIMENT_BY_ROOM_TYPE_SQL),
    (lodging.lodging_listing_monthly_reviews, lodging.LISTING_MONTHLY_REVIEWS_SQL),
    (lodging.lodging_top_reviewed_listings, lodging.TOP_REVIEWED_LISTINGS_SQL),
    (lodging.lodging_duplicate_hosts, lodging.DUPLICATE_HOSTS_SQL),
    (lodging.lodging_host_portfolio, lodging.HOST_PORTFOLIO_SQL),
    (retail.retail_bronze_views, retail.BRONZE_VIEWS_SQL),
    (retail.retail_orders, retail.ORDERS_SQL),
    (retail.retail_products, retail.PRODUCTS_SQL),
    (retail.retail_users, retail.USERS_SQL),
    (retail.retail_refresh, retail.REFRESH_SQL),
    (retail.retail_daily_revenue, retail.DAILY_REVENUE_SQL),
    (retail.retail_revenue_by_category, retail.REVENUE_BY_CATEGORY_SQL),
    (retail.retail_revenue_by_channel_state, retail.REVENUE_BY_CHANNEL_STATE_SQL),
    (retail.retail_customer_lifetime_value, retail.CUSTOMER_LIFETIME_VALUE_SQL),
    (retail.retail_cohort_retention, retail.COHORT_RETENTION_SQL),
    (retail.retail_top_products_per_category, retail.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (retail.retail_orphan_orders, retail.ORPHAN_ORDERS_SQL),
    (retail.retail_product_ratings, retail.PRODUCT_RATINGS_SQL),
    (retail.retail_also_bought, retail.ALSO_BOUGHT_SQL),
    (lodging.lodging_host_history, lodging.HOST_HISTORY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, fn, sql, sf):
    src = data_dir(sf)
    assert_same(fn(spark, src), duck(src), sql)


@pytest.mark.parametrize("fn,sql", [
    (retail.retail_daily_revenue, retail.DAILY_REVENUE_SQL),
    (retail.retail_cohort_retention, retail.COHORT_RETENTION_SQL),
    (lodging.lodging_listing_monthly_reviews, lodging.LISTING_MONTHLY_REVIEWS_SQL),
    (lodging.lodging_listings_with_hosts, lodging.LISTINGS_WITH_HOSTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_results_do_not_depend_on_session_time_zone(spark, fn, sql):
    src = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(fn(spark, src), duck(src), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
