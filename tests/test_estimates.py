"""Tests that sketch-based estimates are within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.reports import estimates
from tests.support import fetch_sql_rows


@pytest.fixture(params=["large", "messy"])
def data_dir(request, sample_root, messy_dir):
    return str(sample_root / "sf0.1") if request.param == "large" else messy_dir


def test_distinct_buyers(spark, data_dir):
    exact_counts_sql = """
        SELECT grain, date_trunc(grain, order_date)::DATE, channel_id, count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM {calendar_orders})
        WHERE customer_id IS NOT NULL GROUP BY ALL"""
    exact = {
        tuple(key): buyers
        for *key, buyers in fetch_sql_rows(data_dir, exact_counts_sql)
    }
    rows = estimates.approx_distinct_buyers(spark, data_dir).collect()
    estimated = {tuple(key): buyers for *key, buyers in rows}
    assert len(rows) == len(exact)
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_spend_quantiles(spark, data_dir):
    sorted_spends_sql = """
        SELECT acquisition_channel_id, list(spend ORDER BY spend)
        FROM (SELECT customer_id, coalesce(sum(revenue), 0) AS spend
              FROM {calendar_orders} GROUP BY ALL)
        JOIN raw_customers USING (customer_id) GROUP BY ALL"""
    spends = dict(fetch_sql_rows(data_dir, sorted_spends_sql))
    rows = estimates.approx_customer_spend_quantiles(spark, data_dir).collect()
    assert len(rows) == len(spends) * len(estimates.SPEND_PERCENTILES)
    for channel, percentile, n_customers, spend in rows:
        lower_rank = bisect_left(spends[channel], spend)
        upper_rank = bisect_right(spends[channel], spend)
        assert n_customers == len(spends[channel]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.001) * n_customers + 1
        assert upper_rank >= (percentile / 100 - 0.001) * n_customers - 1


def test_heavy_customers(spark, data_dir):
    exact_counts_sql = "SELECT customer_id, count(*) FROM raw_orders WHERE customer_id NOT NULL GROUP BY 1"
    exact = dict(fetch_sql_rows(data_dir, exact_counts_sql))
    total = sum(exact.values())
    rows = estimates.approx_heavy_customers(spark, data_dir).collect()
    heavy_hitters = {customer for customer, n in exact.items() if n >= 0.001 * total}
    assert heavy_hitters and heavy_hitters <= {row.customer_id for row in rows}
    for customer, order_rows, total_rows in rows:
        assert total_rows == total and exact[customer] >= 0.0005 * total
        assert abs(order_rows - exact[customer]) <= math.ceil(0.0005 * total)


def test_finds_heavy_hitters_at_threshold_after_merging_full_sketches(spark):
    # Keys 0-199 each have exactly 0.1% of the rows, keys 200-399 have 0.04%, and all others appear once.
    key_expr = "if(id % 1000 < 200 OR id % 1000 < 400 AND id div 1000 % 5 < 2, id % 1000, -id) AS key"
    keys_df = spark.range(3_000_000, numPartitions=16).selectExpr(key_expr)
    heavy_hitters = estimates.find_heavy_hitters(keys_df, "key", 0.001).collect()
    assert sorted(row.key for row in heavy_hitters) == list(range(200))
    assert all(abs(row.key_rows - 3000) <= 600 for row in heavy_hitters)
