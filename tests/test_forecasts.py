"""Tests for model accuracy on holdout data and for target leakage."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.forecasts import churn_risk, claim_risk, demand
from tallyhouse.functions.dates import Calendar
from tallyhouse.models.staging import Staging
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.reports.retention import read_membership_events
from tallyhouse.sql_text import load_sql
from tests.support import assert_matches_sql, collect_row_counts, fetch_sql_rows

CUTOFF_DATE = date(2025, 9, 30)

ORDER_OUTCOMES_SQL = load_sql("order_outcomes")
SCORING_DATE_FILTER = "order_date BETWEEN '2025-07-01' AND '2025-11-16'"


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_fit_trend_recovers_known_growth_and_uplift(spark):
    months = spark.range(24).withColumn(
        "month_start", F.expr("add_months('2024-01-01', int(id))")
    )
    trend_expr = (
        "10 * pow(1.05, id) * if(id % 12 >= 10, 1.5, 1) * day(last_day(month_start))"
    )
    fit = demand.fit_trend(
        months.withColumn("n", F.expr(trend_expr)), "n", date(2024, 1, 1)
    )
    factors = fit.selectExpr(
        "months_fitted", "exp(intercept)", "exp(slope)", "exp(log_uplift)"
    )
    assert tuple(factors.first()) == pytest.approx((20, 10, 1.05, 1.5))


def test_fit_trend_captures_recent_level_shift(spark):
    months = spark.range(9).withColumn(
        "month_start", F.expr("add_months('2024-01-01', int(id))")
    )
    shifted_df = months.withColumn(
        "n", F.expr("if(id < 6, 10, 12) * day(last_day(month_start))")
    )
    fit = demand.fit_trend(shifted_df, "n", date(2024, 10, 1))
    (august_level,) = fit.selectExpr("exp(intercept - 2 * slope + log_lead)").first()
    assert august_level == pytest.approx(12)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_revenue_forecast_error_is_within_tolerance_of_baseline(
    spark, sample_root, scale
):
    data_dir = str(sample_root / scale)
    query = "SELECT channel_id, month_start, sum(revenue) FROM {calendar_orders} GROUP BY ALL"
    revenue = {
        tuple(key): total or 0 for *key, total in fetch_sql_rows(data_dir, query)
    }

    def scale_prior_year_revenue(channel, month):
        prior_ytd, ytd = (
            sum(revenue.get((channel, date(year, m, 1)), 0) for m in range(1, 10))
            for year in (2024, 2025)
        )
        return (
            revenue.get((channel, month.replace(year=2024)), 0) * ytd / prior_ytd
            if prior_ytd
            else 0
        )

    rows = demand.revenue_forecast(spark, data_dir).collect()
    assert len(rows) == 27
    error = baseline_error = actual_total = 0.0
    for channel, month, actual, forecast in rows:
        assert actual == revenue.get((channel, month), 0) and forecast >= 0
        error += abs(forecast - float(actual))
        baseline_error += float(abs(scale_prior_year_revenue(channel, month) - actual))
        actual_total += float(actual)
    assert error <= baseline_error + 0.02 * actual_total


@pytest.mark.parametrize("first_month", [4, 7])
def test_revenue_forecast_stays_accurate_at_earlier_cutoffs(
    spark, sample_root, first_month
):
    data_dir = str(sample_root / "sf0.1")
    query = "SELECT channel_id, month_start, sum(revenue) FROM {calendar_orders} GROUP BY ALL"
    revenue = {
        tuple(key): float(total or 0) for *key, total in fetch_sql_rows(data_dir, query)
    }
    calendar = Calendar(REPORTING_CALENDAR.first_day, date(2025, first_month + 2, 30))
    rows = demand.revenue_forecast(
        spark, data_dir, date(2025, first_month, 1), calendar
    ).collect()
    error = baseline_error = actual_total = 0.0
    for channel, month, actual, forecast in rows:
        prior_ytd, ytd = (
            sum(
                revenue.get((channel, date(year, m, 1)), 0)
                for m in range(1, first_month)
            )
            for year in (2024, 2025)
        )
        baseline = (
            revenue.get((channel, month.replace(year=2024)), 0) * ytd / prior_ytd
            if prior_ytd
            else 0
        )
        error += abs(forecast - float(actual))
        baseline_error += abs(baseline - float(actual))
        actual_total += float(actual)
    assert error <= baseline_error + 0.02 * actual_total


def test_revenue_forecast_ignores_orders_after_cutoff(spark, messy_dir):
    staging = Staging(spark, messy_dir)
    horizon = Calendar(date(2025, 10, 1), date(2025, 12, 31))

    def collect_forecasts(orders):
        result = demand.forecast_channel_revenue(orders, staging.channels(), horizon)
        return collect_row_counts(result.drop("actual_revenue"))

    orders = staging.orders(REPORTING_CALENDAR)
    full_data_forecasts = collect_forecasts(orders)
    assert full_data_forecasts == collect_forecasts(
        orders.where("order_date < '2025-10-01'")
    )
    assert len(full_data_forecasts) == 15 and all(
        0 <= row[-1] < 1e9 for row in full_data_forecasts
    )


@pytest.mark.parametrize("inputs", ["medium_dir", "messy_dir"])
def test_churn_scores_cover_exactly_the_active_members(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    scores = churn_risk.churn_risk_model(spark, data_dir)
    assert_matches_sql(scores.drop("risk"), data_dir, load_sql("members_at_cut_off"))
    members = scores.toPandas()
    assert members.risk.between(0, 1).all()
    if inputs == "medium_dir":
        tenure_auc = area_under_roc(-members.tenure_days, members.churned)
        assert area_under_roc(members.risk, members.churned) > tenure_auc


def test_churn_training_includes_oldest_outcomes(spark, sample_dir):
    events = read_membership_events(spark, sample_dir, REPORTING_CALENDAR)
    customers = Staging(spark, sample_dir).customers()
    early_churn_flags = events.groupBy("customer_id").agg(
        F.expr("max(event_date) < '2024-12-01' AND bool_or(is_cancel) AS is_gone")
    )
    filtered_df = events.join(
        early_churn_flags.where("NOT is_gone"), "customer_id", "left_semi"
    )

    def get_mean_risk(df):
        return (
            churn_risk.score_members(df, customers, CUTOFF_DATE, 90)
            .agg(F.avg("risk"))
            .first()[0]
        )

    assert get_mean_risk(events) > 1.05 * get_mean_risk(filtered_df)


def test_churn_scores_ignore_events_after_cutoff(spark, sample_dir):
    events = read_membership_events(spark, sample_dir, REPORTING_CALENDAR)
    customers = Staging(spark, sample_dir).customers()

    def collect_scores(df):
        return collect_row_counts(
            churn_risk.score_members(df, customers, CUTOFF_DATE, 90).drop("churned")
        )

    assert collect_scores(events) == collect_scores(
        events.where(F.col("event_date") <= CUTOFF_DATE).repartition(3)
    )


@pytest.mark.parametrize("inputs", ["medium_dir", "messy_dir"])
def test_claim_scores_cover_exactly_the_orders_in_scoring_window(
    spark, request, inputs
):
    data_dir = request.getfixturevalue(inputs)
    scores = claim_risk.claim_risk_model(spark, data_dir)
    expected_sql = f"SELECT order_id, order_date, claimed FROM ({ORDER_OUTCOMES_SQL}) WHERE {SCORING_DATE_FILTER}"
    assert_matches_sql(scores.drop("risk"), data_dir, expected_sql)
    assert scores.toPandas().risk.between(0, 1).all()


def test_claim_scores_outperform_ring_model_baseline(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    baseline_sql = f"""
        SELECT claimed, coalesce(avg(known) OVER (PARTITION BY ring_model), avg(known) OVER ())
        FROM (SELECT *, if(order_date < '2025-07-01', claimed::INT, NULL) AS known
              FROM ({ORDER_OUTCOMES_SQL}))
        QUALIFY {SCORING_DATE_FILTER}"""
    baseline = pd.DataFrame(
        fetch_sql_rows(data_dir, baseline_sql), columns=["claimed", "risk"]
    )
    scores = claim_risk.claim_risk_model(spark, data_dir).toPandas()
    assert area_under_roc(scores.risk, scores.claimed) > area_under_roc(
        baseline.risk, baseline.claimed
    )


def test_claim_scores_ignore_claims_on_scored_orders(spark, sample_dir):
    staging = Staging(spark, sample_dir)
    outcomes = claim_risk.order_outcomes(
        staging.orders(), staging.claims(), staging.products()
    )
    training = Calendar(date(2024, 1, 1), date(2025, 6, 30))
    scoring = Calendar(date(2025, 7, 1), date(2025, 11, 16))

    def collect_scores(df):
        return collect_row_counts(
            claim_risk.score_orders(df, training, scoring).drop("claimed")
        )

    flipped_df = outcomes.withColumn(
        "claimed", F.col("claimed") != scoring.covers("order_date")
    )
    assert collect_scores(outcomes) == collect_scores(flipped_df)
