"""Check reports on small synthetic datasets against results calculated by hand from their definitions."""

import pytest

from tallyhouse.forecasts.runoff import mrr_runoff_projection
from tallyhouse.reports import customers, membership, retention, revenue, warranty
from tests.datasets import make_event, make_order, write_tables
from tests.support import collect_as_strings


@pytest.fixture(scope="module")
def members_dir(tmp_path_factory):
    events = [
        # Three members who cancel on tenure days 0, 30 and 31. The second reactivates in April.
        make_event(1, 1, "2024-01-01"),
        make_event(2, 1, "2024-01-01", "cancel"),
        make_event(3, 2, "2024-01-01"),
        make_event(4, 2, "2024-01-31", "cancel"),
        make_event(5, 3, "2024-01-01"),
        make_event(6, 3, "2024-02-01", "cancel"),
        make_event(7, 2, "2024-04-16"),
        # A retained member with a duplicated signup event and a second signup.
        *[make_event(8, 4, "2024-01-01")] * 2,
        make_event(9, 4, "2024-06-01"),
        # A cancellation without a signup, and a member too new to have completed a tenure step.
        make_event(10, 5, "2024-06-01", "cancel"),
        make_event(11, 6, "2025-12-02"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("members"), raw_subscription_events=events
    )


def test_subscription_spans(spark, members_dir):
    assert sorted(
        collect_as_strings(retention.subscription_spans(spark, members_dir))
    ) == [
        "1 1 2024-01-01 2024-01-01 0",
        "2 1 2024-01-01 2024-01-31 30",
        "2 2 2024-04-16 None 624",
        "3 1 2024-01-01 2024-02-01 31",
        "4 1 2024-01-01 None 730",
        "6 1 2025-12-02 None 29",
    ]


def test_same_day_events_are_ordered_by_event_id_then_signup_first(spark, tmp_path):
    day = "2025-12-31"
    events = [make_event(2, 1, day), make_event(1, 1, day, "cancel")]
    events += [make_event(3, 2, day, "cancel"), make_event(3, 2, day)]
    data_dir = write_tables(tmp_path, raw_subscription_events=events)
    assert sorted(
        collect_as_strings(retention.subscription_spans(spark, data_dir))
    ) == [
        "1 1 2025-12-31 None 0",
        "2 1 2025-12-31 2025-12-31 0",
    ]


def test_churn_hazard(spark, members_dir):
    assert collect_as_strings(
        retention.churn_hazard(spark, members_dir).orderBy("step")
    ) == [
        "1 4 2 0.5 0.5",
        "2 2 1 0.5 0.25",
        *(f"{step} 1 0 0.0 0.25" for step in range(3, 25)),
    ]


def test_mrr_runoff_projection(spark, members_dir):
    # Member 4 is beyond the observed tenure steps and churns at 2% per period.
    # Member 6 has a 50% churn hazard in each of the first two periods.
    expected = [0.98**n + 0.5 ** min(n, 2) for n in range(13)]
    periods = mrr_runoff_projection(spark, members_dir).orderBy("round_no").collect()
    assert [period.expected_subscribers for period in periods] == pytest.approx(
        expected
    )
    assert (periods[0].mrr, periods[0].arr) == pytest.approx((11.98, 143.76))


def test_cohort_retention(spark, members_dir):
    rows = sorted(collect_as_strings(retention.cohort_retention(spark, members_dir)))
    assert len(rows) == 25
    assert rows[:4] + rows[-2:] == [
        "2024-01-01 2024-01-01 0 4 2 50.00",
        "2024-01-01 2024-02-01 1 4 1 25.00",
        "2024-01-01 2024-03-01 2 4 1 25.00",
        "2024-01-01 2024-04-01 3 4 2 50.00",
        "2024-01-01 2025-12-01 23 4 2 50.00",
        "2025-12-01 2025-12-01 0 1 1 100.00",
    ]


def test_member_roll_forward(spark, members_dir):
    monthly_rows = sorted(
        collect_as_strings(retention.member_roll_forward(spark, members_dir))
    )
    assert [monthly_rows[index] for index in (0, 1, 3, 5, 23)] == [
        "2024-01-01 0 4 0 2 2",
        "2024-02-01 2 0 0 1 1",
        "2024-04-01 1 0 1 0 2",
        "2024-06-01 2 0 0 0 2",
        "2025-12-01 2 1 0 0 3",
    ]


def test_ratable_subscription_revenue(spark, members_dir):
    monthly_rows = sorted(
        collect_as_strings(membership.ratable_subscription_revenue(spark, members_dir))
    )
    # January has 92 member-days over 31 calendar days, and April has 45 over 30.
    assert monthly_rows[:4] == [
        "2024-01-01 17.78 11.98 -5.80",
        "2024-02-01 5.99 5.99 0.00",
        "2024-03-01 5.99 5.99 0.00",
        "2024-04-01 8.99 11.98 2.99",
    ]


def test_warranty_reserve(spark, tmp_path):
    order_lines = [
        make_order(1, 1, "2025-10-20"),
        make_order(2, 1, "2025-11-05"),
        make_order(3, 1, "2025-12-01"),
    ]
    claims = [
        (
            1,
            "2025-09-30",
            "warranty",
            10,
        ),  # Predates its order, so its age is clamped to 0.
        (1, "2025-11-01", "warranty", 30),
        (1, "2025-12-31", "warranty", 20),
        (2, "2025-11-30", "warranty", 30),
        (2, "2025-12-01", "warranty", 10),
        (3, "2025-12-15", "warranty", 5),
        (3, "2025-12-15", "return", 99),
        (3, "2026-01-01", "warranty", 99),
        (4, "2025-12-15", "warranty", 99),
    ]
    claim_rows = [(n, *claim[:3], None, claim[3]) for n, claim in enumerate(claims)]
    data_dir = write_tables(
        tmp_path, raw_orders=order_lines, raw_returns_warranty=claim_rows
    )
    # The development factors are 80 / 40 from age 0 to 1, and 60 / 40 from age 1 to 2.
    cohorts = (
        warranty.warranty_reserve(spark, data_dir).orderBy("cohort_month").collect()
    )
    assert [tuple(map(float, cohort[1:])) for cohort in cohorts] == [
        pytest.approx(expected)
        for expected in [(2, 60, 60, 0), (1, 40, 60, 20), (0, 5, 15, 10)]
    ]


def test_upgrade_paths(spark, tmp_path):
    order_lines = [
        *[make_order(1, 1, "2024-01-01")] * 2,
        make_order(2, 1, "2024-01-05", product=9),
        make_order(3, 1, "2024-01-11", product=2),
        make_order(4, 1, "2024-01-31", product=2),
        make_order(6, 2, "2023-06-01", product=2),
        make_order(5, 2, "2023-06-01"),
        make_order(7, None, "2024-01-01"),
        make_order(8, None, "2024-01-02"),
    ]
    products = [(1, "Old", "Grey", 100, 40), (2, "New", "Grey", 100, 40)]
    data_dir = write_tables(tmp_path, raw_orders=order_lines, raw_products=products)
    assert sorted(collect_as_strings(customers.upgrade_paths(spark, data_dir))) == [
        "New New 1 1 20.0",
        "Old New 2 2 5.0",
    ]


def test_price_volume_mix(spark, tmp_path):
    order_lines = [
        make_order(1, 1, "2024-03-01", 3, 100),
        make_order(2, 1, "2024-03-01", 1, 200, product=2),
        make_order(3, 1, "2025-03-01", 3, 110),
        make_order(4, 1, "2025-03-01", 3, 200, product=2),
    ]
    # Volume effect: 2 extra units at an average price of 125. Price effect: 10 more on each of 3 units.
    # Mix effect: the remainder, from the shift to the higher-priced product.
    report_df = revenue.price_volume_mix(
        spark, write_tables(tmp_path, raw_orders=order_lines)
    )
    assert collect_as_strings(report_df) == [
        "2025-03-01 500.00 250.00 30.00 150.00 930.00"
    ]
