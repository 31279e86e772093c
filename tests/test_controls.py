import math
from collections import Counter
from dataclasses import asdict

import pytest

from tallyhouse.controls import catalog, defects
from tallyhouse.controls.audits import audit_sample, sample_lines_by_month
from tallyhouse.controls.defects import (
    DefectRates,
    inject_order_defects,
    inject_defects,
    find_unused_id,
)
from tallyhouse.controls.evaluation import format_control_label, run_controls
from tallyhouse.controls.layer_reports import dimension_report
from tallyhouse.controls.rules import WARN, NotNull, Relationship, Unique
from tallyhouse.controls.violations import check_totals_reconcile
from tallyhouse.models import marts
from tallyhouse.models.lineage import build_lazy_relations
from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import create_single_partition_df
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.sql_text import load_sql
from tests.datasets import make_event, make_order, write_tables
from tests.support import (
    collect_as_strings,
    assert_matches_sql,
    collect_row_counts,
    get_query_plan,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def messy_relations(spark, messy_dir):
    return build_lazy_relations(Staging(spark, messy_dir), REPORTING_CALENDAR)


def is_plausible_count(count: int, expected: float) -> bool:
    return abs(count - expected) <= 5 * math.sqrt(expected) + 2


def test_catalog_has_64_controls_including_7_warnings():
    assert [len(controls) for controls in catalog.CONTROLS_BY_LAYER.values()] == [
        23,
        11,
        14,
        16,
    ]
    assert sum(control.severity == WARN for control in catalog.ALL_CONTROLS) == 7


def test_failure_counts_match_violations_for_every_control_type(messy_relations):
    controls = [
        NotNull("stg_orders", "geo_id"),
        Unique("stg_orders", "order_id"),
        Unique("fct_orders", "customer_sk"),
        Relationship("stg_returns_warranty", "order_id", parent="stg_orders"),
        catalog.POSITIVE_ORDER_VALUES,
        catalog.KNOWN_EVENT_TYPES,
        catalog.REVENUE_RECONCILES,
        catalog.MRR_TIES,
    ]
    failure_counts = [
        result.failures for result in run_controls(controls, messy_relations).collect()
    ]
    assert failure_counts == [
        control.violations(messy_relations).count() for control in controls
    ]
    assert min(failure_counts) > 0


def test_staging_controls_scan_each_table_once(messy_relations):
    plan = get_query_plan(run_controls(catalog.STAGING_CONTROLS, messy_relations))
    assert plan.count("ReadSchema") == 7
    assert "Join" not in plan


def test_dimension_report_matches_reference_sql(messy_relations, messy_dir):
    report_df = dimension_report(messy_relations)
    assert_matches_sql(report_df, messy_dir, load_sql("dimension_report"))


def test_injected_defects_match_configured_rates_and_trigger_controls(
    spark, tmp_path, store
):
    n_lines = 20_000
    data_dir = write_tables(
        tmp_path / "in",
        raw_orders=[make_order(n, n % 50, "2024-05-01") for n in range(n_lines)],
        raw_customers=[(n, "2024-01-01", 1, 1) for n in range(50)],
        raw_products=[(1, "Band", "Grey", 100, 40)],
    )
    injected_pdf = inject_defects(spark, data_dir, store.root).toPandas()
    defect_counts = {kind: injected_pdf[kind].sum() for kind in asdict(DefectRates())}
    assert len(injected_pdf) == n_lines
    for kind, rate in asdict(DefectRates()).items():
        assert is_plausible_count(defect_counts[kind], rate * n_lines)
    assert ((injected_pdf.quantity == 0) ^ (injected_pdf.unit_price == 0)).equals(
        injected_pdf.zeroed
    )
    assert is_plausible_count(
        (injected_pdf.quantity == 0).sum(), defect_counts["zeroed"] / 2
    )

    relations = {
        **Staging(spark, data_dir).views(),
        "stg_orders": store.read("damaged_orders"),
    }
    report_df = run_controls(
        catalog.get_controls_for_relations(["stg_orders"]), relations
    ).where("failures > 0")
    copies = 1 + injected_pdf.replayed
    assert {
        format_control_label(result): result.failures for result in report_df.collect()
    } == {
        "not_null(stg_orders.geo_id)": copies[injected_pdf.null_geo].sum(),
        "relationships(stg_orders.customer_id)": copies[injected_pdf.orphaned].sum(),
        "positive_values(stg_orders.*)": copies[injected_pdf.zeroed].sum(),
        "unique(stg_orders.order_id)": defect_counts["replayed"],
    }


def test_counts_defects_injected_into_customers_events_and_claims(spark, tmp_path):
    ids, day = range(4000), "2024-05-01"
    data_dir = write_tables(
        tmp_path,
        raw_orders=[make_order(n, n, day) for n in ids],
        raw_customers=[(n, day, 1, 1) for n in ids],
        raw_subscription_events=[
            make_event(n, n, day, ["signup", "cancel"][n % 2]) for n in ids
        ],
        raw_returns_warranty=[(n, n, day, "return", "refunded", 100) for n in ids],
    )
    staging = Staging(spark, data_dir)
    events_df = defects.inject_duplicate_signups(staging.events(), 0.2, seed=1)
    summary_df = defects.count_defects(
        staging.orders(),
        defects.inject_null_channels(staging.customers(), 0.05, seed=1),
        events_df,
        defects.inject_orphan_claims(staging.claims(), staging.orders(), 0.3, seed=1),
    )
    defect_counts = dict(
        summary_df.where("affected > 0").select("defect", "affected").collect()
    )
    assert events_df.count() == 4000 + defect_counts["subscriptions_duplicated_signup"]
    assert is_plausible_count(defect_counts.pop("subscriptions_duplicated_signup"), 400)
    assert is_plausible_count(defect_counts.pop("customers_null_channel"), 200)
    assert is_plausible_count(defect_counts.pop("claims_orphan_order"), 1200)
    assert not defect_counts


def test_incorrect_monthly_totals_trigger_revenue_control(
    spark, small_dir, monkeypatch
):
    assert check_totals_reconcile(spark, small_dir).isEmpty()
    original_monthly_sales = marts.monthly_sales
    monkeypatch.setattr(
        marts,
        "monthly_sales",
        lambda df: original_monthly_sales(df.where("order_id != 3")),
    )
    assert collect_as_strings(check_totals_reconcile(spark, small_dir)) == [
        "545.00 645.00 -100.00"
    ]


def test_defect_injection_depends_on_seed_not_partitioning(messy_relations):
    orders_df = messy_relations["stg_orders"]
    customers_df = messy_relations["stg_customers"]
    rates = DefectRates(0.2, 0.2, 0.2, 0.2)
    baseline = collect_row_counts(
        inject_order_defects(orders_df, customers_df, rates, seed=1)
    )
    assert (
        collect_row_counts(
            inject_order_defects(orders_df.repartition(5), customers_df, rates, seed=1)
        )
        == baseline
    )
    assert (
        collect_row_counts(inject_order_defects(orders_df, customers_df, rates, seed=2))
        != baseline
    )
    unchanged_df = inject_order_defects(
        orders_df, customers_df, DefectRates(0, 0, 0, 0), seed=1
    )
    assert collect_row_counts(
        unchanged_df.select(*orders_df.columns)
    ) == collect_row_counts(orders_df)


@pytest.mark.parametrize("taken", [[], [1, 5], [0, 2**63 - 1]])
def test_finds_unused_id(spark, taken):
    ids_df = create_single_partition_df(spark, [(n,) for n in taken], "id bigint")
    (unused_id,) = spark.range(1).select(find_unused_id(ids_df, "id")).first()
    assert unused_id is not None and unused_id not in taken


def test_audit_sample_is_subset_of_orders_stratified_by_month(spark, medium_dir, store):
    audit_sample(spark, medium_dir, store.root)
    sample_df = store.read("audit_sample")
    month_sizes_sql = "SELECT month_start, count(*) FROM {calendar_orders} GROUP BY 1"
    month_sizes = dict(fetch_sql_rows(medium_dir, month_sizes_sql))
    assert collect_row_counts(
        sample_df.select("month_start", "draw_no", "month_lines")
    ) == Counter(
        (month, draw_no, size)
        for month, size in month_sizes.items()
        for draw_no in range(1, 61)
    )
    orders_df = Staging(spark, medium_dir).orders()
    assert sample_df.select(*orders_df.columns).exceptAll(orders_df).isEmpty()

    channel_share_sql = "SELECT avg((channel_id = 1 IS TRUE)::INT) FROM {calendar_orders} GROUP BY month_start"
    expected = sum(
        60 * share for (share,) in fetch_sql_rows(medium_dir, channel_share_sql)
    )
    assert is_plausible_count(sample_df.where("channel_id = 1").count(), expected)


def test_audit_sample_depends_on_seed_not_partitioning(messy_relations):
    orders_df = messy_relations["stg_orders"]
    baseline = collect_row_counts(sample_lines_by_month(orders_df, 5, seed=1))
    assert (
        collect_row_counts(sample_lines_by_month(orders_df.repartition(3), 5, seed=1))
        == baseline
    )
    assert collect_row_counts(sample_lines_by_month(orders_df, 5, seed=2)) != baseline
    assert sample_lines_by_month(orders_df, 1000, seed=1).count() == orders_df.count()
