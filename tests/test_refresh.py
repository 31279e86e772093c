"""Incremental refresh produces the same control results and tables as a full rebuild."""

from datetime import datetime
from random import Random

import pytest

from tallyhouse.controls.catalog import ALL_CONTROLS
from tallyhouse.controls.evaluation import format_control_label, run_controls
from tallyhouse.models.lineage import build_lazy_relations
from tallyhouse.models.marts import MARTS
from tallyhouse.models.staging import Staging
from tallyhouse.operators import joins
from tallyhouse.plans.build import warehouse_build
from tallyhouse.plans.ledger import LoadRefused
from tallyhouse.plans.refresh import (
    VERDICTS,
    process_pending_deliveries,
    warehouse_incremental_refresh,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.policy import REPORTING_CALENDAR
from tallyhouse.session import default_settings
from tests.datasets import (
    make_event,
    make_order,
    make_small_dataset,
    write_table,
    write_tables,
)
from tests.support import (
    collect_as_strings,
    collect_row_counts,
    crashing,
    collect_stage_metrics,
)

LOAD_TIMES = [datetime(2026, 1, day, 6) for day in range(1, 5)]
REFRESHED_TABLES = ["fct_orders", "fct_subscription_events", *MARTS]
ORDER_BATCHES = [
    # A duplicated order line in a month without sales, and a duplicate of a raw line.
    [
        make_order(7, 3, "2024-03-05"),
        make_order(7, 3, "2024-03-05"),
        make_order(1, 1, "2024-01-10", 2),
    ],
    # A valid line, a line that conflicts with the first delivery, and a line outside the calendar.
    [
        make_order(8, 1, "2024-05-01"),
        make_order(7, 3, "2024-03-05", 2),
        make_order(9, 1, "2026-01-01"),
    ],
    [],
    # An ID seen only in a rejected delivery, and a duplicate of an accepted line.
    [make_order(8, 2, "2024-04-09", 1, 50), make_order(7, 3, "2024-03-05")],
]
EVENT_BATCHES = [
    [make_event(5, 1, "2024-03-06")],
    [make_event(6, 2, "2024-03-07", "cancel")],
    # A mispriced event for a customer who is in a later extract but not in the staged file.
    [make_event(7, 4, "2024-05-01", change="6.99")],
    [make_event(6, 2, "2024-03-07", "cancel"), make_event(2, 2, "2024-02-05")],
]


def add_load_times(batches):
    return [
        (*row, load_time)
        for rows, load_time in zip(batches, LOAD_TIMES)
        for row in rows
    ]


def rebuild_relations(spark, data_dir, accepted_times):
    staging = Staging(
        spark, data_dir, accepted=[time.isoformat() for time in accepted_times]
    )
    return build_lazy_relations(staging, REPORTING_CALENDAR)


def count_merged_batches(state):
    return len(state.get("merged/warehouse", []))


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Refresh a registered warehouse with simulated crashes before and after a commit.

    Return the input directory, the warehouse and the audit trail.
    """
    base_dir = tmp_path_factory.mktemp("refresh")
    deliveries = {
        "order_deliveries": add_load_times(ORDER_BATCHES),
        "event_deliveries": add_load_times(EVENT_BATCHES),
    }
    data_dir = write_tables(base_dir / "in", **make_small_dataset(), **deliveries)
    target = str(base_dir / "out")
    warehouse_build(spark, data_dir, target, database="refreshed")
    for batch_count, after_commit in [(1, True), (4, False)]:
        with crashing(
            lambda state: count_merged_batches(state) == batch_count, after_commit
        ):
            warehouse_incremental_refresh(spark, data_dir, target)
    audit_df = warehouse_incremental_refresh(spark, data_dir, target)
    return data_dir, Warehouse(spark, target), audit_df


def test_verdicts_list_failed_controls(refreshed):
    _, warehouse, _ = refreshed
    verdicts = warehouse.store.read(VERDICTS).orderBy("delivered_at").collect()
    assert [verdict.delivered_at for verdict in verdicts] == LOAD_TIMES
    assert [verdict.failed_controls for verdict in verdicts] == [
        [],
        [
            "not_null(fct_orders.date_id)",
            "revenue_reconciles(mart_revenue_summary.*)",
            "unique(fct_orders.order_id)",
            "unique(stg_orders.order_id)",
        ],
        [
            "mrr_ties(mart_subscription_metrics.*)",
            "relationships(stg_subscription_events.customer_id)",
        ],
        [],
    ]


def test_audit_trail_reports_every_month_per_delivery(refreshed):
    _, _, audit_df = refreshed
    assert audit_df.count() == 4 * 24
    march_df = audit_df.filter("month_start = '2024-03-01'").orderBy("delivered_at")
    assert collect_as_strings(march_df.drop("delivered_at", "month_start")) == [
        "True 0 1 1 100.00 60.00 0.0 2 11.98 0.00 100.00",
        "False 4 1 1 100.00 60.00 0.0 2 11.98 0.00 100.00",
        "False 2 1 1 100.00 60.00 0.0 2 11.98 0.00 100.00",
        "True 0 1 2 100.00 60.00 0.0 1 5.99 100.00 100.00",
    ]


def test_warehouse_and_catalog_match_rebuild_with_accepted_deliveries(spark, refreshed):
    data_dir, warehouse, _ = refreshed
    expected = rebuild_relations(spark, data_dir, [LOAD_TIMES[0], LOAD_TIMES[3]])
    actual = warehouse.relations()
    new_session = spark.newSession()
    for name in REFRESHED_TABLES:
        assert (
            collect_row_counts(actual[name])
            == collect_row_counts(expected[name])
            == collect_row_counts(new_session.table(f"refreshed.{name}"))
        )
    for name, num_rows in [("stg_orders", 8), ("stg_subscription_events", 6)]:
        assert (
            actual[name].count()
            == new_session.table(f"refreshed.{name}").count()
            == num_rows
        )


def test_facts_are_append_only_and_refresh_is_idempotent(spark, refreshed):
    data_dir, warehouse, audit_df = refreshed
    locations = {name: warehouse.store.locations(name) for name in REFRESHED_TABLES}
    assert len(locations["fct_orders"]) == 3
    assert collect_row_counts(
        warehouse_incremental_refresh(spark, data_dir, warehouse.store.root)
    ) == collect_row_counts(audit_df)
    assert locations == {
        name: warehouse.store.locations(name) for name in REFRESHED_TABLES
    }


def test_invalid_delivery_fails_same_controls_as_rebuild(spark, messy_dir, target):
    warehouse_build(spark, messy_dir, target, gated=False)
    verdict = next(process_pending_deliveries(Warehouse(spark, target)))
    results = run_controls(
        ALL_CONTROLS, rebuild_relations(spark, messy_dir, [verdict.delivered_at])
    ).collect()
    expected = sorted(
        format_control_label(result) for result in results if result.status == "error"
    )
    assert verdict.failed_controls == expected


def test_rejects_missing_or_stale_warehouse(spark, tmp_path, target):
    warehouse = Warehouse(spark, target)
    with pytest.raises(LoadRefused, match="no build has finished"):
        list(process_pending_deliveries(warehouse))
    warehouse_build(
        spark, write_tables(tmp_path / "in", **make_small_dataset()), target
    )
    assert list(process_pending_deliveries(warehouse)) == []
    write_table(
        tmp_path / "in/raw_orders.parquet",
        "raw_orders",
        [make_order(1, 1, "2024-01-10")],
    )
    with pytest.raises(LoadRefused, match="raw tables have changed"):
        list(process_pending_deliveries(warehouse))


def test_large_delivery_of_new_ids_does_not_shuffle_full_existing_rows(
    spark, tmp_path, monkeypatch
):
    num_existing = 20_000
    randrange = Random(1).randrange
    existing_orders = [
        make_order(n, randrange(2**62), "2024-05-01", 1, randrange(1, 10**9))
        for n in range(num_existing)
    ]
    new_orders = add_load_times(
        [[make_order(num_existing + n, 1, "2024-05-02") for n in range(200)]]
    )
    tables = make_small_dataset() | {
        "raw_orders": existing_orders,
        "order_deliveries": new_orders,
    }
    target = str(tmp_path / "out")
    warehouse_build(spark, write_tables(tmp_path / "in", **tables), target)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stages = collect_stage_metrics(
            spark, lambda: list(process_pending_deliveries(Warehouse(spark, target)))
        )
    assert max(stage.shuffleWriteBytes() for stage in stages) < 12 * num_existing
