"""Tests for injecting defects into copies of the customer, event and claim tables."""

import math

import pytest

from tallyhouse.controls.defects import inject_source_defects
from tests.datasets import make_messy_dataset, write_tables
from tests.support import collect_as_strings, collect_row_counts

DEFECT_RATES = {
    "customers_null_channel": 0.005,
    "subscriptions_duplicated_signup": 0.01,
    "claims_orphan_order": 0.01,
}


def test_rate_of_one_affects_every_eligible_row_once(spark, small_dir, store):
    ground_truth_df = inject_source_defects(spark, small_dir, store.root, 1, 1, 1)
    assert sorted(collect_as_strings(ground_truth_df)) == [
        *(f"claims_orphan_order {claim_id} True 1 None 7" for claim_id in (1, 2, 3, 4)),
        *(
            f"customers_null_channel {customer_id} True 1 None None"
            for customer_id in (1, 2, 3)
        ),
        "subscriptions_duplicated_signup 1 True 3 None None",
        "subscriptions_duplicated_signup 2 True 2 None None",
        "subscriptions_duplicated_signup 4 True 2 None None",
    ]
    affected_counts = dict(
        store.read("damaged_census").select("defect", "affected").collect()
    )
    assert [affected_counts[defect] for defect in DEFECT_RATES] == [3, 4, 4]
    assert store.read("damaged_events").filter("event_type = 'cancel'").count() == 1


def test_defect_rates_are_within_tolerance(spark, medium_dir):
    counts = collect_row_counts(
        inject_source_defects(spark, medium_dir).select("defect", "hit")
    )
    for defect, rate in DEFECT_RATES.items():
        expected = rate * (counts[defect, True] + counts[defect, False])
        assert counts[defect, True] > 0
        assert abs(counts[defect, True] - expected) <= 5 * math.sqrt(expected) + 2


def test_injection_depends_on_seed_not_row_order(spark, messy_dir, tmp_path):
    def run_injection(data_dir, seed):
        return collect_row_counts(
            inject_source_defects(spark, data_dir, None, 0.3, 0.3, 0.3, seed)
        )

    reversed_tables = {name: rows[::-1] for name, rows in make_messy_dataset().items()}
    baseline = run_injection(messy_dir, 1)
    assert (
        baseline
        == run_injection(write_tables(tmp_path, **reversed_tables), 1)
        != run_injection(messy_dir, 2)
    )


def test_rejects_rate_above_one(spark, small_dir):
    with pytest.raises(ValueError, match="between 0 and 1"):
        inject_source_defects(spark, small_dir, orphan_claim_rate=1.5)
