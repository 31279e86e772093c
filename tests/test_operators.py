"""Tests that operators match their naive equivalents while mitigating data skew."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import joins, skew
from tallyhouse.operators.changes import apply_changes, find_new_rows
from tallyhouse.operators.frames import drill_across, create_single_partition_df
from tallyhouse.operators.history import HistorySpec, attach_version_as_of
from tallyhouse.operators.periods import fill_missing_periods
from tallyhouse.operators.reconcile import reconcile_tables
from tallyhouse.operators.sampling import sample_per_group
from tallyhouse.operators.sampling import top_n_per_group
from tallyhouse.operators.timeline import Timeline
from tallyhouse.session import default_settings, materialize
from tests.support import collect_row_counts, get_query_plan

ROWS = 300_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: a third of rows have key 0 on one date, and a sixth have a null key."""
    return spark.range(ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 50000 + 1 END AS key",
        "date_add(DATE '2024-01-01', int(if(id % 3 = 0, 9, id * 7 % 700))) AS day",
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(0, 40_000, 2).selectExpr("id AS key", "id * 10 AS label")


def has_same_rows(left, right) -> bool:
    return (
        left.count() == right.count()
        and left.exceptAll(right.select(*left.columns)).isEmpty()
    )


def get_max_group_size(df, *columns) -> int:
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0]


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("no_broadcasts")
    return request.param


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, lookup, either_join, how):
    joined_df = joins.lookup_join(skewed, lookup, "key", how)
    assert (skew.SALT_COLUMN in get_query_plan(joined_df)) == (either_join == "salted")
    assert has_same_rows(joined_df, skewed.join(lookup, "key", how))


def test_lookup_join_rejects_full_outer_join(skewed, lookup):
    with pytest.raises(ValueError):
        joins.lookup_join(skewed, lookup, "key", "full")


def test_fits_broadcast_ignores_filter_selectivity_until_materialized(spark):
    filtered_df = spark.range(5_000_000).filter("id % 1000000 = 0").distinct()
    assert not joins.fits_broadcast(filtered_df)
    assert joins.fits_broadcast(materialize(filtered_df))


def test_small_file_exceeding_row_limit_is_not_broadcast(spark, tmp_path):
    path = tmp_path / "many keys"
    keys = spark.range(joins.MAX_BROADCAST_ROWS + 1, numPartitions=2)
    keys.write.option("parquet.writer.version", "v2").parquet(str(path))
    assert sum(file.stat().st_size for file in path.iterdir()) < 2**20
    assert not joins.fits_broadcast(spark.read.parquet(str(path)))


def test_top_n_per_group_ranks_correctly_in_two_stages_for_large_n(spark):
    df = spark.range(6000).withColumn("group", F.col("id") % 2)
    top_n_df = top_n_per_group(df, ["group"], ["id"], 1500, "place")
    assert get_query_plan(top_n_df, "simple").count("Exchange") == 2
    assert sorted(map(tuple, top_n_df.collect())) == [
        (n, n % 2, n // 2 + 1) for n in range(3000)
    ]


@pytest.mark.usefixtures("either_join")
def test_foreign_key_checks_ignore_null_and_duplicate_parent_keys(skewed):
    parents = skewed.filter("id < 1000")
    unmatched_df = skewed.join(parents.select("key").distinct(), "key", "left_anti")
    assert has_same_rows(
        joins.find_orphans(skewed, parents, "key"), unmatched_df.dropna()
    )

    flagged_df = joins.flag_known_keys(skewed, parents, "key", "known")
    assert flagged_df.count() == ROWS
    assert has_same_rows(unmatched_df, flagged_df.filter("NOT known"))


def test_prefilter_by_keys_keeps_each_matching_row_once(skewed, lookup, either_join):
    filtered_df = joins.prefilter_by_keys(skewed, lookup.union(lookup), "key")
    matched_df = skewed.join(lookup, "key", "left_semi")
    assert has_same_rows(
        filtered_df, matched_df if either_join == "broadcast" else skewed
    )


def test_salting_splits_hot_and_null_keys_with_minimal_replication(skewed, lookup):
    salted_df, salted_lookup = skew.add_join_salt(skewed, lookup, ["key"])
    assert (
        get_max_group_size(salted_df, "key", skew.SALT_COLUMN)
        < 2 * skew.DEFAULT_ROWS_PER_SLICE
    )
    assert salted_lookup.count() - lookup.count() < 20


@pytest.mark.usefixtures("as_if_huge")
def test_lookup_join_is_correct_when_hot_keys_exceed_limit(spark, lookup, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    df = spark.range(2000).selectExpr("id", "id % 20 AS key")
    assert skew.hot_keys(df, ["key"]).count() == 3
    assert has_same_rows(
        joins.lookup_join(df, lookup, "key"), df.join(lookup, "key", "left")
    )


@pytest.mark.parametrize(
    "serial",
    ["id", "if(id % 5 = 0, id + 9000000000000, id)", "xxhash64(id)"],
    ids=["consecutive ids", "two far-apart series", "random ids"],
)
def test_timeline_matches_plain_window_and_splits_hot_key(skewed, serial):
    df = skewed.dropna().withColumn("id", F.expr(serial))
    timeline = Timeline("key", "day", "id")
    sliced_df = timeline.cut(df)
    assert (
        get_max_group_size(sliced_df, "key", sliced_df.columns[-1])
        < 2 * skew.DEFAULT_ROWS_PER_SLICE
    )

    window = Window.partitionBy("key").orderBy("day", "id")
    previous = F.lag(F.struct("day", "id")).over(window)
    position = F.row_number().over(window)
    expected_df = df.withColumns({"previous": previous, "position": position})
    assert has_same_rows(
        expected_df, timeline.with_position(timeline.with_previous(sliced_df))
    )


def test_timeline_codegen_stays_below_jit_method_size_limit(spark, skewed):
    timeline = Timeline("key", "day", "id")
    jit_method_size_limit = 8000
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sliced_df = timeline.cut(materialize(skewed).distinct())
        code = get_query_plan(
            timeline.with_position(timeline.with_previous(sliced_df)), "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < jit_method_size_limit
    )


@pytest.mark.usefixtures("as_if_huge")
def test_timeline_orders_extreme_ids_and_pre_epoch_dates(spark):
    row_ids = [-(2**63), -1, 0, *range(2**63 - 30, 2**63)]
    days = [date(1969, 12, 30), date(1969, 12, 31), date(1970, 1, 1)]
    sorted_rows = [(1, day, row_id) for day in days for row_id in row_ids]
    timeline = Timeline("key", "day", "id")
    sliced_df = timeline.cut(
        create_single_partition_df(
            spark, reversed(sorted_rows), "key int, day date, id bigint"
        )
    )
    ordered_df = (
        timeline.with_position(sliced_df).orderBy("position").select("key", "day", "id")
    )
    assert list(map(tuple, ordered_df.collect())) == sorted_rows


def test_scd2_versions_track_null_safe_changes_and_reverted_values(spark):
    t = [datetime(2024, month, 1) for month in range(1, 6)]
    records = create_single_partition_df(
        spark,
        zip([1] * 5, [None, None, 5, 5, None], t),
        "k int, v int, valid_from timestamp_ntz",
    )
    assert set(
        collect_row_counts(HistorySpec("k", ["v"]).versions(records.union(records)))
    ) == {
        (1, None, t[0], t[2]),
        (1, 5, t[2], t[4]),
        (1, None, t[4], None),
    }


def test_as_of_join_uses_version_valid_at_midnight(spark):
    versions = create_single_partition_df(
        spark,
        [
            (1, "first", datetime(2024, 1, 2), datetime(2024, 1, 3, 2)),
            (1, "brief", datetime(2024, 1, 3, 2), datetime(2024, 1, 4)),
            (1, "closed", datetime(2024, 1, 4), datetime(2024, 1, 5)),
        ],
        "k int, name string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    days = create_single_partition_df(
        spark, [(1, date(2024, 1, day)) for day in range(1, 6)], "k int, day date"
    )
    joined_df = attach_version_as_of(days, versions, "k", "day").orderBy("day")
    assert [row["name"] for row in joined_df.collect()] == [
        None,
        "first",
        "first",
        "closed",
        None,
    ]


@pytest.mark.parametrize("hot_keys", [True, False])
def test_latest_change_replaces_all_rows_for_key(spark, hot_keys):
    base_df = create_single_partition_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string"
    )
    changes = create_single_partition_df(
        spark,
        [(1, "e", 1), (1, "f", 2), (1, "g", 2), (3, "h", 1)],
        "k int, v string, n int",
    )
    merged_df = apply_changes(base_df, changes, ["k"], "n", hot_keys)
    assert sorted(row.v for row in merged_df.collect()) == ["c", "d", "f", "g", "h"]


def test_find_new_rows_uses_null_safe_equality(spark):
    existing_df = create_single_partition_df(spark, [(1, None), (2, 2)], "a int, b int")
    incoming_df = create_single_partition_df(
        spark, [(1, None, "x"), (2, None, "y")], "a int, b int, batch string"
    )
    assert list(collect_row_counts(find_new_rows(incoming_df, existing_df))) == [
        (2, None, "y")
    ]


def test_drill_across_matches_null_keys(spark):
    left = create_single_partition_df(spark, [(None, 1), (1, 2)], "k int, a int")
    right = create_single_partition_df(spark, [(None, 3), (2, 4)], "k int, b int")
    joined_df = drill_across([left, right], ["k"])
    assert set(collect_row_counts(joined_df)) == {
        (None, 1, 3),
        (1, 2, None),
        (2, None, 4),
    }


def test_fill_missing_periods_zero_fills_and_drops_out_of_range_periods(spark):
    rows = [(None, 2, 5), (None, 9, 1), (None, None, 1)]
    totals = create_single_partition_df(spark, rows, "g int, p int, n int")
    periods = F.lit([1, 2])
    assert set(
        collect_row_counts(fill_missing_periods(totals, periods, "p", ["g"]))
    ) == {(None, 1, 0), (None, 2, 5)}
    assert set(
        collect_row_counts(
            fill_missing_periods(totals.drop("g").limit(0), periods, "p")
        )
    ) == {(1, 0), (2, 0)}


def test_reconciliation_statuses(spark):
    def make_amounts_df(*rows):
        typed_rows = [(key, amount and Decimal(amount)) for key, amount in rows]
        return create_single_partition_df(
            spark, typed_rows, "k int, amount decimal(18,2)"
        )

    a = make_amounts_df(
        (1, "1.00"),
        (2, "1.00"),
        (3, None),
        (4, None),
        (5, None),
        (None, "1"),
        (None, "2"),
    )
    b = make_amounts_df(
        (1, "1.01"), (2, "1.02"), (3, "0.00"), (4, None), (6, None), (None, "3")
    )
    statuses = dict(
        reconcile_tables(a, b, ["k"], ["amount"]).select("k", "status").collect()
    )
    assert statuses == {
        1: "match",
        2: "differs",
        3: "differs",
        4: "match",
        5: "only_a",
        6: "only_b",
        None: "match",
    }


def test_sample_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_query_plan(sample_per_group(skewed, ["key"], 60, seed=1))
