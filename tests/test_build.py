import shutil
from datetime import datetime
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.controls.evaluation import ControlFailure
from tallyhouse.models.marts import MARTS
from tallyhouse.models.staging import Staging
from tallyhouse.operators.skew import SALT_COLUMN
from tallyhouse.plans.adhoc import NotAQuery, adhoc_query, run_query
from tallyhouse.plans.assurance import audit_warehouse
from tallyhouse.plans.build import (
    BUILD_OUTCOME,
    CONTROL_RESULTS,
    WarehouseBuild,
    warehouse_build,
)
from tallyhouse.plans.csv_exchange import write_seeds
from tallyhouse.plans.star_schema import dim_customer
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.store import TableStore
from tests.datasets import make_event, make_order, make_small_dataset, write_tables
from tests.support import (
    collect_as_strings,
    collect_row_counts,
    crashing,
    get_query_plan,
)


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory) -> Warehouse:
    """Return a baseline warehouse from an uninterrupted build. Tests must treat it as read-only."""
    target = str(tmp_path_factory.mktemp("built"))
    warehouse_build(spark, small_dir, target)
    return Warehouse(spark, target)


def snapshot_tables(store: TableStore) -> dict:
    return {
        name: collect_row_counts(store.read(name))
        for name in store.tables()
        if name != BUILD_OUTCOME
    }


def get_build_outcomes(store: TableStore, column: str) -> dict:
    return dict(store.read(BUILD_OUTCOME).select("relation", column).collect())


def write_small_business_tables(folder: Path, **extra_rows) -> str:
    tables = {
        name: rows + extra_rows.get(name, [])
        for name, rows in make_small_dataset().items()
    }
    return write_tables(folder, **tables)


def test_known_data_quality_issues_only_warn(built):
    results_df = built.store.read(CONTROL_RESULTS)
    assert results_df.count() == 64
    warnings_df = results_df.filter("status != 'pass'")
    assert sorted(
        collect_as_strings(
            warnings_df.select("relation", "column_name", "status", "failures")
        )
    ) == [
        "fct_orders customer_sk warn 1",
        "fct_returns_warranty order_id warn 1",
        "stg_customers acquisition_channel_id warn 1",
        "stg_orders * warn 2",
        "stg_orders customer_id warn 2",
        "stg_orders geo_id warn 1",
        "stg_returns_warranty order_id warn 1",
    ]


def test_csv_build_matches_baseline_and_is_idempotent(
    spark, small_dir, built, tmp_path, store
):
    seeds_dir = str(tmp_path / "seeds")
    write_seeds(Inputs(spark, small_dir), seeds_dir)
    extracts_df = Inputs(spark, small_dir).read("customer_extracts")
    extracts_df.write.csv(f"{seeds_dir}/customer_extracts.csv", header=True)
    for _ in range(2):
        warehouse_build(spark, seeds_dir, store.root)
        assert snapshot_tables(store) == snapshot_tables(built.store)


@pytest.mark.parametrize(
    ("more_rows", "failed", "skipped"),
    [
        (
            {"raw_orders": [make_order(1, 1, "2024-01-10", 5)]},
            {"stg_orders": ["unique(stg_orders.order_id)"]},
            {"fct_orders", "mart_revenue_summary", "mart_warranty_rate"},
        ),
        (
            {
                "raw_orders": [make_order(7, 1, "2026-01-01")],
                "raw_subscription_events": [
                    make_event(5, 1, "2024-05-01", change="6.99")
                ],
            },
            {
                "fct_orders": ["not_null(fct_orders.date_id)"],
                "mart_subscription_metrics": ["mrr_ties(mart_subscription_metrics.*)"],
            },
            {"mart_revenue_summary", "mart_warranty_rate"},
        ),
        (
            {"raw_customers": [(5, "2024-01-01", 77, 1)]},
            {"stg_customers": ["relationships(stg_customers.geo_id)"]},
            {
                "customer_snapshot",
                "dim_customer",
                "fct_orders",
                "fct_subscription_events",
                *MARTS,
            },
        ),
    ],
    ids=["conflicting order", "late order and odd price", "unknown area"],
)
def test_control_failures_skip_downstream_tables_and_preserve_their_data(
    spark, built, tmp_path, store, more_rows, failed, skipped
):
    shutil.copytree(built.store.root, store.root)
    locations_before = {name: store.location(name) for name in skipped}
    warehouse_build(
        spark, write_small_business_tables(tmp_path / "in", **more_rows), store.root
    )
    assert {
        name: controls
        for name, controls in get_build_outcomes(store, "failed_controls").items()
        if controls
    } == failed
    assert {
        name
        for name, status in get_build_outcomes(store, "status").items()
        if status == "skipped"
    } == skipped
    assert {name: store.location(name) for name in skipped} == locations_before


def test_build_resumes_after_crash_before_fact_controls(spark, small_dir, built, store):
    with crashing(lambda state: "status" in state.get("build/relation/fct_orders", {})):
        warehouse_build(spark, small_dir, store.root)
    assert not set(MARTS) & set(store.tables())
    committed_locations = {name: store.location(name) for name in store.tables()}

    warehouse_build(spark, small_dir, store.root)
    assert {
        name: store.location(name) for name in committed_locations
    } == committed_locations
    assert snapshot_tables(store) == snapshot_tables(built.store)
    assert get_build_outcomes(store, "status") == get_build_outcomes(
        built.store, "status"
    )


def test_interrupted_build_restarts_when_inputs_change(spark, tmp_path, store):
    data_dir = write_small_business_tables(tmp_path / "in")
    with crashing(lambda state: state.get("build/relation/mart_warranty_rate")):
        warehouse_build(spark, data_dir, store.root)
    write_small_business_tables(
        tmp_path / "in", raw_orders=[make_order(7, 1, "2024-06-01")]
    )
    warehouse_build(spark, data_dir, store.root)
    assert store.read("fct_orders").count() == 7


def test_newer_customer_file_adds_scd2_versions_and_preserves_fact_keys(
    spark, tmp_path, store
):
    tables = {**make_small_dataset(), "customer_extracts": []}
    warehouse_build(spark, write_tables(tmp_path / "first", **tables), store.root)
    facts_before = collect_row_counts(store.read("fct_orders"))

    tables["raw_customers"][0] = (1, "2024-01-10", 2, 1)
    updated_dir = write_tables(tmp_path / "newer", **tables)
    warehouse_build(
        spark, updated_dir, store.root, customers_as_of=datetime(2024, 6, 1)
    )
    versions_df = (
        store.read("dim_customer").filter("customer_id = 1").orderBy("valid_from")
    )
    assert collect_as_strings(
        versions_df.select("geo_id", "valid_to", "is_current")
    ) == [
        "1 2024-06-01 00:00:00 False",
        "2 None True",
    ]
    assert collect_row_counts(store.read("fct_orders")) == facts_before


def test_rebuild_applies_customer_file_changes(spark, built, tmp_path, store):
    shutil.copytree(built.store.root, store.root)
    tables = make_small_dataset()
    tables["raw_customers"][2:] = [(3, "2024-01-31", 2, 2), (5, "2024-05-01", 1, 1)]
    tables["raw_orders"].append(make_order(7, 5, "2024-05-01"))
    tables["raw_subscription_events"].append(make_event(5, 5, "2024-05-02"))
    warehouse_build(spark, write_tables(tmp_path / "in", **tables), store.root)

    current_df = (
        store.read("dim_customer").filter("is_current").select("customer_id", "geo_id")
    )
    # Customer 1 keeps the geo_id set by an extract, although the file still has the original value.
    assert dict(current_df.collect()) == {1: 2, 2: 2, 3: 2, 4: 1, 5: 1}
    assert (
        store.read("fct_orders").filter("order_id = 7").first().customer_sk is not None
    )
    assert set(get_build_outcomes(store, "status").values()) == {"built", "warned"}

    dimension_before = collect_row_counts(store.read("dim_customer"))
    staging = Staging(spark, write_tables(tmp_path / "again", **tables))
    WarehouseBuild(staging, Warehouse(spark, store.root)).run(stop_after="dimension")
    assert collect_row_counts(store.read("dim_customer")) == dimension_before


@pytest.mark.parametrize("as_csv", [False, True])
def test_catalog_views_match_staging_views(spark, messy_dir, tmp_path, as_csv):
    staging = Staging(spark, messy_dir, with_deliveries=True)
    if as_csv:
        write_seeds(staging.inputs, str(tmp_path / "seeds"))
        staging = Staging(spark, tmp_path / "seeds")
    database = f"staged_{as_csv}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / 'catalog'}'")
    Warehouse(spark).define_views(database, staging.view_definitions())
    new_session = spark.newSession()
    for name, view in staging.views().items():
        assert collect_row_counts(
            new_session.table(f"{database}.{name}")
        ) == collect_row_counts(view)


def test_adhoc_query_eliminates_unused_customer_join(spark, small_dir, as_if_huge):
    top_customers_plan = get_query_plan(adhoc_query(spark, small_dir))
    assert (
        SALT_COLUMN not in top_customers_plan
        and top_customers_plan.count("raw_orders.parquet") == 1
    )
    assert "Join" not in get_query_plan(
        adhoc_query(spark, small_dir, "SELECT revenue FROM fct_orders")
    )
    key_count_df = adhoc_query(
        spark, small_dir, "SELECT count(customer_sk) FROM fct_orders"
    )
    assert collect_as_strings(key_count_df) == ["5"]


def test_customer_dimension_with_null_key_is_not_published(
    spark, small_dir, tmp_path, store
):
    dimension_before = collect_row_counts(dim_customer(spark, small_dir, store.root))
    invalid_dir = write_small_business_tables(
        tmp_path / "in", raw_customers=[(None, "2024-01-01", 1, 1)]
    )
    with pytest.raises(ControlFailure):
        dim_customer(spark, invalid_dir, store.root)
    assert collect_row_counts(store.read("dim_customer")) == dimension_before


def test_audit_passes_with_warnings_and_does_not_write_to_warehouse(built, store):
    files_before = sorted(Path(built.store.root).rglob("*"))
    assert audit_warehouse(built, store)
    assert sorted(Path(built.store.root).rglob("*")) == files_before
    assert collect_row_counts(store.read("control_report")) == collect_row_counts(
        built.store.read(CONTROL_RESULTS)
    )


def test_queries_join_across_layers_and_preserve_sort_order(spark, built):
    sql = """
        WITH sold AS (SELECT order_id, revenue FROM fct_orders JOIN stg_orders USING (order_id))
        SELECT order_id FROM sold ORDER BY revenue DESC LIMIT 2;
    """
    assert collect_as_strings(run_query(spark, built.relations(), sql)) == ["5", "1"]


@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW fct_orders",
        "CREATE TABLE copied AS SELECT 1",
        "WITH t AS (SELECT 1) INSERT INTO dim_geo SELECT * FROM dim_geo",
        "FROM dim_geo INSERT OVERWRITE dim_geo SELECT *",
        "SELECT 1); DROP VIEW fct_orders; (SELECT 1",
        "FROM dim_geo) INSERT OVERWRITE dim_geo (SELECT *",
        "EXECUTE IMMEDIATE 'DROP VIEW fct_orders'",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_rejects_non_query_statements(spark, sql):
    with pytest.raises(NotAQuery):
        run_query(spark, {}, sql)


def test_cli_builds_and_registers_tables_and_reports_control_failures(
    spark, tmp_path, target
):
    invalid_price_events = [make_event(5, 1, "2024-05-01", change="6.99")]
    data_dir = write_small_business_tables(
        tmp_path / "in", raw_subscription_events=invalid_price_events
    )
    spark.sql(f"CREATE DATABASE finance LOCATION '{tmp_path / 'catalog'}'")
    build_args = [
        "build",
        "--input",
        data_dir,
        "--target",
        target,
        "--database",
        "finance",
    ]
    assert (
        cli.main([*build_args, "--calendar", "2024-01-01..2024-06-30"])
        == cli.EXIT_CONTROL_FAILED
    )
    assert spark.table("finance.mart_subscription_metrics").count() == 6
    assert spark.newSession().table("finance.stg_orders").count() == 6
    audit_args = ["audit", "--target", target, "--report", str(tmp_path / "report")]
    assert cli.main(audit_args) == cli.EXIT_CONTROL_FAILED


def test_partitioned_build_reconciles_with_unpartitioned_build(small_dir, built, store):
    cli.main(
        ["build", "--input", small_dir, "--target", store.root, "--partition-facts"]
    )
    cli.main(["compact", "fct_orders", "--target", store.root])
    assert (Path(store.location("fct_orders")) / "date_id=20240229").is_dir()
    assert snapshot_tables(store) == snapshot_tables(built.store)
    reconcile_args = [
        "reconcile",
        "--target",
        store.root,
        "--against",
        built.store.root,
    ]
    assert cli.main(reconcile_args) == cli.EXIT_SUCCESS

    store.replace(MARTS[0], store.read(MARTS[0]).filter("month_start < '2024-04-01'"))
    assert cli.main(reconcile_args) == cli.EXIT_CONTROL_FAILED


def test_cli_query_run_and_jobs_commands(built, small_dir, tmp_path, capsys):
    sql = "SELECT sum(revenue) FROM mart_revenue_summary"
    assert cli.main(["query", "--target", built.store.root, sql]) == cli.EXIT_SUCCESS
    assert "645.00" in capsys.readouterr().out
    assert (
        cli.main(["query", "--target", built.store.root, "DROP VIEW dim_geo"])
        == cli.EXIT_REJECTED
    )

    cli.main(["run", "check_positive", "--input", small_dir, "--export", str(tmp_path)])
    export_dir = Path(capsys.readouterr().out.strip())
    assert "4,1,1,2024-02-15" in "".join(
        part.read_text() for part in export_dir.glob("*.csv")
    )

    cli.main(["jobs"])
    assert "churn_hazard: The risk of cancelling" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="takes no --target"):
        cli.main(
            ["run", "check_positive", "--input", small_dir, "--target", str(tmp_path)]
        )


def test_cli_passes_typed_parameters(small_dir, store):
    run_args = [
        "run",
        "right_censor",
        "--input",
        small_dir,
        "--target",
        store.root,
        "--param",
    ]
    cli.main([*run_args, "observed_to=2024-01-31"])
    assert store.read("raw_orders").count() == 3
    with pytest.raises(SystemExit, match="takes no --param seed"):
        cli.main([*run_args, "seed=1"])
    cli.main(["run", "fct_returns_warranty", *run_args[2:], "partitioned=true"])
    assert Path(store.location("fct_returns_warranty"), "date_id=20240125").is_dir()
