"""Run data quality controls against an existing warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.controls.catalog import ALL_CONTROLS, LAYER_BY_RELATION
from tallyhouse.controls.evaluation import run_controls, log_and_get_worst_status
from tallyhouse.controls.rules import ERROR
from tallyhouse.models.staging import Staging
from tallyhouse.plans.build import WarehouseBuild
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.store import TableStore

CONTROL_REPORT = "control_report"


def audit_warehouse(warehouse: Warehouse, report_store: TableStore) -> bool:
    """Run all controls on ``warehouse`` (read-only) and write the report to ``report_store``.

    Returns True unless an error-severity control fails.
    """
    relations = warehouse.relations()
    missing = [name for name in LAYER_BY_RELATION if name not in relations]
    if missing:
        raise LookupError(
            f"{warehouse.store.root} has never had {', '.join(missing)} built"
        )
    with warehouse.staging().inputs.bounded_tasks():
        report_df = report_store.replace(
            CONTROL_REPORT, run_controls(ALL_CONTROLS, relations)
        )
    passed = log_and_get_worst_status(report_df.collect()) != ERROR
    report_store.commit(state={"warehouse_passed": passed})
    return passed


def control_suite(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build every relation in a scratch warehouse and write the report for all 64 controls."""
    scratch_warehouse = Warehouse(spark)
    report_store = TableStore(spark, target)
    WarehouseBuild(
        Staging(spark, data_dir), scratch_warehouse, with_controls=False
    ).run()
    audit_warehouse(scratch_warehouse, report_store)
    return report_store.read(CONTROL_REPORT).drop("rows_checked")
