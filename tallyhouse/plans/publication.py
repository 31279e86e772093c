"""Publish every layer, including the raw tables, to the catalog so any session can query it."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.staging import Staging
from tallyhouse.operators.frames import create_single_partition_df, union_by_name
from tallyhouse.plans.build import RELATIONS, WarehouseBuild
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import MAX_TASK_BYTES_SETTING, bounded_tasks, run_concurrently
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.schemas import DELIVERIES, RAW_SCHEMAS

PUBLISHED_RELATIONS = (*RAW_SCHEMAS, *RELATIONS)

_LISTING_SCHEMA = "relation string, kind string, rows_before bigint, rows_after bigint"


def land_raw_tables(inputs: Inputs, warehouse: Warehouse, database: str) -> Staging:
    """Copy the raw tables to a new warehouse, register them in ``database`` and stage the copies.

    Each copy is a single append-only directory, so views defined over it remain valid.
    """
    spark = warehouse.spark
    raw_dir = Folder(spark, f"{warehouse.store.root}/raw")
    if raw_dir.names() or any(
        spark.catalog.tableExists(f"{database}.{name}") for name in PUBLISHED_RELATIONS
    ):
        raise FileExistsError(
            f"{database} or {raw_dir.path} already holds a warehouse's tables"
        )
    inputs.verify(RAW_SCHEMAS)
    locations = {table: f"{raw_dir.uri()}/{table}.parquet" for table in RAW_SCHEMAS}

    def copy_table(table: str) -> None:
        inputs.read(table).write.parquet(locations[table])

    # Limit task size to keep row groups small, so later scans can be split into small tasks.
    with inputs.bounded_tasks():
        run_concurrently(spark, copy_table, locations)
    for table, location in locations.items():
        warehouse.define_table(database, table, location, RAW_SCHEMAS[table])
    incremental_paths = dict.fromkeys(
        ["customer_extracts", *DELIVERIES.values()], inputs.path
    )
    return Staging(spark, raw_dir.path, elsewhere=incremental_paths, database=database)


def append_deliveries(inputs: Inputs, database: str) -> None:
    """Append the delivered orders and events to the raw tables in ``database``.

    Safe to retry after a failure, because staging deduplicates rows that are appended twice.
    """

    def append_to_table(table: str) -> None:
        deliveries_df = inputs.read(DELIVERIES[table]).select(*RAW_SCHEMAS[table].names)
        deliveries_df.write.insertInto(f"{database}.{table}")

    run_concurrently(inputs.spark, append_to_table, DELIVERIES)


def list_catalog_relations(
    spark: SparkSession, database: str, raw_bytes: int = 0
) -> dict[str, tuple[str, int]]:
    """Return each relation's kind (view or table) and row count, queried by name in a new session.

    Counting a staging view triggers deduplication, with tasks sized for ``raw_bytes`` of raw input.
    """
    reader_session = spark.newSession()
    if max_task_bytes := spark.conf.get(MAX_TASK_BYTES_SETTING, None):
        reader_session.conf.set(MAX_TASK_BYTES_SETTING, max_task_bytes)
    counts_df = union_by_name(
        reader_session.table(f"{database}.{name}").selectExpr(
            f"'{name}' AS relation", "count(*) AS n"
        )
        for name in PUBLISHED_RELATIONS
    )
    view_rows = (
        reader_session.sql(f"SHOW VIEWS IN {database}")
        .filter("NOT isTemporary")
        .collect()
    )
    view_names = {view.viewName for view in view_rows}
    with bounded_tasks(reader_session, raw_bytes):
        return {
            name: ("view" if name in view_names else "table", row_count)
            for name, row_count in counts_df.collect()
        }


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish all layers to a new database, append deliveries, and report before/after row counts.

    Staging views reflect the appended rows immediately, while materialized layers are unchanged.
    If ``database`` is omitted, a uniquely named one is created.
    """
    inputs = Inputs(spark, str(data_dir))
    warehouse = Warehouse(spark, target)
    database = database or f"tallyhouse_{uuid.uuid4().hex}"
    staging = land_raw_tables(inputs, warehouse, database)
    WarehouseBuild(staging, warehouse, database=database, gated=False).run()
    relations_before = list_catalog_relations(spark, database, inputs.stored_bytes())
    append_deliveries(inputs, database)
    relations_after = list_catalog_relations(spark, database, inputs.stored_bytes())
    listing_rows = [
        (name, *relations_before[name], relations_after[name][1])
        for name in PUBLISHED_RELATIONS
    ]
    return create_single_partition_df(spark, listing_rows, _LISTING_SCHEMA)
