"""Full warehouse build: staging, customer history, dimensions, facts and marts, with controls."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from tallyhouse.controls.catalog import LAYER_BY_RELATION, get_controls_for_relations
from tallyhouse.controls.evaluation import (
    REPORT_SCHEMA,
    format_control_label,
    run_controls,
    log_and_get_worst_status,
)
from tallyhouse.controls.rules import ERROR, PASS, WARN
from tallyhouse.functions.dates import Calendar, wall_clock
from tallyhouse.models.lineage import CUSTOMER_SNAPSHOT, Model, get_models_by_layer
from tallyhouse.models.staging import Staging, spooled_without_replays
from tallyhouse.operators.frames import create_single_partition_df
from tallyhouse.plans.snapshot import merge_customer_loads
from tallyhouse.plans.warehouse import Warehouse, register_temp_views
from tallyhouse.policy import FIRST_LOAD_AT, REPORTING_CALENDAR
from tallyhouse.session import (
    COMPRESSION_SETTINGS,
    default_settings,
    materialize,
    run_concurrently,
)
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.sources.store import Replace

log = logging.getLogger(__name__)

BUILT = "built"
WARNED = "warned"
FAILED = "failed"
SKIPPED = "skipped"
_STATUS_BY_VERDICT = {PASS: BUILT, WARN: WARNED, ERROR: FAILED}

RELATIONS = (*LAYER_BY_RELATION, CUSTOMER_SNAPSHOT)
# Staging views that require a shuffle, each mapped to the last relation that reads it.
_EXPENSIVE_VIEW_TO_FACT = {
    "stg_orders": "fct_orders",
    "stg_subscription_events": "fct_subscription_events",
}

# Copy of the last merged customer file, used to detect changes in the next one.
CUSTOMER_FILE = "merged_customer_file"
CONTROL_RESULTS = "control_results"
BUILD_OUTCOME = "build_outcome"
# Store state keys: an unfinished build's inputs and options, and the last build's catalog database.
UNFINISHED_BUILD_KEY = "build/unfinished"
BUILD_DATABASE_KEY = "build/database"
_OUTCOME_SCHEMA = (
    "relation string, status string, row_count bigint, written_in_run int, "
    "failed_controls array<string>"
)


@dataclass
class WarehouseBuild:
    """Builds a warehouse layer by layer, running each layer's controls before starting the next.

    A relation that fails an error-severity control is still written so it can be inspected.
    Downstream relations are skipped and keep their data from the previous build. Progress is
    committed with each table, so an interrupted build resumes as long as its inputs are unchanged.

    If ``gated`` is False, controls are still run and recorded, but no relation is skipped.
    """

    staging: Staging
    warehouse: Warehouse
    calendar: Calendar = REPORTING_CALENDAR
    customers_as_of: datetime = FIRST_LOAD_AT
    database: str | None = None
    partition_facts: bool = False
    with_controls: bool = True
    gated: bool = True

    def __post_init__(self) -> None:
        self._store = self.warehouse.store
        self._relations: dict[str, DataFrame] = {}

    def run(self, stop_after: str | None = None) -> None:
        """Run the build, optionally stopping unfinished after the dimension, fact or mart layer."""
        layers = get_models_by_layer(self.warehouse.spark, self.calendar)
        if stop_after not in (None, *layers):
            raise ValueError(
                f"stop_after must be one of {list(layers)}, got {stop_after!r}"
            )
        self.staging.inputs.verify(RAW_SCHEMAS)
        self._start_or_resume()
        with (
            self.staging.inputs.bounded_tasks(),
            default_settings(self.warehouse.spark, COMPRESSION_SETTINGS),
            ExitStack() as exit_stack,
        ):
            self._expose_staging(exit_stack)
            self._merge_history()
            for layer, models in layers.items():
                self._build_layer(models)
                if layer == stop_after:
                    return
        self._finish()

    def _start_or_resume(self) -> None:
        inputs = self.staging.inputs
        options = [
            str(self.calendar),
            str(self.customers_as_of),
            self.with_controls,
            self.gated,
        ]
        request = {"inputs": [inputs.options(), inputs.signature()], "options": options}
        if self._store.state(UNFINISHED_BUILD_KEY) == request:
            log.info("resuming the unfinished build in %s", self._store.root)
            self._store.commit(state={"build/run": self._run_no + 1})
        else:
            reset_state = _progress_state(dict.fromkeys(RELATIONS, {}))
            self._store.commit(
                state={UNFINISHED_BUILD_KEY: request, "build/run": 1, **reset_state}
            )

    def _expose_staging(self, exit_stack: ExitStack) -> None:
        """Register lazy views for readers; controls and facts share one materialized copy."""
        self.warehouse.point_staging_at(self.staging)
        views = self.staging.views()
        register_temp_views(views)
        if self.database:
            self.warehouse.define_views(self.database, self.staging.view_definitions())

        def materialize_view(view: str) -> DataFrame:
            raw_df = self.staging.as_received(view.replace("stg_", "raw_"))
            return exit_stack.enter_context(
                spooled_without_replays(raw_df, raw_df.columns[0])
            )

        expensive_views = [
            view
            for view, fact in _EXPENSIVE_VIEW_TO_FACT.items()
            if not self._progress(fact)
        ]
        materialized_dfs = run_concurrently(
            self.warehouse.spark, materialize_view, expensive_views
        )
        self._relations = views | dict(zip(expensive_views, materialized_dfs))
        self._judge(list(views))

    def _merge_history(self) -> None:
        if self._skip_if_blocked(CUSTOMER_SNAPSHOT, ["stg_customers"]):
            return
        if not self._status(CUSTOMER_SNAPSHOT):
            self._merge_customer_inputs()
            row_count = self._store.read(CUSTOMER_SNAPSHOT).count()
            progress = {
                "status": BUILT,
                "row_count": row_count,
                "written_in_run": self._run_no,
            }
            self._store.commit(state=_progress_state({CUSTOMER_SNAPSHOT: progress}))
        if self.database:
            if not self._store.is_plain(CUSTOMER_SNAPSHOT):
                self._store.compact(CUSTOMER_SNAPSHOT)
            self.warehouse.register(self.database, [CUSTOMER_SNAPSHOT])
        self._relations[CUSTOMER_SNAPSHOT] = self._store.read(CUSTOMER_SNAPSHOT)

    def _merge_customer_inputs(self) -> None:
        """Merge pending loads into the history, plus any changes to an already merged file.

        Only changed records are reloaded, so unchanged ones can't overwrite a later extract.
        """
        store = self._store
        state_key = f"build/customer_file/{self.customers_as_of.isoformat()}"
        merged_signature = store.state(state_key)
        input_signature = self.staging.inputs.signature(["raw_customers"])
        records_df = self.staging.customer_records(self.customers_as_of)
        file_df = self.staging.customer_file_records().drop("valid_from")
        if merged_signature is not None:
            # An empty first file leaves no load at this timestamp, and none may be added later.
            records_df = records_df.filter(
                records_df.valid_from != wall_clock(self.customers_as_of)
            )
        if merged_signature not in (None, input_signature):
            previous_df = store.read(
                CUSTOMER_FILE if store.has(CUSTOMER_FILE) else CUSTOMER_SNAPSHOT
            )
            changed_df = materialize(
                file_df.subtract(previous_df.select(*file_df.columns))
            )
            now = wall_clock(datetime.now(UTC).replace(tzinfo=None))
            records_df = records_df.unionByName(
                changed_df.withColumn("valid_from", now)
            )
        merge_customer_loads(store, records_df, commit_together=True)
        if merged_signature != input_signature:
            store.commit(
                Replace(CUSTOMER_FILE, file_df), state={state_key: input_signature}
            )

    def _build_layer(self, models: Sequence[Model]) -> None:
        models = [
            model
            for model in models
            if not self._skip_if_blocked(model.name, model.inputs)
        ]
        names = [model.name for model in models]
        self._relations.update(
            zip(names, run_concurrently(self.warehouse.spark, self._make, models))
        )
        if self.database:
            self.warehouse.register(self.database, names)
        self._judge(names)

    def _make(self, model: Model) -> DataFrame:
        if "written_in_run" not in self._progress(model.name):
            model_df = model.rows(self._relations)
            self._store.commit(
                Replace(model.name, model_df, model.cluster_by, self.partition_facts),
                state=_progress_state({model.name: {"written_in_run": self._run_no}}),
            )
        return self._store.read(model.name)

    def _judge(self, names: Sequence[str]) -> None:
        """Run controls for the given relations that have no status yet, and record their status."""
        names = [name for name in names if not self._status(name)]
        results = []
        if names and self.with_controls:
            # Claims are built even if fct_orders is skipped; stg_orders has the same order ids.
            relations = {"fct_orders": self._relations["stg_orders"], **self._relations}
            results = run_controls(
                get_controls_for_relations(names), relations
            ).collect()
        progress_by_relation = {}
        for name in names:
            relation_results = [result for result in results if result.relation == name]
            progress_by_relation[name] = {
                **self._progress(name),
                "status": _STATUS_BY_VERDICT[
                    log_and_get_worst_status(relation_results)
                ],
                "row_count": (
                    relation_results[0].rows_checked if relation_results else None
                ),
                "controls": [result.asDict() for result in relation_results],
            }
        self._store.commit(state=_progress_state(progress_by_relation))

    def _skip_if_blocked(self, name: str, dependencies: Sequence[str]) -> bool:
        if not self.gated:
            return False
        blockers = [
            parent
            for parent in dependencies
            if self._status(parent) in (FAILED, SKIPPED)
        ]
        if blockers:
            log.error("skipping %s because of %s", name, ", ".join(blockers))
            self._store.commit(state=_progress_state({name: {"status": SKIPPED}}))
        return bool(blockers)

    def _finish(self) -> None:
        results, outcome_rows = [], []
        for name in RELATIONS:
            progress = self._progress(name)
            relation_results = [
                Row(**result) for result in progress.get("controls", [])
            ]
            failed_controls = [
                format_control_label(result)
                for result in relation_results
                if result.status == ERROR
            ]
            results += relation_results
            outcome_rows.append(
                (
                    name,
                    progress["status"],
                    progress.get("row_count"),
                    progress.get("written_in_run"),
                    None if progress["status"] == SKIPPED else failed_controls,
                )
            )
        spark = self.warehouse.spark
        self._store.commit(
            Replace(
                CONTROL_RESULTS,
                create_single_partition_df(spark, results, REPORT_SCHEMA),
            ),
            Replace(
                BUILD_OUTCOME,
                create_single_partition_df(spark, outcome_rows, _OUTCOME_SCHEMA),
            ),
            state={UNFINISHED_BUILD_KEY: None, BUILD_DATABASE_KEY: self.database},
        )

    @property
    def _run_no(self) -> int:
        return self._store.state("build/run")

    def _progress(self, name: str) -> dict:
        return self._store.state(f"build/relation/{name}", {})

    def _status(self, name: str) -> str | None:
        return self._progress(name).get("status")


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
    with_deliveries: bool = False,
    calendar: Calendar = REPORTING_CALENDAR,
    customers_as_of: datetime = FIRST_LOAD_AT,
    partition_facts: bool = False,
    gated: bool = True,
    elsewhere: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Build the warehouse at ``target`` from CSV or Parquet inputs; return each relation's status.

    If ``database`` is set, views and tables are also registered in that catalog namespace. Customer
    file changes take effect in the history as of this run, or as of a new ``customers_as_of``.
    ``partition_facts`` partitions the fact tables by day, which is worthwhile for large tables.
    If ``gated`` is False, failed controls don't block downstream relations. ``elsewhere`` overrides
    the source directory of individual input tables; a value of None excludes the table.
    """
    staging = Staging(spark, data_dir, with_deliveries, elsewhere=elsewhere or {})
    warehouse = Warehouse(spark, target)
    WarehouseBuild(
        staging,
        warehouse,
        calendar,
        customers_as_of,
        database,
        partition_facts,
        gated=gated,
    ).run()
    return warehouse.store.read(BUILD_OUTCOME).select("relation", "status", "row_count")


def _progress_state(progress_by_relation: Mapping[str, dict]) -> dict[str, dict]:
    return {
        f"build/relation/{name}": entry for name, entry in progress_by_relation.items()
    }
