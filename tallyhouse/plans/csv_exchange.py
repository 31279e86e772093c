"""Export tables as CSV for other tools, and load the raw tables from CSV."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.staging import Staging
from tallyhouse.operators.profile import profile_columns
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.csv_files import load_csv, write_csv
from tallyhouse.sources.folders import Folder, create_scratch_folder
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.schemas import CLAIMS, RAW_SCHEMAS, with_typed_date
from tallyhouse.sources.store import Replace, TableStore

CURRENT_EXPORT = "current"

# Marker file that identifies an export, so an unrelated directory is never mistaken for one.
_EXPORT_MARKER = "_EXPORT"


def export_table(df: DataFrame, export_dir: str) -> str:
    """Export ``df`` to ``<export_dir>/current``, replacing any previous export; return that path.

    Files are written to a hidden temporary directory that is renamed once the write completes. The
    previous export is kept in a hidden directory, which readers ignore.
    """
    export_root = Folder(df.sparkSession, export_dir)
    export_id = uuid.uuid4().hex
    has_previous_export = export_root.has(CURRENT_EXPORT)
    if has_previous_export and not export_root.has(
        f"{CURRENT_EXPORT}/{_EXPORT_MARKER}"
    ):
        raise FileExistsError(f"{export_root / CURRENT_EXPORT} exists and is no export")
    temp_dir = f".draft-{export_id}"
    write_csv(df, export_root / temp_dir)
    export_root.create_text(f"{temp_dir}/{_EXPORT_MARKER}", "")
    if has_previous_export:
        export_root.rename(CURRENT_EXPORT, f".superseded-{export_id}")
    export_root.rename(temp_dir, CURRENT_EXPORT)
    return export_root / CURRENT_EXPORT


def write_seeds(inputs: Inputs, seed_dir: str) -> None:
    """Write each of the seven raw tables to a new directory, ``<seed_dir>/<table>.csv``."""

    def write_seed(table: str) -> None:
        write_csv(inputs.read(table), f"{seed_dir}/{table}.csv")

    run_concurrently(inputs.spark, write_seed, RAW_SCHEMAS)


def load_seeds(seed_dir: str, store: TableStore) -> None:
    """Overwrite the seven raw tables in ``store`` from CSV. Any invalid file aborts the load."""

    def load_seed(table: str) -> Replace:
        schema = with_typed_date(RAW_SCHEMAS[table])
        seed_df = load_csv(
            store.spark, f"{seed_dir}/{table}.csv", schema, any_line_breaks=True
        )
        return Replace(table, seed_df)

    store.commit(*map(load_seed, RAW_SCHEMAS))


def export_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the claims to CSV, including free-text fields, and return the data read back."""
    export_path = export_table(
        Staging(spark, data_dir).claims(), target or create_scratch_folder(spark)
    )
    return load_csv(spark, export_path, with_typed_date(CLAIMS))


def seed_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the raw tables into ``target`` via CSV and profile every loaded column."""
    seed_dir = create_scratch_folder(spark)
    store = TableStore(spark, target)
    inputs = Inputs(spark, data_dir)
    with inputs.bounded_tasks():
        write_seeds(inputs, seed_dir)
        load_seeds(seed_dir, store)
        return materialize(
            profile_columns({table: store.read(table) for table in RAW_SCHEMAS})
        )
