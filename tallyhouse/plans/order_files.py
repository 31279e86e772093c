"""Load order files line by line, quarantining malformed lines instead of failing the load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import split_csv_line, try_parse
from tallyhouse.operators.frames import union_by_name
from tallyhouse.session import cached
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.schemas import ORDERS, with_typed_date
from tallyhouse.sources.store import Replace, TableStore

LOADED_ORDER_LINES = "loaded_order_lines"
QUARANTINE = "quarantined_order_lines"

_TYPED_ORDERS_SCHEMA = with_typed_date(ORDERS)


def parse_order_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding a ``status`` column and the ten typed order columns.

    The status is the first match among bad_shape (not ten well-formed fields), bad_date,
    bad_number and ok. Empty fields are parsed as null and are always valid. The order columns are
    only meaningful when the status is ok.
    """
    column_names = _TYPED_ORDERS_SCHEMA.names
    raw_field_exprs = [
        f"nullif(get(_fields, {i}), '') AS _{name}"
        for i, name in enumerate(column_names)
    ]
    typed_columns = {
        f.name: try_parse(F.col(f"_{f.name}"), f.dataType) for f in _TYPED_ORDERS_SCHEMA
    }
    parse_failed_exprs = {
        name: f"(_{name} IS NOT NULL AND {name} IS NULL)" for name in column_names
    }
    status_expr = f"""
        CASE WHEN _fields IS NULL OR size(_fields) != {len(column_names)} THEN 'bad_shape'
             WHEN {parse_failed_exprs["order_date"]} THEN 'bad_date'
             WHEN {" OR ".join(parse_failed_exprs.values())} THEN 'bad_number'
             ELSE 'ok'
        END AS status"""
    return (
        lines_df.withColumn("_fields", split_csv_line(F.col("line_text")))
        .selectExpr("*", *raw_field_exprs)
        .withColumns(typed_columns)
        .selectExpr(*lines_df.columns, status_expr, *column_names)
    )


def order_csv_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write valid order lines as typed rows and quarantine invalid ones unchanged; return both."""
    store = TableStore(spark, target)
    lines_df = Inputs(spark, data_dir).read("order_csv_lines").filter("line_no != 1")
    with cached(parse_order_lines(lines_df)) as parsed_df:
        store.commit(
            Replace(
                LOADED_ORDER_LINES,
                parsed_df.filter("status = 'ok'").select("line_id", *ORDERS.names),
            ),
            Replace(
                QUARANTINE,
                parsed_df.filter("status != 'ok'").select(*lines_df.columns, "status"),
            ),
        )
    loaded_df = store.read(LOADED_ORDER_LINES).selectExpr(
        "line_id", "'ok' AS status", *ORDERS.names
    )
    return union_by_name(
        [loaded_df, store.read(QUARANTINE).select("line_id", "status")]
    )
