"""Column profiling for detecting data lost or changed during a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.columns import typed_group_key_sql
from tallyhouse.operators.frames import (
    create_single_partition_df,
    explode_rows,
    union_by_name,
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row_count, null_count, exact distinct_count and text_chars per table and column.

    ``text_chars`` is the total number of code points, or null for non-string columns. All tables
    are scanned once and share one shuffle, with repeated values pre-aggregated into counts.
    """
    columns, unpivoted_dfs = [], []
    for name, df in tables.items():
        fields = list(enumerate(df.schema, len(columns)))
        columns += [
            (i, name, field.name, field.dataType == StringType()) for i, field in fields
        ]
        row_exprs = [[str(i), *typed_group_key_sql(field)] for i, field in fields]
        unpivoted_dfs.append(
            explode_rows(df, row_exprs, ["column_no", "number", "text"])
        )

    is_null = "number IS NULL AND text IS NULL"
    column_stats = (
        union_by_name(unpivoted_dfs)
        .groupBy("column_no", "number", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"sum(count) FILTER (WHERE {is_null}) AS null_count"),
            F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            F.expr("sum(count * length(text)) AS text_chars"),
        )
    )
    schema = "column_no int, table_name string, column_name string, is_text boolean"
    return (
        create_single_partition_df(column_stats.sparkSession, columns, schema)
        .join(column_stats, "column_no", "left")
        .fillna(0)
        .withColumn("text_chars", F.expr("if(is_text, text_chars, NULL)"))
        .drop("column_no", "is_text")
    )
