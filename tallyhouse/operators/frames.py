"""DataFrame reshaping: unions, unpivoting, and combining aggregates without a join."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drill_across(dfs: Sequence[DataFrame], grain: Sequence[str] = ()) -> DataFrame:
    """Combine the measures of several aggregates into one row per ``grain`` value in any input.

    Each input must have at most one row per grain and its own measure columns, so there is no
    fan-out. This is equivalent to chained null-safe full outer joins but needs only one shuffle.
    With no grain, it combines single-row totals into one row.
    """
    unioned = union_by_name(dfs)
    measures = [name for name in unioned.columns if name not in grain]
    return unioned.groupBy(*grain).agg(*(F.max(name).alias(name) for name in measures))


def explode_rows(
    df: DataFrame, row_exprs: Sequence[Sequence[str]], output_cols: Sequence[str]
) -> DataFrame:
    """Expand each row into multiple rows in a single pass.

    ``row_exprs`` holds the SQL expressions for each output row.
    """
    stack_args = ", ".join(expr for exprs in row_exprs for expr in exprs)
    return df.selectExpr(
        f"stack({len(row_exprs)}, {stack_args}) AS ({', '.join(output_cols)})"
    )


def create_single_partition_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job result, in one partition to preserve write order."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct_type)
    # Using Arrow avoids starting a Python worker.
    arrow_table = pa.table(list(map(list, columns)), names=struct_type.names)
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)
