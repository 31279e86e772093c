"""Top-N selection per group and deterministic random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, deterministic_uniform

_NUM_SALT_BUCKETS = 1024


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``rank_col``. Input rows must be distinct.

    No group is sorted in a single task. For small ``n``, Spark's window group limit keeps only each
    task's top rows. For larger ``n``, groups are salted, and the top rows from each salt bucket are
    then ranked together.
    """

    def take_top_n(candidates: DataFrame, *salt_cols: ColumnOrName) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*by, *salt_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, F.pmod(F.xxhash64(*df.columns), _NUM_SALT_BUCKETS)).drop(
            rank_col
        )
    return take_top_n(df)


def sample_per_group(
    df: DataFrame, by: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows per group, numbered in ``draw_no``.

    Input rows must be distinct. The sample is deterministic for a given seed.
    """
    if sample_size < 1:
        raise ValueError(f"the sample size must be positive, got {sample_size}")
    random_order = [deterministic_uniform(df.columns, seed), *df.columns]
    return top_n_per_group(df, by, random_order, sample_size, "draw_no")
