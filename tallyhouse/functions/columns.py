"""Column helpers shared by the other expression modules."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StructField

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def quote_identifier(name: str) -> str:
    """Quote ``name``, such as a path, as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def typed_group_key_sql(field: StructField | None) -> tuple[str, str]:
    """Return SQL encoding a column as a (bigint, string) key, for grouping across data types.

    Equal values give equal keys. The cheaper bigint is used whenever the conversion is lossless.
    """
    numeric_expr = string_expr = "NULL"
    match field and field.dataType:
        case None:
            pass
        case IntegralType():
            numeric_expr = field.name
        case DateType():
            numeric_expr = f"unix_date({field.name})"
        case DecimalType(precision=precision, scale=scale) if precision <= 18:
            numeric_expr = f"{field.name} * {10**scale}"
        case _:
            string_expr = field.name
    return f"bigint({numeric_expr})", f"string({string_expr})"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def blank_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def deterministic_uniform(columns: Iterable[ColumnOrName], seed: int | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the seed and column values.

    Unlike ``rand``, the result is stable across input ordering, partitioning and task retries.
    """
    top_53_bits = F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), *columns), 11)
    return top_53_bits / float(2**53)
