"""Strict parsing of string values and individual CSV lines.

Spark's casts and CSV reader are lenient: they trim whitespace, accept "2024-3" as a date, round
"1.005" to cents and read "319,95" as 31995. In financial data, such values must be rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from tallyhouse.functions.columns import text_literal

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AND_COMMA = rf'"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?+,'


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return r"\A-?[0-9]++\z"
    if isinstance(data_type, DecimalType):
        fraction = rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        return rf"\A-?[0-9]++{fraction}\z"
    if isinstance(data_type, DoubleType):
        return r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?\z"
    if isinstance(data_type, DateType):
        return rf"\A{_DATE_PATTERN}\z"
    if isinstance(data_type, TimestampNTZType):
        return rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}\z"
    raise TypeError(f"no text syntax is defined for {data_type.simpleString()}")


def try_parse(text: Column, data_type: DataType) -> Column:
    """Strictly parse ``text`` as ``data_type``, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return text
    return F.when(
        text.rlike(_get_type_pattern(data_type)),
        text.try_cast(data_type.simpleString()),
    )


def parse_or_fail(col_name: str, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``. Nulls pass through; invalid values fail the job."""
    return F.expr(parse_or_fail_sql(col_name, data_type)).alias(col_name)


def parse_or_fail_sql(col_name: str, data_type: DataType) -> str:
    """Return ``parse_or_fail`` as a SQL expression that can be used in a catalog view."""
    if isinstance(data_type, StringType):
        return col_name
    type_name = data_type.simpleString()
    pattern = text_literal(_get_type_pattern(data_type))
    parse_expr = (
        f"if({col_name} RLIKE {pattern}, try_cast({col_name} AS {type_name}), NULL)"
    )
    error_expr = (
        f"raise_error(concat('{col_name} is no valid {type_name}: ', {col_name}))"
    )
    return f"coalesce({parse_expr}, if({col_name} IS NULL, NULL, {error_expr}))"


def parse_date_or_fail(col_name: str) -> Column:
    """Parse a string column as a YYYY-MM-DD date. Invalid dates fail the job."""
    return parse_or_fail(col_name, DateType())


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields, returning null if its quoting is malformed.

    Enclosing quotes are stripped, but doubled quotes inside a field are not unescaped.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), fields
    )
