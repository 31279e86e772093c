"""Lossless reading and writing of RFC 4180 CSV files, UTF-8 encoded with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tallyhouse.functions.columns import quote_identifier, text_literal
from tallyhouse.functions.parsing import parse_or_fail, parse_or_fail_sql
from tallyhouse.sources.schemas import (
    FREE_TEXT_COLUMNS,
    to_string_schema,
    with_typed_date,
)

# Quotes are escaped by doubling them, so a backslash is an ordinary character.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path``. Nulls and empty strings become empty fields."""
    df.write.csv(
        path,
        **_CSV_OPTIONS,
        dateFormat="yyyy-MM-dd",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def load_csv(
    spark: SparkSession, path: str, schema: StructType, any_line_breaks: bool = False
) -> DataFrame:
    """Read a CSV file or folder with ``schema``. Empty fields are read as null.

    Validation is lazy: the consuming action fails if the header doesn't match the schema, a record
    has the wrong number of fields, or a value can't be parsed exactly as its declared type.

    Multiline mode reads each file in a single task. It is enabled for schemas with a free-text
    column, or with any non-date string column if ``any_line_breaks`` is set. Otherwise files are
    splittable, and a value containing a line break fails the read.
    """
    options = {**_read_options(schema, any_line_breaks), "enforceSchema": False}
    raw_df = spark.read.csv(path, schema=to_string_schema(schema), **options)
    return raw_df.select(
        *(parse_or_fail(field.name, field.dataType) for field in schema)
    )


def load_csv_sql(path: str, schema: StructType) -> str:
    """Return the SQL query equivalent of ``load_csv``."""
    columns = [
        f"{parse_or_fail_sql(field.name, field.dataType)} AS {field.name}"
        for field in schema
    ]
    options = [
        f"{key} = {text_literal(str(value))}"
        for key, value in _read_options(schema).items()
    ]
    return f"SELECT {', '.join(columns)} FROM csv.{quote_identifier(path)} WITH ({', '.join(options)})"


def _read_options(schema: StructType, any_line_breaks: bool = False) -> dict:
    string_columns = {
        field.name
        for field in with_typed_date(schema)
        if field.dataType == StringType()
    }
    multi_line = bool(
        string_columns if any_line_breaks else string_columns & FREE_TEXT_COLUMNS
    )
    return {**_CSV_OPTIONS, "multiLine": multi_line, "mode": "FAILFAST"}
