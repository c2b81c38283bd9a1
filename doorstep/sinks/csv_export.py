"""CSV exports for spreadsheet and BI tools: one folder of part files per table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    from_json,
    regexp_replace,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StructField,
    StructType,
    TimestampNTZType,
)

from doorstep.functions.times import format_timestamp
from doorstep.operators.columns import literal_name, map_columns
from doorstep.session import run_concurrently

BYTE_ORDER_MARK = "\ufeff"
# Keeps every part file within the row limit of a spreadsheet.
MAX_RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, bom: bool = True
) -> None:
    """Overwrite ``folder/<name>`` with UTF-8 CSV files for each table.

    Every file has a header and, if ``bom`` is set, a byte order mark so that spreadsheets detect UTF-8.
    Nulls and empty strings are written as empty fields, and arrays are serialized as JSON.
    """
    run_concurrently(
        spark,
        (partial(_write, df, f"{folder}/{name}", bom) for name, df in tables.items()),
    )


def read_export(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read an exported table and cast its columns to the types in ``schema``."""
    string_schema = StructType()
    for field in schema:
        string_schema.add(field.name, "string")
    reader = spark.read.schema(string_schema).options(
        multiLine=True, mode="FAILFAST", recursiveFileLookup=True, **_CSV_OPTIONS
    )
    raw_df = reader.csv(f"{folder}/{name}")
    return raw_df.select(*map(_parse_csv_field, schema))


def _parse_csv_field(field: StructField) -> Column:
    raw_col = literal_name(field.name)
    dtype = field.dataType
    return (
        from_json(raw_col, dtype)
        if isinstance(dtype, ArrayType)
        else raw_col.cast(dtype)
    ).alias(field.name)


def _write(df: DataFrame, path: str, bom: bool) -> None:
    formatted_df = map_columns(df, format_timestamp, dtype=TimestampNTZType())
    formatted_df = map_columns(formatted_df, _format_plain_decimal, dtype=DoubleType())
    formatted_df = map_columns(
        formatted_df,
        to_json,
        [field.name for field in df.schema if isinstance(field.dataType, ArrayType)],
    )
    if bom:
        formatted_df = formatted_df.toDF(
            BYTE_ORDER_MARK + df.columns[0], *df.columns[1:]
        )
    options = {
        "emptyValue": "",
        "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
        **_CSV_OPTIONS,
    }
    formatted_df.write.mode("overwrite").options(**options).csv(path)


def _format_plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation (0.0001, not 1.0E-4) where the result stays short and exact."""
    default_str = number.cast("string")
    decimal_str = regexp_replace(format_string("%.30f", number), r"(?<=\d)0+\z", "")
    return when(
        default_str.contains("E") & F.abs(number).between(1e-12, 1e16), decimal_str
    ).otherwise(default_str)
