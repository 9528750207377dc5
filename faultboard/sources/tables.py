"""Read the plant's source tables and validate them against their declared schemas."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructField, TimestampType

from faultboard.functions.clock import to_utc_ntz
from faultboard.sources.schemas import TIME, SourceTable

CATALOG_PREFIX = "catalog:"


class SchemaError(ValueError):
    """Raised when a source table lacks a declared column or stores it with an incompatible type."""


def read_table(spark: SparkSession, tables: str, table: SourceTable) -> DataFrame:
    """Read a source table and validate its schema.

    ``tables`` is either a directory containing ``NAME.parquet``, or ``catalog:CATALOG.SCHEMA`` for
    tables in a catalog configured on the session.
    """
    if name := _resolve_catalog_name(tables, table):
        return conform_to_schema(spark.table(name), table)
    return conform_to_schema(
        spark.read.parquet(f"{tables}/{table.name}.parquet"), table
    )


def read_stream(
    spark: SparkSession,
    tables: str,
    table: SourceTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream: existing files oldest first, then new files as they arrive."""
    # By default, Spark ignores new files whose timestamp is over a week older than the latest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name := _resolve_catalog_name(tables, table):
        return conform_to_schema(reader.table(name), table)
    # The streaming file source accepts a single-file table only if its path is a glob pattern.
    reader = reader.schema(table.schema).option("basePath", str(tables))
    return conform_to_schema(reader.parquet(f"{tables}/{table.name}[.]parquet"), table)


def _resolve_catalog_name(tables: str, table: SourceTable) -> str | None:
    if str(tables).startswith(CATALOG_PREFIX):
        return f"{tables.removeprefix(CATALOG_PREFIX)}.{table.name}"
    return None


def run_sql(spark: SparkSession, statement: str, **parameters: object) -> DataFrame:
    """Run a statement with bound ``:name`` parameters and lowercase the result's column names."""
    df = spark.sql(statement, args=parameters)
    return df.toDF(*(name.lower() for name in df.columns))


def conform_to_schema(df: DataFrame, table: SourceTable) -> DataFrame:
    """Select and cast the declared columns of ``df``, matching names case-insensitively."""
    if df.schema.simpleString() == table.schema.simpleString():
        return df
    actual_fields = {field.name.lower(): field for field in df.schema}
    missing = [name for name in table.schema.names if name not in actual_fields]
    if missing:
        raise SchemaError(f"{table.name} lacks the column(s) {', '.join(missing)}")
    columns = (
        _conform_column(table, actual_fields[field.name], field)
        for field in table.schema
    )
    return df.select(*columns).toDF(*table.schema.names)


def _conform_column(
    table: SourceTable, actual: StructField, expected: StructField
) -> Column:
    column = F.col(actual.name)
    if actual.dataType == expected.dataType:
        return column
    if actual.dataType == TimestampType() and expected.dataType == TIME:
        return to_utc_ntz(column)
    if actual.dataType == NullType() or _get_type_family(
        actual.dataType
    ) == _get_type_family(expected.dataType):
        return column.cast(expected.dataType)
    raise SchemaError(
        f"{table.name}.{expected.name} must be {expected.dataType.simpleString()}, "
        f"but is {actual.dataType.simpleString()}"
    )


def _get_type_family(data_type: DataType) -> str:
    """Return the type name with integer and floating-point widths normalized."""
    name = data_type.simpleString().lower()
    return re.sub(r"\b(tiny|small|big)int\b", "int", name).replace("float", "double")
