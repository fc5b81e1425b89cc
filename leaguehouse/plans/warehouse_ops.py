"""Warehouse housekeeping jobs: describing the schema and round-tripping a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leaguehouse.schemas import TABLE_KEYS, max_length
from leaguehouse.sources.warehouse import Warehouse

DESCRIBE_SCHEMA = ("table_name string, column_name string, position int, data_type string, "
                   "max_length int, is_key boolean")


def describe(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    """One row per column of the given warehouse tables, in stored order, with text limits and keys."""
    rows = []
    for table, schema in schemas.items():
        for pos, field in enumerate(schema.fields, start=1):
            dtype = field.dataType.simpleString()
            limit = max_length(field.name) if dtype == "string" else None
            rows.append((table, field.name, pos, dtype, limit, TABLE_KEYS[table] == field.name))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def round_trip(warehouse: Warehouse, df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a new ``table`` of ``warehouse`` and read it back."""
    warehouse.replace_from(table, df)
    return warehouse.read(table)
