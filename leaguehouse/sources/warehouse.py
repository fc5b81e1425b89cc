"""The five-table warehouse on Parquet folders.

A warehouse is a root folder with one sub-folder per table. Tables are
created only when absent; loads only ever append, and a merge publishes a new
version that takes the table's place. ``fact_matches`` is split on
storage by competition and the two snapshot tables by the UTC day of
``loaded_at``, so that competition filters and the once-a-day guard prune
folders instead of scanning the table.

Reading a table that does not exist yields an empty frame with the declared
schema; any other read failure is raised.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from leaguehouse.schemas import PARTITION_COLUMNS, TABLE_KEYS, WAREHOUSE_TABLES
from leaguehouse.sources.versions import latest_version, path_exists, publish

_MISSING_PATH_CLASSES = ("PATH_NOT_FOUND",)


def _is_missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name in _MISSING_PATH_CLASSES or "Path does not exist" in str(err)


def _storage_schema(table: str) -> StructType:
    schema = WAREHOUSE_TABLES[table]
    extra = [c for c in PARTITION_COLUMNS.get(table, ()) if c not in schema.fieldNames()]
    return StructType(list(schema.fields) + [StructField(c, DateType(), True) for c in extra])


def _storage_frame(table: str, df: DataFrame) -> DataFrame:
    """Adds derived layout columns (the UTC snapshot day) before writing."""
    if "snapshot_date" in PARTITION_COLUMNS.get(table, ()):
        df = df.withColumn("snapshot_date", F.to_date("loaded_at"))
    return df


class Warehouse:
    """Parquet warehouse rooted at ``root`` (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        """The folder of a table: its newest published version, or the one that loads created."""
        return latest_version(self.spark, f"{self.root}/{table}-versions") or f"{self.root}/{table}"

    def publish(self, table: str, df: DataFrame) -> None:
        """Put ``df`` in the place of a whole table; readers see the old table until the write is complete."""
        parts = PARTITION_COLUMNS.get(table, ())
        out = _storage_frame(table, df)
        publish(out.hint("rebalance", *parts) if parts else out, f"{self.root}/{table}-versions", parts)

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        """The stored rows in declared column order; empty when the table is absent."""
        schema = WAREHOUSE_TABLES[table]
        try:
            df = self.spark.read.schema(_storage_schema(table)).parquet(self.path(table))
        except AnalysisException as err:
            if not _is_missing(err):
                raise
            return self.spark.createDataFrame([], schema)
        return df.select(*schema.fieldNames())

    def create_if_absent(self, table: str) -> bool:
        """Creates an empty table when none exists; returns True if it created one."""
        if self.exists(table):
            return False
        empty = self.spark.createDataFrame([], WAREHOUSE_TABLES[table])
        self._write(table, empty, "errorifexists")
        return True

    def create_all(self) -> list[str]:
        return [t for t in WAREHOUSE_TABLES if self.create_if_absent(t)]

    def append(self, table: str, df: DataFrame) -> None:
        """Appends rows, cast and ordered to the table's declared schema."""
        self._write(table, self.conform(table, df), "append")

    def replace_from(self, table: str, df: DataFrame) -> None:
        """Writes a whole table to a folder that must not exist yet."""
        self._write(table, self.conform(table, df), "errorifexists")

    def conform(self, table: str, df: DataFrame) -> DataFrame:
        schema = WAREHOUSE_TABLES[table]
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        out = _storage_frame(table, df)
        writer = out.write.mode(mode)
        parts = PARTITION_COLUMNS.get(table)
        if parts:
            # Rows of one folder go to few tasks, so few files; large folders are split again.
            writer = out.hint("rebalance", *parts).write.mode(mode).partitionBy(*parts)
        writer.parquet(self.path(table))

    def snapshot_days(self, table: str, days: list | None = None) -> DataFrame:
        """(competition_id, day) of stored snapshot rows, optionally only on ``days``.

        Reads the competition column and the day folder names only; with
        ``days`` the read is pruned to those day folders.
        """
        try:
            df = self.spark.read.schema(_storage_schema(table)).parquet(self.path(table))
        except AnalysisException as err:
            if not _is_missing(err):
                raise
            return self.spark.createDataFrame([], "competition_id bigint, day date")
        if days is not None:
            df = df.where(F.col("snapshot_date").isin(list(days)))
        return df.select("competition_id", F.col("snapshot_date").alias("day"))

    def read_log(self, name: str, schema) -> DataFrame:
        """A side table of the warehouse (e.g. rejected responses); empty when it does not exist."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as err:
            if not _is_missing(err):
                raise
            return self.spark.createDataFrame([], schema)

    def keys(self, table: str) -> DataFrame:
        """The stored key column of a keyed table."""
        return self.read(table).select(TABLE_KEYS[table])


def read_stored(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A stored warehouse table given as a single Parquet file or folder."""
    return spark.read.schema(WAREHOUSE_TABLES[table]).parquet(path)


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """The schema of the Parquet table at ``path`` as it was written; None when there is no table."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as err:
        if not _is_missing(err):
            raise
        return None


def read_stored_or_empty(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Like :func:`read_stored`, but a missing path reads as an empty table."""
    try:
        return read_stored(spark, path, table)
    except AnalysisException as err:
        if not _is_missing(err):
            raise
        return spark.createDataFrame([], WAREHOUSE_TABLES[table])
