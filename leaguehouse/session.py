"""Session helpers: settings every job in the package relies on."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the package's semantics depend on. Times are UTC everywhere and
# adaptive execution re-plans joins and partition counts at run time. The folders
# of a table are listed in a few tasks: by default each folder is a task of its own.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the package's required session settings to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "leaguehouse") -> SparkSession:
    """A local session for tests and single-machine use."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder, taken from ``spark.checkpoint.dir``.

    On a cluster this folder is visible to every executor, so checkpoints and
    intermediate tables written there survive the loss of any one machine.
    A cluster session must name one; a local session without one gets a new
    temporary folder.
    """
    path = _configured_checkpoint_dir(spark)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        # A single-machine session: its own disk is the shared folder.
        path = tempfile.mkdtemp(prefix="leaguehouse-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` where none is set."""
    if not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def fresh_subdir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared scratch folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps read the table instead of repeating the work, and a lost
    executor costs only the tasks it was running.
    """
    path = fresh_subdir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to Python workers.

    Functions handed to ``applyInPandas``, ``mapInPandas`` or a data source run
    in worker processes that may not have this package installed; shipping
    them by value removes that deployment requirement.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
