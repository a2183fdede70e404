"""Materialize intermediate results as Parquet on the cluster's shared storage.

Staging truncates the lineage and, unlike caching, survives executor loss.
"""

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from quayside import storage
from quayside.functions.columns import alias_columns

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_WRITERS_PER_TASK = 32

_previous_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = threading.Lock()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that all executors can access and that is deleted on application exit.

    It is created under the shared ``spark.checkpoint.dir``. Only a local session may leave
    that unset, in which case the system temp directory is used.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{tempfile.gettempdir()}"
    return storage.TemporaryFolder(spark, root, f"quayside-{label}").location


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers so that partitioned writes skip the default per-task sort.

    A task that reaches ``MAX_WRITERS_PER_TASK`` partitions still sorts its remaining rows. Spark reads the setting
    during both planning and execution, so when writes overlap, only the last to finish restores the original value.
    """
    with _settings_lock:
        previous_values = _previous_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(MAX_WRITERS_CONFIG_KEY))
        spark.conf.set(
            MAX_WRITERS_CONFIG_KEY, max(int(previous_values[-1]), MAX_WRITERS_PER_TASK)
        )
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(MAX_WRITERS_CONFIG_KEY, previous_values.pop())


def write_with_metrics(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **metric_exprs: str
) -> dict[str, Any]:
    """Write Snappy Parquet to a new folder and return the given aggregate metrics, observed during the write."""
    observation = Observation()
    observed_df = (
        df.observe(observation, *alias_columns(**metric_exprs)) if metric_exprs else df
    )
    with _concurrent_output_writers(df.sparkSession) if partition_by else nullcontext():
        observed_df.write.parquet(
            folder, partitionBy=list(partition_by), compression="snappy"
        )
    return observation.get if metric_exprs else {}


def stage_with_metrics(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``stage``, but also compute the given aggregate metrics in the same pass."""
    spark = df.sparkSession
    folder = storage.join_path(create_scratch_folder(spark, "stage"), "rows")
    metrics = write_with_metrics(df, folder, **metric_exprs)
    return spark.read.schema(df.schema).parquet(folder), metrics


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in a scratch folder and read it back.

    This gives Spark accurate size statistics, so joins only broadcast the result if it is actually small.
    """
    return stage_with_metrics(df)[0]


def stage_with_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Like ``stage``, but read back with a storage-compatible schema, such as a vector in place of its struct."""
    folder = storage.join_path(create_scratch_folder(df.sparkSession, "stage"), "rows")
    write_with_metrics(df, folder)
    return df.sparkSession.read.schema(schema).parquet(folder)
