"""Spark session settings and job execution helpers."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SLICE_ROWS_SETTING = "spark.ledgerline.sliceRows"
BROADCAST_BYTES_SETTING = "spark.ledgerline.broadcastBytes"

# Recommended startup settings for sessions that run the jobs repeatedly. They do not affect results.
SESSION_SETTINGS = {
    # Let Spark remove the checkpoints of finished runs from the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One cycle generates more classes than the default codegen cache holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site for every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def slice_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group a task may process before the group is split."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, "100000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(32 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ledgerline-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/ledgerline-{purpose}-{uuid.uuid4().hex}"


def get_file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path. The catalog resolves relative paths differently from readers and writers."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, truncating its lineage. Survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def drop_size_estimate(materialized_df: DataFrame) -> DataFrame:
    """Drop the optimizer's size estimate from a materialized DataFrame for use in an iterative job.

    A checkpoint retains its plan's size estimate, which for a join is the product of both inputs'
    estimates. In a loop its digit count grows exponentially until it exhausts driver memory.
    Adaptive query execution still selects join strategies from the actual size.
    """
    spark = materialized_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            materialized_df._jdf.rdd(), materialized_df._jdf.schema()
        ),
        spark,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
