"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfledger.sources import files
from shelfledger.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_application_folders_lock = threading.Lock()
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def get_application_folder(spark: SparkSession) -> TemporaryFolder:
    """Get or create the application-scoped scratch folder in shared storage."""
    parent = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    with _application_folders_lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(spark, parent)
        return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, cleaned up with the current scope or else on application exit."""
    parent = _scoped_folder.get() or get_application_folder(spark)
    return files.join(parent.path, f"{prefix}_{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so they do not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        # When blocks overlap, only the one that changed the setting restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def get_compression_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for large tables: the session's configured codec, defaulting to Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    Like a checkpoint, this truncates lineage and survives executor loss. Using Parquet also enables
    column pruning and gives the optimizer accurate size statistics. Set ``compact`` to save space at a
    small cost in time.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(
        path, compression=get_compression_codec(df.sparkSession) if compact else None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


class MaterializedStep:
    """Like :func:`materialize`, but observes aggregate metrics during the write and supports early cleanup."""

    def __init__(self, df: DataFrame, **metrics: Column):
        spark = df.sparkSession
        self._folder = TemporaryFolder(
            spark, (_scoped_folder.get() or get_application_folder(spark)).path
        )
        path = files.join(self._folder.path, "rows")
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        (df.observe(observation, *metric_cols) if metric_cols else df).write.parquet(
            path
        )
        self.figures: dict = observation.get if metric_cols else {}
        self.frame: DataFrame = spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the materialized files. ``self.frame`` must not be read afterwards."""
        self._folder.remove()


def only_the_result(
    spark: SparkSession, compute: Callable[..., DataFrame], *arguments
) -> MaterializedStep:
    """Materialize the result of ``compute`` and delete its intermediate scratch files, e.g. per loop iteration."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(MaterializedStep, compute(*arguments))
