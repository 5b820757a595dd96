"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ebbline.errors import SetupError

T = TypeVar("T")
Materializer = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK = 1_000_000
SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_job_materializer: ContextVar[Materializer | None] = ContextVar(
    "job_spool", default=None
)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With the default batch size, one task uses hundreds of MB in the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3800000",
    # A full run generates several hundred classes; the default cache size would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with library defaults; master and sizing are left to ``spark-submit``."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("ebbline").config(map=options).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder: on a cluster, other machines could
    not read it and its content would be lost with the executor.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if urlparse(configured_dir).path.rstrip("/") not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise SetupError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ebbline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage; the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but for input-sized data: uses Parquet so later steps can prune columns.

    A lazy result may depend on the table, so it is only deleted if created inside `job_spools`.
    """
    if materializer := _job_materializer.get():
        return materializer(rows)
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "spool"))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Create a folder in ``parent`` and delete it on exit. A UUID replaces ``{}`` in ``name``."""
    folder = f"{parent}/{name.format(uuid.uuid4().hex)}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {folder}")
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_spools(
    spark: SparkSession, drop_shuffles: bool = True, compression: str | None = None
) -> Iterator[Materializer]:
    """Yield a `spool` function whose tables are deleted on exit and must not be read afterwards.

    With ``drop_shuffles``, each action's shuffle files are deleted when it finishes rather than
    at a later garbage collection, so a multi-step job only needs disk space for its largest step.
    ``compression`` is a Parquet codec and defaults to the session's.
    """
    enable_cleanup = (
        drop_shuffles and spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true"
    )
    if enable_cleanup:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        with temporary_folder(spark, get_shared_folder(spark), "steps-{}") as folder:
            yield lambda rows: _write_and_read_back(
                rows, f"{folder}/{uuid.uuid4().hex[:12]}", compression
            )
    finally:
        if enable_cleanup:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, False)


@contextmanager
def job_spools(
    spark: SparkSession, drop_shuffles: bool = True
) -> Iterator[Materializer]:
    """Like `temporary_spools`, but also delete the tables of all `spool` calls in the block.

    Use this for blocks that write out their results before exiting.
    """
    with temporary_spools(spark, drop_shuffles) as materializer:
        token = _job_materializer.set(materializer)
        try:
            yield materializer
        finally:
            _job_materializer.reset(token)


def _write_and_read_back(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, to parallelize expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages that AQE would over-coalesce based on data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(rows: DataFrame) -> int:
    """Count ``rows`` and return one partition per `ROWS_PER_TASK` rows, with at least one per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(rows.count() / ROWS_PER_TASK), cores)


def submit_action(
    spark: SparkSession, pool: Executor, action: Callable[[], T]
) -> Future[T]:
    """Submit ``action`` to ``pool``, inheriting the caller's job properties and `job_spools` context."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [submit_action(spark, pool, action) for action in actions]
        return [future.result() for future in futures]
