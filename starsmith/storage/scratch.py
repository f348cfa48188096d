"""Scratch space on shared cluster storage, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starsmith.storage.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch space and reading it back.

    This truncates the lineage like a reliable checkpoint. Using Parquet also enables column
    pruning downstream and gives the planner accurate size statistics.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate scratch data it created."""
    path = new_scratch_path(spark, "rows")
    with short_lived_scratch(spark):
        return _materialize_to_parquet(build_df(), path)


def iterate_until(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until `is_done`. Materialize each iteration, then delete the previous one."""
    spark = rows.sparkSession
    rows = materialize(rows)
    if is_done(rows):
        return rows
    with ExitStack() as cleanup_stack:
        while True:
            with cleanup_stack.pop_all():
                temp_dir = Folder(
                    spark, _get_application_folder(spark)
                ).short_lived_subfolder()
                path = f"{cleanup_stack.enter_context(temp_dir)}/rows"
                with short_lived_scratch(spark):
                    rows = _materialize_to_parquet(step(rows), path)
            if is_done(rows):
                return materialize(rows)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is deleted when its scope or the application exits."""
    return f"{_scoped_scratch_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope this thread's new scratch data to the context and delete it on exit.

    Without this, a long-running stream would retain the intermediate results of every micro-batch.
    """
    with Folder(
        spark, _get_application_folder(spark)
    ).short_lived_subfolder() as temp_dir:
        token = _scoped_scratch_folder.set(temp_dir)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with _enable_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, unless explicitly configured."""
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(
            spark, checkpoint_dir
        ).subfolder_until_exit("starsmith")
    return _application_folders[cache_key]
