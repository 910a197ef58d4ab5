"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import Location, TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    local_folder = Location(
        spark, f"file:{tempfile.gettempdir()}/tillhouse-{uuid4().hex}"
    )
    context.setCheckpointDir(str(local_folder.make_temporary_folder()))
    return context.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    path = f"{get_checkpoint_folder(spark)}/tillhouse-{uuid4().hex}"
    return Location(spark, path).make_temporary_folder()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, valid until the enclosing :func:`scratch_scope` or application ends."""
    folder = _scope.get()
    if folder is None:
        app_key = (spark.sparkContext.applicationId, get_checkpoint_folder(spark))
        if app_key not in _application_folders:
            _application_folders[app_key] = str(_create_temp_folder(spark))
        folder = _application_folders[app_key]
    return f"{folder}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, invalidating any DataFrames that read it."""
    folder = _create_temp_folder(spark)
    token = _scope.set(str(folder))
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back (in ``spark``, if given).

    This truncates the lineage, freezes nondeterministic results, and gives the optimizer accurate
    size statistics for choosing broadcast joins.
    """
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _table_paths[table] = path
    return table


def read_materialized(table: DataFrame, spark: SparkSession) -> DataFrame:
    """Read a table from :func:`materialize` in another session."""
    return spark.read.schema(table.schema).parquet(_table_paths[table])


def drop_materialized(table: DataFrame) -> None:
    """Delete a table from :func:`materialize` that is no longer needed, e.g. between iterations."""
    TemporaryFolder(table.sparkSession, _table_paths.pop(table)).remove()
