"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from curbline.storage import files

_app_scratch_folders: dict[str, str] = {}
_scoped_tables: ContextVar[list[str]] = ContextVar("short_lived")


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in this application's own folder under ``spark.checkpoint.dir``.

    The folder is created on first use and removed when the application ends.
    """
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _app_scratch_folders:
        app_folder = f"{shared_folder}/curbline-{uuid4().hex}"
        files.create_temporary_folder(spark, app_folder)
        _app_scratch_folders[shared_folder] = app_folder
    return f"{_app_scratch_folders[shared_folder]}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and read it back from a scratch table.

    This truncates the lineage, keeps generated IDs stable and lets Spark plan joins by actual size.
    """
    path = scratch_path(df.sparkSession, label)
    _scoped_tables.get([]).append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables materialized in this block on exit, as streaming micro-batches require."""
    table_paths = []
    token = _scoped_tables.set(table_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in table_paths:
            files.remove_scratch_table(spark, path)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )
