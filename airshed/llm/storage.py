"""Intermediate results of jobs that take many steps."""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.workspace import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that ``stored`` has written for the innermost running job of ``frees_steps``.
_steps: ContextVar[list[str] | None] = ContextVar("_steps", default=None)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read from there, its lineage cut.

    The shuffle files behind it are removed once it is written, so a job of
    many rounds holds the disk space of one. The written table survives the
    loss of executors. Use ``checkpointed`` where the next step needs the
    partitioning that ``df`` has.
    """
    spark, steps = df.sparkSession, _steps.get()
    path, before = run_dir(spark, "steps"), spark.conf.get(_CLEANUP, "false")
    if steps is not None:
        steps.append(path)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def frees_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``job`` return its result stored, and remove the tables that it stored on the way."""

    @functools.wraps(job)
    def run(*args, **options) -> DataFrame:
        steps: list[str] = []
        try:
            outer = _steps.set(steps)
            try:
                result = job(*args, **options)
            finally:
                _steps.reset(outer)
            return stored(result)
        finally:
            _remove(steps)

    return run


def _remove(folders: list[str]) -> None:
    context = SparkSession.active().sparkContext
    for folder in folders:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
