"""Scratch storage for intermediate results that must survive executor loss.

Results are written under the shared directory set in ``spark.checkpoint.dir``, with one subdirectory per
Spark application. Those created inside a ``scratch_scope`` are deleted when it exits. The others are retained,
because a DataFrame may still read them, and can be cleaned up once the application has ended.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from doorstep import folders

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


@cache
def _get_local_scratch_root() -> str:
    root = tempfile.mkdtemp(prefix="doorstep-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Falls back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_scratch_root()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/doorstep-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and read it back.

    This truncates the lineage and gives every downstream reader the same rows. Spark also gets accurate
    size statistics, so it broadcasts the result in a join only if it is small.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.mode("errorifexists").parquet(path)
    _scoped_folders.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created inside the ``with`` block."""
    created_paths = []
    token = _scoped_folders.set(created_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in created_paths:
            file_system, hadoop_path = folders.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
