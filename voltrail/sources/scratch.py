"""Scratch storage for intermediate results in the shared checkpoint folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from voltrail.sources.files import Files

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="voltrail-"))
    return sc.getCheckpointDir()


def create_application_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the application exits."""
    folder = f"{_get_scratch_root(spark)}/voltrail-{label}-{uuid.uuid4().hex}"
    fs = Files(spark)
    fs.make_folder(folder)
    fs.discard(folder, at_exit=True)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` exits, or otherwise at application exit."""
    folder = create_application_folder(spark, label)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Use for steps whose results are stored elsewhere."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            Files(spark).discard(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed once, its lineage is truncated and its size is known."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
