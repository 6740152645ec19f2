"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starkiln.sources.files import Location

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path that nothing else uses, below the folder that ``spark.checkpoint.dir`` names."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/starkiln/{prefix}-{uuid4().hex}"
    register_cleanup(lambda: Location(spark, path).remove())
    return path


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly materialize ``df`` to Parquet and read it back.

    This truncates the lineage, freezes values that depend on partitioning, and replaces the optimizer's size
    estimate with the actual size, which ``lookup_join`` uses to choose a join strategy.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch folders that were created inside the block.

    Folders created outside any scope are kept, because a DataFrame returned to the caller may still read them.
    """
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the innermost ``scratch_scope`` exits. No-op outside a scope."""
    if (stack := _scope.get()) is not None:
        stack.callback(callback)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starkiln-"))
    return sc.getCheckpointDir()
