"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.filesystem import TemporaryDirectory

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def create_scratch_directory(spark: SparkSession) -> TemporaryDirectory:
    """Create an empty temporary directory accessible to every executor."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return TemporaryDirectory(spark, checkpoint_dir or f"file:{tempfile.gettempdir()}")


class ScratchSpace:
    """Temporary storage for DataFrames that a job reads more than once.

    The data is deleted when the application exits or, in a ``with`` block, when the block exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = create_scratch_directory(spark)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as Parquet in shared storage and read them back."""
        path = f"{self._folder.location}/{name}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage so they can be reused until the application exits."""
    return ScratchSpace(rows.sparkSession).keep("rows", rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in a ``with`` block.

    Otherwise the files remain until garbage collection and accumulate on disk across a job's steps.
    An explicit session setting is left unchanged.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_CONFIG_KEY)
