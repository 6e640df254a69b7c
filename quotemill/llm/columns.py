"""Arrow UDF helpers for running NumPy code over text columns in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.arrays import slice_by_size

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SLICE_BYTES = 1 << 20
# Overhead added to each row's size, which caps a slice at 4,096 rows.
_ROW_BYTES = 256


def text_or_empty(col_name: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def iter_text_slices(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``limit`` bytes, without splitting any individual text."""
    for texts in batches:
        for row_slice in slice_by_size(
            pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit
        ):
            yield texts[row_slice]
    # Python workers are reused across tasks, so release memory the pool would otherwise retain.
    pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB, unless the session already sets a limit.

    With Spark's 64 MB default, the JVM and the worker hold several off-heap copies of that size.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def map_batches(func: Callable, return_type: str, column: Column | str) -> Column:
    """Apply ``func`` to ``column`` as an iterator-to-iterator Arrow UDF."""
    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(func, return_type)(column)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: str
) -> Column:
    """Apply ``func`` to slices of ``text_col``. Only that column is sent to the Python worker."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_text_slices(batches))

    return map_batches(map_slices, return_type, text_or_empty(text_col))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def explode_structs(df: DataFrame, structs: Column) -> DataFrame:
    """Explode ``structs`` into rows, with its fields overwriting columns of the same name."""
    field_names = {name.lower() for name in df.select(F.inline(structs)).columns}
    other_cols = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*(f"`{name}`" for name in other_cols), F.inline(structs))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, overwriting columns of the same name.

    The generator blocks predicate pushdown, so filtering on a field does not recompute ``struct``.
    """
    return explode_structs(df, F.array(struct))
