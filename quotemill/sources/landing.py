"""Landing zone I/O: one JSON file per pull, at ``<root>/<market id>/<feed>/<file name>``.

Spark's built-in file sources list on a single node and skip empty files and names starting with a
dot or an underscore. This module lists, reads and writes on the executors and includes every file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from quotemill.feeds import validate_feed_name
from quotemill.operators.partitioning import repartition_across_tasks
from quotemill.session import register_module_by_value
from quotemill.sources.filesystem import get_qualified_uri

register_module_by_value(__name__)

# Columns used to detect whether a previously seen file has changed.
FILE_VERSION_COLUMNS = ["folder", "file_name", "file_bytes", "modified_ns"]

_FILE_METADATA_FIELDS = [
    StructField("file_name", StringType()),
    StructField("file_bytes", LongType()),
    StructField("modified_ns", LongType()),
]
# Small-file I/O is latency-bound, so each task handles several files concurrently.
_MAX_IO_THREADS = 8
_FILES_PER_BATCH = 256


def write_documents(documents_df: DataFrame, root: str) -> DataFrame:
    """Write each non-null ``body`` to a UTF-8 file and return the remaining columns.

    Files are written lazily, when the result is evaluated, and without a shuffle. Each file is
    renamed into place only once it is complete, and task retries are idempotent.
    """
    write_partition = partial(
        _write_files, _get_arrow_uri(documents_df.sparkSession, root)
    )
    return documents_df.mapInArrow(write_partition, documents_df.drop("body").schema)


def list_landing_folders(
    spark: SparkSession, root: str, feeds: Sequence[str]
) -> DataFrame:
    """Return ``market_id``, ``feed`` and ``folder`` for each feed and subfolder of ``root``.

    ``market_id`` is null for subfolders with non-numeric names.
    """
    seed_df = spark.range(1, numPartitions=1)
    markets_df = seed_df.mapInArrow(
        partial(_list_markets, _get_arrow_uri(spark, root)), "name string"
    )
    feed_column = F.explode(F.lit([validate_feed_name(feed) for feed in feeds])).alias(
        "feed"
    )
    return repartition_across_tasks(
        markets_df.select("name", feed_column), "name", "feed"
    ).select(
        F.col("name").try_cast("bigint").alias("market_id"),
        "feed",
        F.concat_ws("/", "name", "feed", F.lit("")).alias("folder"),
    )


def build_single_folder_listing(
    spark: SparkSession, feed: str, market_id: int
) -> DataFrame:
    """Build a ``list_landing_folders`` row for a root that directly holds one market's feed."""
    return spark.range(1, numPartitions=1).select(
        F.lit(market_id).cast("bigint").alias("market_id"),
        F.lit(validate_feed_name(feed)).alias("feed"),
        F.lit("").alias("folder"),
    )


def list_files(folders_df: DataFrame, root: str) -> DataFrame:
    """List the name, size and modification time of each file in the folders without opening it.

    A missing or empty folder produces one row with a null ``file_name``.
    """
    schema = StructType([*folders_df.schema, *_FILE_METADATA_FIELDS])
    return folders_df.mapInArrow(
        partial(_list_files, _get_arrow_uri(folders_df.sparkSession, root)), schema
    )


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Read each listed file into ``file_text``, which is null for missing or non-UTF-8 files."""
    schema = StructType([*files_df.schema, StructField("file_text", BinaryType())])
    read_partition = partial(_read_files, _get_arrow_uri(files_df.sparkSession, root))
    contents_df = repartition_across_tasks(files_df, "folder", "file_name").mapInArrow(
        read_partition, schema
    )
    return contents_df.withColumn(
        "file_text", F.try_validate_utf8(F.col("file_text").cast("string"))
    )


def _get_arrow_uri(spark: SparkSession, root: str) -> str:
    return get_qualified_uri(spark, root).replace("s3a://", "s3://", 1)


def _list_entries(
    filesystem: FileSystem, folder: str, file_type: FileType
) -> list[FileInfo]:
    entries = filesystem.get_file_info(FileSelector(folder, allow_not_found=True))
    return [entry for entry in entries if entry.type == file_type]


def _list_markets(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)
    for _ in batches:
        names = [
            entry.base_name
            for entry in _list_entries(filesystem, root, FileType.Directory)
        ]
        yield pa.record_batch({"name": pa.array(names, pa.string())})


def _list_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)

    def list_metadata(folder: str) -> list[tuple]:
        files = _list_entries(filesystem, f"{root}/{folder}", FileType.File)
        return [(file.base_name, file.size, file.mtime_ns) for file in files] or [
            (None,) * 3
        ]

    with ThreadPoolExecutor(_MAX_IO_THREADS) as pool:
        for batch in batches:
            for row_index, files in enumerate(
                pool.map(list_metadata, batch["folder"].to_pylist())
            ):
                output_batch = batch.take([row_index] * len(files))
                for field, dtype, values in zip(
                    _FILE_METADATA_FIELDS, ("string", "int64", "int64"), zip(*files)
                ):
                    output_batch = output_batch.append_column(
                        field.name, pa.array(values, dtype)
                    )
                yield output_batch


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)

    def read_file(file: dict) -> bytes | None:
        try:
            with filesystem.open_input_file(
                f"{root}/{file['folder']}{file['file_name']}"
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    with ThreadPoolExecutor(_MAX_IO_THREADS) as pool:
        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_BATCH):
                files = batch.slice(offset, _FILES_PER_BATCH)
                contents = pool.map(
                    read_file, files.select(["folder", "file_name"]).to_pylist()
                )
                yield files.append_column("file_text", pa.array(contents, pa.binary()))


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)

    def write_file(folder: str, file: dict) -> None:
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(file["body"].encode("utf-8"))
        filesystem.move(temp_path, f"{folder}/{file['file_name']}")

    with ThreadPoolExecutor(_MAX_IO_THREADS) as pool:
        for batch in batches:
            non_null_batch = batch.filter(batch["body"].is_valid())
            files = non_null_batch.select(
                ["market_id", "feed", "file_name", "body"]
            ).to_pylist()
            folders = [f"{root}/{file['market_id']}/{file['feed']}" for file in files]
            list(pool.map(filesystem.create_dir, set(folders)))
            list(pool.map(write_file, folders, files))
            yield batch.drop_columns("body")
