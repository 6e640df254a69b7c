"""Helpers for ``foreachBatch`` streams that keep their state in warehouse tables.

Late rows must never be dropped, so watermarks cannot evict state, and a state store would grow as
large as the result. These streams keep their state in the sink table instead. Each micro-batch is
aggregated, merged with only the existing rows it affects, and written in a single commit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.changes import diff_rows
from quotemill.sources.scratch import cached
from quotemill.sources.stored import Table
from quotemill.sources.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]

_POLL_SECONDS = 5


@dataclass(frozen=True)
class MicroBatch:
    """The ``rows`` of one micro-batch, with exactly-once write methods.

    Spark replays an unfinished batch on restart, so each write is tagged with the batch ID and
    skipped if already committed. The first batch overwrites its tables: a stream that has lost its
    checkpoint reprocesses all input and must not double-count it.
    """

    rows: DataFrame
    id: int

    @property
    def is_first(self) -> bool:
        """Whether this is the first batch, which must ignore any existing table state."""
        return self.id == 0

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``table``."""
        if self.is_first:
            table.replace(df, batch_id=self.id)
        elif table.last_batch_id() != self.id:
            table.append(df, batch_id=self.id)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df`` into ``table`` by the table's key."""
        if self.is_first:
            table.replace(df, batch_id=self.id)
        elif table.last_batch_id() != self.id:
            table.upsert(df, batch_id=self.id)

    def merge(self, table: Table, updates_df: DataFrame, combine: Transform) -> None:
        """Merge ``updates_df`` into ``table``. ``combine`` reduces each key's rows to one."""
        if self.is_first:
            self.upsert(table, updates_df)
            return
        with cached(updates_df):
            existing_df = table.read_matching(updates_df, table.key)
            self.upsert(table, combine(updates_df.unionByName(existing_df)))

    def revise(self, table: Table, df: DataFrame, groups_df: DataFrame) -> None:
        """Replace all rows in ``table`` for the groups in ``groups_df`` with ``df``.

        Only the diff is written: inserts, updates and deletes.
        """
        if self.is_first:
            table.replace(df, batch_id=self.id)
        elif table.last_batch_id() != self.id:
            changes_df = diff_rows(
                table.read_matching(groups_df, groups_df.columns), df, table.key
            )
            table.apply(changes_df, batch_id=self.id)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for ``name`` if there is one.

    ``every`` is the processing-time trigger interval, such as "2 hours". If it is None, the query
    processes all available input and then stops.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.progress_folder(name))
        .foreachBatch(lambda df, batch_id: process_batch(MicroBatch(df, batch_id)))
        .trigger(**trigger)
        .start()
    )


def await_queries(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else queries
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
