"""Apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starkiln.sources.compaction import compact
from starkiln.sources.scratch import scratch_scope
from starkiln.sources.warehouse import Table, Warehouse

# Keyword arguments for DataStreamWriter.trigger. The default processes all available data and then stops.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Spark retries it after a crash, so each write also commits ``receipt`` to stay idempotent."""

    stream: str
    query_id: str
    number: int
    rows: DataFrame

    @property
    def receipt(self) -> dict[str, list]:
        return {f"stream_{self.stream}": [self.query_id, self.number]}

    def is_new_to(self, table: Table) -> bool:
        """Return whether the table has yet to commit this batch. Raise on a lost checkpoint to avoid duplicating rows."""
        (metadata_key,) = self.receipt
        query_id, last_batch_id = table.version().notes.get(
            metadata_key, [self.query_id, -1]
        )
        if query_id != self.query_id:
            raise RuntimeError(
                f"{table.name} was filled by stream {self.stream} under another checkpoint"
            )
        return last_batch_id < self.number

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table unless it has already committed this batch."""
        if self.is_new_to(table):
            table.append(rows, **self.receipt)


def start_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[MicroBatch], None],
    trigger: Trigger,
    tables_to_compact: Sequence[Table] = (),
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from the checkpoint for ``name``.

    ``tables_to_compact`` are the tables the query appends to. They are compacted whenever they have too many folders.
    """

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            process_batch(MicroBatch(name, query_id, batch_id, rows))
        for table in tables_to_compact:
            compact(table)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")
