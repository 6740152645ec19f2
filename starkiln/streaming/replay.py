"""Replay stored data through a streaming job in several deliveries, to backfill its tables or test restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starkiln.sources.csv_feed import stream_lines
from starkiln.sources.files import Location
from starkiln.sources.line_archive import restore_files
from starkiln.sources.scratch import scratch_path
from starkiln.sources.warehouse import COMPRESSION

DEFAULT_DELIVERIES = 3


class Replay:
    """A temporary copy of a dataset, moved incrementally into a watched folder that ``stream`` reads."""

    stream: DataFrame

    def __init__(self, spark: SparkSession):
        root = Location(spark, scratch_path(spark, "replay"))
        self._waiting = root / "waiting"
        self._inbox = root / "inbox"
        self._inbox.make_folder()

    @classmethod
    def of_rows(cls, df: DataFrame, deliveries: int = DEFAULT_DELIVERIES) -> "Replay":
        """Split rows round-robin, so that each delivery spans the whole table and related rows arrive separately."""
        replay = cls(df.sparkSession)
        assigned_df = df.withColumn(
            "delivery", F.monotonically_increasing_id() % deliveries
        )
        assigned_df.write.partitionBy("delivery").parquet(
            replay._waiting.path, compression=COMPRESSION
        )
        reader = df.sparkSession.readStream.schema(df.schema)
        replay.stream = reader.parquet(replay._inbox.path, recursiveFileLookup=True)
        return replay

    @classmethod
    def of_files(cls, archive_df: DataFrame, feed: str) -> "Replay":
        """Replay one feed's CSV files from a line archive, without splitting files across deliveries."""
        replay = cls(archive_df.sparkSession)
        restore_files(archive_df, replay._waiting.path, [feed])
        replay._waiting /= feed
        replay.stream = stream_lines(archive_df.sparkSession, replay._inbox.path)
        return replay

    def deliver(self, remaining_deliveries: int) -> None:
        """Move one delivery's share of the pending files into the watched folder."""
        for name in self._waiting.names("[!_.]*")[::remaining_deliveries]:
            (self._waiting / name).move_to(self._inbox / name)


def run_replay(
    start_query: Callable[..., StreamingQuery],
    *replays: Replay,
    deliveries: int = DEFAULT_DELIVERIES
) -> None:
    """After each delivery, start the query on the replay streams and wait for it to catch up and terminate."""
    for remaining_deliveries in range(deliveries, 0, -1):
        for replay in replays:
            replay.deliver(remaining_deliveries)
        start_query(*[replay.stream for replay in replays]).awaitTermination()
