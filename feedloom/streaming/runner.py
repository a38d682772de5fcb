"""Configure and start streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedloom.functions.times import SECOND
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import Feed, Feeds

FIVE_MINUTES = timedelta(minutes=5)


@dataclass(frozen=True)
class Streams:
    """Source, sink and trigger configuration for streaming queries.

    If `every` is None, a query processes all available data and stops. In both modes it
    checkpoints to the warehouse and resumes from that checkpoint on restart.
    """

    feeds: Feeds
    warehouse: Warehouse
    every: timedelta | None = FIVE_MINUTES
    max_bytes_per_batch: int | None = None

    def source(self, feed: Feed) -> DataFrame:
        """Return a streaming DataFrame over the feed's incoming files."""
        return self.feeds.stream(feed, self.max_bytes_per_batch)

    def writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with the configured trigger that checkpoints under `name`."""
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.warehouse.path}/progress/{name}"
        )
        if self.every is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.every // SECOND} seconds")

    def start(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` on each micro-batch of `df`.

        `process_batch` must be idempotent, because a batch can be replayed after a restart.
        """
        return (
            self.writer(name, df)
            .foreachBatch(lambda batch, _: process_batch(batch))
            .start()
        )
