"""Base class and helpers for streaming jobs: checkpoints, triggers, state stores and micro-batch handling."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.validity import IS_VALID
from halfstar.operators.copies import deduplicate_locally
from halfstar.session import is_local
from halfstar.sources.outputs import Output

Trigger = Mapping[str, Any]

AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# Unbounded per-event state outgrows the heap, so use RocksDB unless the session configures another provider.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoints in ``out``.

    ``trigger`` holds the keyword arguments for ``DataStreamWriter.trigger``. By default the job processes all
    available data and stops; ``{"processingTime": "1 minute"}`` keeps it running.
    """

    def __init__(self, out: Output, trigger: Trigger = AVAILABLE_NOW_TRIGGER) -> None:
        self.out, self.trigger = out, trigger

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the queries, resuming from existing checkpoints."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all committed batches."""

    def run(self, *streams: DataFrame) -> None:
        """Start the queries and block until they terminate. If one fails, the others are stopped."""
        queries = self.start(*streams)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def _for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**self.trigger)
        )
        with _apply_state_store_defaults(stream_df.sparkSession):
            return writer.start(
                checkpointLocation=self.out.path(f"_checkpoints/{name}")
            )


def deduplicate_events(feed_df: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. IDs stay in state indefinitely because a duplicate can arrive at any time."""
    return deduplicate_locally(feed_df, "event_id").dropDuplicates(["event_id"])


def deduplicate_valid_events(feed_df: DataFrame) -> DataFrame:
    """Drop invalid events and deduplicate the rest."""
    return deduplicate_events(feed_df.filter(IS_VALID))


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a micro-batch so the stream's state is updated once, whether the batch is reused or never read."""
    batch.persist().count()
    try:
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    defaults = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 state stores would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
