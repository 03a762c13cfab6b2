"""Collect shuffle row and byte metrics from Spark's event log."""

import json
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from statistics import median

from pyspark.sql import SparkSession

# Stop AQE from coalescing or splitting partitions, so that only the library's own partitioning can balance tasks.
_DISABLE_AQE_REBALANCING_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@dataclass
class ShuffleMetrics:
    """Shuffle rows read per task, grouped by stage, and total shuffle bytes written."""

    rows_read: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))
    shuffled_bytes: int = 0

    @property
    def shuffled_rows(self) -> int:
        """Total shuffle rows read across all tasks."""
        return sum(map(sum, self.rows_read.values()))

    def worst_skew(self, min_rows: int) -> float:
        """Return the highest max-to-median ratio of rows per task among stages that read at least `min_rows` rows."""
        return max(
            max(counts) / max(median(counts), 1)
            for counts in self.rows_read.values()
            if sum(counts) >= min_rows
        )


@contextmanager
def watched_tasks(spark: SparkSession, n_tasks: int = 12) -> Iterator[ShuffleMetrics]:
    """Record shuffle metrics for jobs run inside the context. The metrics are only populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ShuffleMetrics()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    settings = _DISABLE_AQE_REBALANCING_SETTINGS | {
        "spark.sql.shuffle.partitions": str(n_tasks)
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    with tempfile.TemporaryDirectory() as log_dir:
        uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), uri, log_conf
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield metrics
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)
            context.listenerBus().waitUntilEmpty(60_000)
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                metrics.rows_read[event["Stage ID"]].append(
                    task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                )
                metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
