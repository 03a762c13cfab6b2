"""Versioned job outputs that are replaced atomically and never deleted.

Each write of a table, model or report goes to a new numbered directory and is committed by an empty marker file::

    scores/v000001/          first run
    scores/_v000001.done
    scores/v000002/          interrupted run: no commit marker, so readers ignore it
    scores/v000003/          the current version
    scores/_v000003.done

Readers use the latest committed version. They never see a partial write or a mix of two runs, and a failed
rerun leaves the previous result in place. Only one job may write to a directory at a time.
"""

import hashlib
import json
import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import map_concurrently
from halfstar.sources import files
from halfstar.sources.workspace import RATINGS_CODEC, get_shared_folder

logger = logging.getLogger("halfstar")

_VERSION_PATTERN = re.compile(r"_?v(\d+)")
_COMMIT_MARKER_PATTERN = re.compile(r"_v(\d+)\.(.+)")


class Version(NamedTuple):
    """A committed version directory. The label identifies its contents, such as the micro-batch that wrote it."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionedOutput:
    """The version history of a single output."""

    spark: SparkSession
    folder: str

    def committed(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = filter(
            None,
            map(
                _COMMIT_MARKER_PATTERN.fullmatch,
                files.list_names(self.spark, self.folder),
            ),
        )
        return sorted(self._version(int(marker[1]), marker[2]) for marker in markers)

    def latest(self) -> Version:
        """Return the latest committed version."""
        if not (committed := self.committed()):
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return committed[-1]

    @contextmanager
    def new(self, label: str = "done") -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        existing_versions = filter(
            None, map(_VERSION_PATTERN.match, files.list_names(self.spark, self.folder))
        )
        version = self._version(
            max((int(match[1]) for match in existing_versions), default=0) + 1, label
        )
        yield version
        files.create_file(self.spark, f"{self.folder}/_v{version.number:06d}.{label}")

    def _version(self, number: int, label: str) -> Version:
        return Version(number, label, f"{self.folder}/v{number:06d}")


@dataclass(frozen=True)
class Output:
    """The directory where a job publishes its named tables, models and reports."""

    spark: SparkSession
    folder: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, out_dir: str | None
    ) -> "Output":
        """Create an ``Output`` at ``out_dir``, defaulting to a new job-specific path under the shared directory."""
        folder = str(
            out_dir or f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex[:12]}"
        )
        logger.info("%s writes to %s", job_name, folder)
        return cls(spark, folder)

    def path(self, name: str) -> str:
        """Return the directory of a named output."""
        return f"{self.folder}/{name}"

    def versions(self, name: str) -> VersionedOutput:
        """Return the version history of a named output."""
        return VersionedOutput(self.spark, self.path(name))

    def publish(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` with the path of a new version, commit that version and return its path."""
        with self.versions(name).new() as version:
            write_fn(version.path)
        return version.path

    def current(self, name: str) -> str:
        """Return the path of an output's current version."""
        return self.versions(name).latest().path

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a Parquet table and return a DataFrame that reads it."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )

    def write_together(self, name: str, /, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables atomically as one version, so readers never mix old and new tables."""
        with self.versions(name).new() as version:
            paths = {
                table_name: f"{version.path}/{table_name}" for table_name in tables
            }
            writers = {
                table_name: df.write.option("compression", RATINGS_CODEC)
                for table_name, df in tables.items()
            }
            map_concurrently(
                self.spark,
                lambda table_name: writers[table_name].parquet(paths[table_name]),
                tables,
            )
        return [
            self.spark.read.schema(df.schema).parquet(paths[table_name])
            for table_name, df in tables.items()
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.spark.read.parquet(self.current(name))

    def read_together(self, name: str, *table_names: str) -> list[DataFrame]:
        """Read tables written by ``write_together``, all from the current version."""
        folder = self.current(name)
        return [
            self.spark.read.parquet(f"{folder}/{table_name}")
            for table_name in table_names
        ]

    def report(self, name: str, /, **metrics: Any) -> None:
        """Log metrics and publish them as a JSON report."""
        logger.info("%s: %s", name, metrics)
        self.publish(
            name,
            lambda path: files.write_json(self.spark, f"{path}/report.json", metrics),
        )

    def read_report(self, name: str) -> dict[str, Any]:
        """Read the metrics from the current version of a report."""
        return files.read_json(self.spark, f"{self.current(name)}/report.json")

    def run_stage(
        self, name: str, inputs: object, stage_fn: Callable[[], object]
    ) -> None:
        """Run a job stage, skipping it if its last run completed with the same JSON-serializable ``inputs``."""
        fingerprint = hashlib.sha256(json.dumps(inputs).encode()).hexdigest()[:16]
        runs = self.versions(f"_stages/{name}")
        if [version.label for version in runs.committed()[-1:]] == [fingerprint]:
            logger.info("stage %s is already finished", name)
            return
        with runs.new("started"):
            logger.info("stage %s starts", name)
        with runs.new(fingerprint):
            stage_fn()
