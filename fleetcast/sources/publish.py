"""Publishing of results to named targets, each replaced as a whole or not at all.

A target is anything that holds one table under a name: a folder, a search index, a key-value store. Tasks stage
their rows where no reader looks; once all have finished, the target switches to them. If a task fails for good, the staged rows are
discarded, the write ends with an error, and the target still holds what it held.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from fleetcast.sources.versions import VersionedTable


class Targets(ABC):
    """Named targets that can be replaced by a table."""

    @abstractmethod
    def replace(self, target: str, rows: DataFrame) -> None:
        """Make ``rows`` the whole content of ``target``; after an error the content is unchanged."""


class TableTargets(Targets):
    """Targets as versioned tables below a folder, on any storage that Spark can write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _table(self, target: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{target}", ["metric"])

    def replace(self, target: str, rows: DataFrame) -> None:
        table = self._table(target)
        metrics = [(r["metric"],) for r in rows.select("metric").distinct().collect()]
        table.replace(rows, metrics, whole=True)

    def read(self, target: str) -> DataFrame:
        return self._table(target).read()


class ClientTargets(Targets):
    """Targets in a store that is reached through a Python client. Subclasses say how to stage, publish and discard.

    Objects travel to the tasks, so they hold addresses and settings, not open connections.
    """

    @abstractmethod
    def stage(self, target: str, attempt: str, rows: Iterator[Row]) -> str:
        """Store the rows of one task out of readers' sight, under a name that no other ``attempt`` uses; return where they are."""

    @abstractmethod
    def publish(self, target: str, staged: list[str]) -> None:
        """Switch readers of ``target`` to the staged rows, at once."""

    @abstractmethod
    def discard(self, target: str, staged: list[str]) -> None:
        """Forget staged rows of a write that failed; rows of tasks that broke off are not listed."""

    def replace(self, target: str, rows: DataFrame) -> None:
        source = type("TargetSource", (_TargetSource,), {"targets": self})
        rows.sparkSession.dataSource.register(source)
        rows.write.format(source.name()).mode("overwrite").option("target", target).save()


@dataclass
class _Staged(WriterCommitMessage):
    place: str


class _TargetWriter(DataSourceWriter):
    def __init__(self, targets: ClientTargets, target: str):
        self.targets, self.target = targets, target

    def write(self, iterator: Iterator[Row]) -> _Staged:
        return _Staged(self.targets.stage(self.target, uuid.uuid4().hex, iterator))

    def commit(self, messages) -> None:
        self.targets.publish(self.target, [m.place for m in messages if m is not None])

    def abort(self, messages) -> None:
        self.targets.discard(self.target, [m.place for m in messages if m is not None])


class _TargetSource(DataSource):
    """Hands a table to the targets that the class was made for."""
    targets: ClientTargets

    @classmethod
    def name(cls) -> str:
        return "fleetcast_target"

    def writer(self, schema, overwrite: bool) -> _TargetWriter:
        return _TargetWriter(self.targets, self.options["target"])
