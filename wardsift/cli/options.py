"""Shared CLI options and the objects built from them."""

from argparse import ArgumentParser, Namespace
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardsift.model.declarations import SourceTable
from wardsift.model.source import EDIT_EVENTS
from wardsift.plans.sync.run import ORPHAN_POLICIES, Sync
from wardsift.runtime import folders
from wardsift.sources.database import DatabaseWarehouse
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import FILES_PER_BATCH, ParquetWarehouse, Warehouse

_OPTIONS = {
    "source": {
        "--source": dict(
            help="a folder of NAME.parquet source tables, or a jdbc: address"
        ),
        "--jdbc-options": dict(
            type=Path, help="a file of NAME=VALUE lines, such as the password"
        ),
        "--jdbc-connections": dict(
            type=int, default=8, help="parallel connections per read"
        ),
        "--statement": dict(
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "SQL"),
            help="the query that gives a database's rows the name and columns of a source table",
        ),
    },
    "stream": {
        "--files-per-batch": dict(
            type=int,
            default=FILES_PER_BATCH,
            help="a larger backlog takes several batches",
        ),
    },
    "mart": {
        "--mart": dict(help="the folder of the mart"),
        "--from-export": dict(
            help="a flat export from which the mart continues; never written"
        ),
    },
    "edits": {
        "--edits": dict(
            help="the folder of edit_events.parquet (default: the source's)"
        ),
    },
    "sync": {
        "--on-orphan": dict(
            choices=ORPHAN_POLICIES,
            default="fail",
            help="what a row with an unknown code leads to",
        ),
        "--backfill": dict(
            action="store_true", help="load the whole history of new members"
        ),
        "--reread": dict(
            action="store_true", help="ignore the cursors to recover late rows"
        ),
        "--skip-failed-criteria": dict(
            action="store_true", help="go on without a criterion whose source fails"
        ),
    },
    "run_at": {
        "--run-at": dict(
            type=datetime.fromisoformat, help="the run's local time (default: now)"
        ),
    },
    "day": {
        "--day": dict(
            type=date.fromisoformat, help="the day for ages (default: today)"
        ),
    },
    "output": {
        "--output": dict(
            help="a new folder for the whole result (default: show the first rows)"
        ),
    },
}


class UsageError(ValueError):
    """A command is missing a required option."""


def add_options(parser: ArgumentParser, *groups: str) -> None:
    """Add the given groups of shared options to a command's parser."""
    for group in groups:
        for flag, kwargs in _OPTIONS[group].items():
            parser.add_argument(flag, **kwargs)


@dataclass
class Invocation:
    """Context for a single command invocation. Dependencies are initialized lazily."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def source(self) -> Warehouse:
        """The source system."""
        if not self.options.source:
            raise UsageError("--source is needed")
        if not self.options.source.startswith("jdbc:"):
            return ParquetWarehouse(self.spark, self.options.source)
        text = (
            self.options.jdbc_options.read_text("utf-8")
            if self.options.jdbc_options
            else ""
        )
        settings = dict(line.split("=", 1) for line in text.splitlines() if "=" in line)
        settings["url"] = self.options.source
        statements = dict(self.options.statement)
        return DatabaseWarehouse(
            self.spark, settings, statements, self.options.jdbc_connections
        )

    @cached_property
    def feed(self) -> ParquetWarehouse:
        """The source system for streaming commands, which must be a Parquet folder."""
        if not isinstance(self.source, ParquetWarehouse):
            raise UsageError("a folder is needed here, not a database")
        return self.source

    @cached_property
    def edit_log(self) -> ParquetWarehouse:
        """The Parquet warehouse containing the edit log."""
        return (
            ParquetWarehouse(self.spark, self.options.edits)
            if self.options.edits
            else self.feed
        )

    @cached_property
    def has_edit_log(self) -> bool:
        """Whether `--edits` is set or the source folder contains a non-empty edit log."""
        if self.options.edits:
            return True
        if not (self.options.source and isinstance(self.source, ParquetWarehouse)):
            return False
        log_path = f"{self.options.source}/{EDIT_EVENTS.name}.parquet"
        return (
            folders.exists(self.spark, log_path)
            and folders.size_bytes(self.spark, log_path) > 0
        )

    @cached_property
    def edits(self) -> DataFrame:
        """All events in the edit log."""
        return self.edit_log.read(EDIT_EVENTS)

    @cached_property
    def mart(self) -> Mart:
        """The data mart; read-only if only `--from-export` is set."""
        if not (self.options.mart or self.options.from_export):
            raise UsageError("--mart is needed")
        return Mart(self.spark, self.options.mart, self.options.from_export)

    @cached_property
    def sync(self) -> Sync:
        """The source-to-mart sync job."""
        return Sync(
            self.source,
            self.mart,
            on_orphan=self.options.on_orphan,
            backfill=self.options.backfill,
            reread=self.options.reread,
            skip_failed_criteria=self.options.skip_failed_criteria,
        )

    @property
    def run_at(self) -> datetime:
        """The timestamp of this run."""
        return self.options.run_at or datetime.now()

    @property
    def day(self) -> date:
        """The as-of date for age calculations."""
        return self.options.day or date.today()

    def stream(self, table: SourceTable) -> DataFrame:
        """Read the edit log or a source table as a streaming DataFrame."""
        warehouse = self.edit_log if table == EDIT_EVENTS else self.feed
        return warehouse.stream(table, self.options.files_per_batch)

    def deliver(self, result: DataFrame) -> None:
        """Write a result to the output folder, which must not exist yet, or show its first rows."""
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=40)
