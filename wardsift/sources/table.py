"""A versioned Parquet table with atomic commits.

Each write goes to its own folder and becomes visible only once a manifest in `_commits` lists it.
Manifests are named by version alone, so only one of two concurrent writers can commit. Nothing is
deleted: an interrupted write leaves an orphaned folder, and active readers keep their snapshot.
"""

import json
from collections.abc import Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsift.errors import ConcurrentWriteError
from wardsift.functions.times import day_literals, is_on_days, period_start
from wardsift.model.declarations import DATE, TEXT, Entity, columns
from wardsift.operators.dedupe import last_per_key
from wardsift.operators.joins import join_null_safe, join_many_to_one
from wardsift.runtime import folders
from wardsift.runtime.local import create_local_dataframe
from wardsift.runtime.scratch import SizedFrame, estimate_broadcast_size, write_observed
from wardsift.runtime.session import shuffle_partitions

_ID_BITS_PER_FILE = 22

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Manifest(NamedTuple):
    """The contents of a table version: an optional seed, append folders and upsert folders."""

    on_seed: bool
    appended: Sequence[str] = ()
    upserted: Sequence[str] = ()
    size_bytes: int = 0
    greatest_id: int | None = None


@dataclass(frozen=True)
class Table:
    """An entity's committed writes under `folder`, layered on top of optional `seed` data.

    A table without a folder is read-only and exposes only its seed. Every write returns its row
    count. For optimistic concurrency control, pass the version that was read as `based_on`; the
    write then fails if the table has changed since.
    """

    spark: SparkSession
    folder: str | None
    entity: Entity
    seed: SizedFrame | None = None

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        for name in (
            folders.list_names_descending(self.spark, self._commits)
            if self.folder
            else ()
        ):
            if name.isdigit():
                return int(name)
            if "-" in name:
                raise RuntimeError(
                    f"{self.folder} is from wardsift 0.1; continue from an export"
                )
        return 0

    def exists(self) -> bool:
        """Return whether the table has a seed or at least one commit."""
        return self.seed is not None or self.version() > 0

    def read(
        self,
        *,
        days: Collection[date | None] | None = None,
        among: SizedFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot; a table that was never written is empty.

        `days` prunes a series' partitions, so only matching ones are listed and scanned. `among`
        holds distinct key values and filters to those keys with a semi join before any shuffle.
        """
        return self._rows(self._marker(self.version()), days, among)

    def read_version(self, version: int) -> DataFrame:
        """Read the table as of the given version."""
        return self._rows(self._marker(version))

    def read_sized(self) -> SizedFrame:
        """Read the current snapshot along with the size of its underlying files."""
        manifest = self._marker(self.version())
        df = self._rows(manifest)
        return SizedFrame(
            df, manifest.size_bytes + (self.seed.size_bytes if manifest.on_seed else 0)
        )

    def greatest_id(self) -> int:
        """Return the maximum row id the table has ever held, or 0. Only a seed needs a scan."""
        return self._greatest_id(self._marker(self.version()))

    def append(self, df: DataFrame, based_on: int | None = None) -> int:
        """Append `df` to the table."""
        return self._commit(df, based_on, "appended")

    def upsert(self, df: DataFrame, based_on: int | None = None) -> int:
        """Upsert `df` using merge-on-read. It must be unique on the entity's identity columns."""
        if not self.entity.identity:
            raise ValueError(f"{self.entity.name} has no identity columns to upsert by")
        return self._commit(df, based_on, "upserted")

    def replace(self, df: DataFrame, based_on: int | None = None) -> int:
        """Overwrite the table with `df`, which may be derived from this table."""
        return self._commit(df, based_on, "appended", alone=True)

    def compact(self) -> None:
        """Rewrite the table, seed included, as one folder that any Parquet reader can open."""
        manifest = self._marker(version := self.version())
        if manifest.on_seed or manifest.upserted or len(manifest.appended) > 1:
            self.replace(self._rows(manifest), version)

    def live_folders(self) -> list[str]:
        """List the current version's data folders, oldest first; `replace` leaves exactly one."""
        manifest = self._marker(self.version())
        return [
            f"{self.folder}/{name}"
            for name in sorted([*manifest.appended, *manifest.upserted])
        ]

    def paths_written_by(self, version: int) -> list[str]:
        """Return the paths of the data folder and manifest added by a commit."""
        manifest = self._marker(version)
        latest_folder = max([*manifest.appended, *manifest.upserted])
        return [f"{self.folder}/{latest_folder}", self._marker_path(version)]

    def superseded_paths(self) -> list[str]:
        """List folders and manifests no longer referenced, for cleanup by a retention policy."""
        version = self.version()
        live_paths = self.live_folders()
        manifest_names = folders.list_names_descending(self.spark, self._commits)
        folder_names = folders.list_names_descending(self.spark, self.folder)
        candidates = {
            f"{self._commits}/{name}"
            for name in manifest_names
            if name < _format_version(version)
        }
        pending_prefix = f"commit={_format_version(version + 1)}"
        candidates |= {
            f"{self.folder}/{name}"
            for name in folder_names
            if "commit=" < name < pending_prefix
        }
        return sorted(candidates.difference(live_paths))

    @property
    def _commits(self) -> str:
        return f"{self.folder}/_commits"

    @cached_property
    def _greatest_seed_id(self) -> int:
        if self.seed is None:
            return 0
        return self.seed.rows.agg(F.max(self.entity.id_column)).first()[0] or 0

    def _greatest_id(self, manifest: _Manifest) -> int:
        return (
            self._greatest_seed_id
            if manifest.greatest_id is None
            else manifest.greatest_id
        )

    def _marker(self, version: int) -> _Manifest:
        if not version:
            return _Manifest(on_seed=self.seed is not None)
        return _Manifest(
            **json.loads(folders.read_marker(self.spark, self._marker_path(version)))
        )

    def _marker_path(self, version: int) -> str:
        return f"{self._commits}/{_format_version(version)}"

    def _rows(
        self,
        manifest: _Manifest,
        days: Collection[date | None] | None = None,
        among: SizedFrame | None = None,
    ) -> DataFrame:
        entity = self.entity
        if manifest.on_seed and self.seed is None:
            raise FileNotFoundError(
                f"{self.folder} continues from an export that was not given"
            )

        def apply_filters(df: DataFrame) -> DataFrame:
            if days is not None:
                df = df.filter(self._on_days(days))
            return (
                join_many_to_one(df, among, among.rows.columns, "left_semi")
                if among
                else df
            )

        dfs = (
            [apply_filters(self._with_day(self.seed.rows))] if manifest.on_seed else []
        )
        if manifest.appended:
            dfs.append(apply_filters(self._scan(manifest.appended, days)))
        if manifest.upserted:
            upserts_df = apply_filters(self._scan(manifest.upserted, days))
            upsert_keys_df = upserts_df.select(*entity.identity)
            dfs = [
                join_null_safe(df, upsert_keys_df, entity.identity, "left_anti")
                for df in dfs
            ]
            if len(manifest.upserted) > 1:
                upserts_df = last_per_key(upserts_df, entity.identity, "commit")
            dfs.append(upserts_df)
        if not dfs:
            return create_local_dataframe(self.spark, [], entity.schema)
        return reduce(DataFrame.union, [df.select(entity.schema.names) for df in dfs])

    def _scan(
        self, folder_names: Sequence[str], days: Collection[date | None] | None
    ) -> DataFrame:
        """Scan only the paths for `days`, since Spark lists all files before partition pruning."""
        schema = StructType(
            [*self.entity.schema, *columns(commit=TEXT, stored_day=DATE)]
        )
        if days is None:
            paths = [f"{self.folder}/{name}" for name in folder_names]
        else:
            partitions = [
                *map(str, self._period_starts(days)),
                *[_NULL_PARTITION] * (None in days),
            ]
            pattern = f"{self.folder}/{_build_brace_glob(folder_names)}/stored_day={_build_brace_glob(partitions)}"
            paths = folders.glob_paths(self.spark, pattern)
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )

    def _period_starts(self, days: Collection[date | None]) -> set[date]:
        period = timedelta(self.entity.days_per_partition)
        return {day - (day - date.min) % period for day in days if day}

    def _with_day(self, df: DataFrame) -> DataFrame:
        time_column = self.entity.day_column
        period_days = self.entity.days_per_partition
        return (
            df.withColumn("stored_day", period_start(F.col(time_column), period_days))
            if time_column
            else df
        )

    def _on_days(self, days: Collection[date | None]) -> Column:
        """Build a row filter for `days`, including a predicate for partition pruning."""
        period_starts = day_literals(self._period_starts(days))
        partition = F.col("stored_day")
        partition_filter = F.array_contains(
            period_starts, partition
        ) | partition.isNull() & F.lit(None in days)
        return partition_filter & is_on_days(F.col(self.entity.day_column), days)

    def _commit(
        self, df: DataFrame, based_on: int | None, kind: str, *, alone: bool = False
    ) -> int:
        if self.folder is None:
            raise PermissionError("this table was opened for reading only")
        version = self.version() if based_on is None else based_on
        folder_name = f"commit={_format_version(version + 1)}-{uuid4().hex}"
        data_path = f"{self.folder}/{folder_name}"
        row_count, max_id = self._write(df, data_path)
        if not (row_count or alone):
            return 0
        if not row_count and self.entity.day_column:
            # An empty partitioned write creates no files; add one so other readers get the schema.
            create_local_dataframe(self.spark, [], self.entity.schema).write.mode(
                "append"
            ).parquet(data_path)

        previous = self._marker(version)
        if self.entity.id_column:
            max_id = max(self._greatest_id(previous), max_id or 0)
        base = (
            previous
            if previous.size_bytes and not alone
            else _Manifest(previous.on_seed and not alone)
        )
        size_bytes = base.size_bytes + (
            estimate_broadcast_size(self.spark, data_path, row_count)
            if row_count
            else 0
        )
        updated_folders = {kind: [*getattr(base, kind), folder_name]}
        manifest = base._replace(
            **updated_folders, size_bytes=size_bytes, greatest_id=max_id
        )
        # Recheck the version: a retention policy may have removed a concurrent writer's manifest.
        if self.version() == version:
            with suppress(FileExistsError):
                manifest_json = json.dumps(manifest._asdict())
                folders.create_marker(
                    self.spark, self._marker_path(version + 1), manifest_json
                )
                return row_count
        raise ConcurrentWriteError(f"{self.folder} was changed by another job")

    def _write(self, df: DataFrame, path: str) -> tuple[int, int | None]:
        """Write `df` to a new folder and return its row count and maximum id."""
        entity, partition_by = self.entity, ()
        df = self._with_day(df.select(entity.schema.names).to(entity.schema))
        if entity.day_column:
            df = self._dealt_by_day(df)
            partition_by = ("stored_day",)
        max_id_expr = F.max(entity.id_column or F.lit(0))
        row_count, metrics = write_observed(
            df, path, *partition_by, greatest_id=max_id_expr
        )
        return row_count, metrics["greatest_id"]

    def _dealt_by_day(self, df: DataFrame) -> DataFrame:
        """Repartition to one file per `stored_day`; split large ones, by id range if ids exist."""
        if not self.entity.id_column:
            return df.hint("rebalance", F.col("stored_day"))
        id_bucket = F.shiftright(self.entity.id_column, _ID_BITS_PER_FILE)
        return df.repartition(shuffle_partitions(self.spark), "stored_day", id_bucket)


def _build_brace_glob(names: Sequence[str]) -> str:
    return "{" + ",".join(names) + "}"


def _format_version(version: int) -> str:
    return f"{version:012d}"
