"""The data mart: one table per entity, optionally seeded from a flat export.

A seeded mart stores only changes on top of the export, so adopting an export copies no data.
"""

from __future__ import annotations

import time
from collections import defaultdict, deque
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsift.model.declarations import Entity
from wardsift.model.entities import MART_TABLES, RETIRED_IDS, SYNC_STATE
from wardsift.operators.joins import join_many_to_one
from wardsift.runtime import folders
from wardsift.runtime.local import create_local_dataframe
from wardsift.runtime.scratch import SizedFrame, scratch_path
from wardsift.sources.export import (
    CONSENT_UNION_TABLE,
    LOOKUP_UNION_TABLE,
    FlatExport,
    UnionTable,
)
from wardsift.sources.table import Table

# Long-running jobs compact a table once it exceeds this many folders. Series tables are read by
# day and are expensive to rewrite, so they have a higher threshold.
MOST_FOLDERS = 32
MAX_SERIES_FOLDERS = 1024

# Retention period: a published version stays readable for this long after it is superseded.
READING_SECONDS = 3600


class Mart:
    """The tables under `root`. Entities in `inherited` are seeded from the flat export at `export`.

    Each read sees the latest committed version at the time of the call.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        export: str | None = None,
        inherited: Collection[Entity] = MART_TABLES,
    ) -> None:
        self.spark = spark
        self.root = root
        self._export = FlatExport(spark, export, inherited) if export else None
        self._published: defaultdict[str, deque[tuple[float, list[str]]]] = defaultdict(
            deque
        )

    @classmethod
    def of_export(cls, spark: SparkSession, export: str) -> Mart:
        """Open a flat export as a read-only mart."""
        return cls(spark, None, export)

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        export: str | None = None,
        inherited: Collection[Entity] = MART_TABLES,
    ) -> Mart:
        """Create a temporary mart in scratch space for dry runs."""
        return cls(spark, scratch_path(spark, "mart"), export, inherited)

    def table(self, entity: Entity) -> Table:
        """Return the table for an entity, even if it has not been written yet."""
        folder = self.root and f"{self.root}/{entity.name}"
        seed = self._export and self._export.rows_of(entity)
        return Table(self.spark, folder, entity, seed)

    def read(self, entity: Entity) -> DataFrame:
        """Read an entity with its declared schema; the result is empty if it was never written."""
        return self.table(entity).read()

    def consents(self) -> DataFrame:
        """Return the union of all consent series, labelled by `series_name`."""
        return self._stacked(CONSENT_UNION_TABLE).rows

    def code_lists(self) -> SizedFrame:
        """Return the union of all lookup tables, labelled by `lookup_name`."""
        return self._stacked(LOOKUP_UNION_TABLE)

    def cursors(self, entities: Sequence[Entity]) -> dict[str, datetime]:
        """Return sync cursors by entity name, omitting entities that have none."""
        names = [entity.name for entity in entities if entity.cursor_column]
        if not names:
            return {}
        return dict(
            self.read(SYNC_STATE)
            .filter(F.col("query_name").isin(names))
            .dropna()
            .collect()
        )

    def move_cursors(self, cursors: Mapping[str, datetime]) -> None:
        """Upsert the given cursors in a single commit, leaving the others unchanged."""
        if not cursors:
            return
        state_table = self.table(SYNC_STATE)
        version = state_table.version()
        unchanged_df = state_table.read().filter(~F.col("query_name").isin(*cursors))
        updates_df = create_local_dataframe(
            self.spark, cursors.items(), SYNC_STATE.schema
        )
        state_table.replace(
            unchanged_df.unionByName(updates_df).coalesce(1), based_on=version
        )

    def sql(
        self, statement: str, entities: Sequence[Entity] = MART_TABLES
    ) -> DataFrame:
        """Register each entity as a temp view under its own name and run a Spark SQL statement."""
        for entity in entities:
            self.read(entity).createOrReplaceTempView(entity.name)
        return self.spark.sql(statement)

    def row_counts(self, entities: Sequence[Entity] = MART_TABLES) -> DataFrame:
        """Return each table's `table_name`, `row_count` and `list_rank` (ranked by name)."""
        count_dfs = [
            self.read(entity).select(
                F.lit(entity.name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.lit(rank).cast("long").alias("list_rank"),
            )
            for rank, entity in enumerate(
                sorted(entities, key=lambda e: e.name), start=1
            )
        ]
        return reduce(DataFrame.union, count_dfs)

    def under_survivors(self, df: DataFrame) -> DataFrame:
        """Remap each `patient_id` retired by a patient merge to its survivor id."""
        retired_ids = self.table(RETIRED_IDS)
        if "patient_id" not in df.columns or not retired_ids.version():
            return df
        id_mapping = retired_ids.read_sized().reduced(
            lambda ids_df: ids_df["patient_id", "survivor_id"]
        )
        joined_df = join_many_to_one(df, id_mapping, ["patient_id"], "left")
        current_id = F.coalesce("survivor_id", "patient_id")
        return joined_df.withColumn("patient_id", current_id).select(df.columns)

    def publish(self, entity: Entity, df: DataFrame) -> None:
        """Overwrite a derived table and delete expired versions written by this instance."""
        table = self.table(entity)
        history = self._published[entity.name]
        version = table.version()
        table.replace(df, version)
        history.append((time.monotonic(), table.paths_written_by(version + 1)))
        while len(history) > 1 and time.monotonic() - history[1][0] >= READING_SECONDS:
            for path in history.popleft()[1]:
                fs, hadoop_path = folders.resolve_hadoop_path(self.spark, path)
                fs.delete(hadoop_path, True)

    def compact_crowded(self, *entities: Entity) -> None:
        """Compact the tables that exceed their folder limit. The calling job should own them."""
        for table in map(self.table, entities):
            max_folders = (
                MAX_SERIES_FOLDERS if table.entity.day_column else MOST_FOLDERS
            )
            if (
                table.version() > max_folders
                and len(table.live_folders()) > max_folders
            ):
                table.compact()

    def superseded_paths(self) -> list[str]:
        """List paths that no current table version uses, for cleanup by a retention policy."""
        names = (
            folders.list_names_descending(self.spark, self.root) if self.root else ()
        )
        tables = [
            Table(self.spark, f"{self.root}/{name}", Entity(name, StructType()))
            for name in names
        ]
        return sorted(path for table in tables for path in table.superseded_paths())

    def _stacked(self, union_table: UnionTable) -> SizedFrame:
        """Union the members written by this mart with the rest, read in one scan of the export."""
        tables = {
            label: self.table(entity) for label, entity in union_table.members.items()
        }
        written = {
            label: table.read_sized()
            for label, table in tables.items()
            if table.version()
        }
        frames = [
            SizedFrame(
                table.rows.withColumn(union_table.label_column, F.lit(label)),
                table.size_bytes,
            )
            for label, table in written.items()
        ]
        exported = self._export and self._export.stacked(union_table, without=written)
        if union_table.others and self.table(union_table.others).version():
            frames.append(self.table(union_table.others).read_sized())
            is_member = F.col(union_table.label_column).isin(*union_table.members)
            exported = exported and exported.reduced(lambda df: df.filter(is_member))
        if exported:
            frames.append(exported)
        if not frames:
            return SizedFrame(
                create_local_dataframe(self.spark, [], union_table.schema), 0
            )
        union_df = reduce(DataFrame.unionByName, [frame.rows for frame in frames])
        return SizedFrame(union_df, sum(frame.size_bytes for frame in frames))
