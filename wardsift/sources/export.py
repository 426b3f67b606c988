"""Reader for an existing mart exported as a single folder of Parquet tables.

Tables are named `mart_NAME.parquet`, except `sync_state.parquet`. The consent series share one
table and the lookup tables share another. An export is read-only and assumed to be immutable.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardsift.model.declarations import TEXT, Entity
from wardsift.model.entities import (
    CONSENT_ENTITIES,
    LOOKUP_TABLES,
    MART_TABLES,
    OTHER_CONSENTS,
    SYNC_STATE,
)
from wardsift.operators.joins import fits_broadcast
from wardsift.runtime import folders
from wardsift.runtime.scratch import SizedFrame, estimate_broadcast_size


@dataclass(frozen=True)
class UnionTable:
    """A union of same-schema entities with a label column; `others` covers unlisted labels."""

    table_name: str
    label_column: str
    members: Mapping[str, Entity]
    others: Entity | None = None

    @property
    def schema(self) -> StructType:
        """The label column followed by the members' shared columns."""
        member = next(iter(self.members.values()))
        return StructType([StructField(self.label_column, TEXT), *member.schema])


CONSENT_UNION_TABLE = UnionTable(
    "mart_consent",
    "series_name",
    {series.name: series for series in CONSENT_ENTITIES},
    OTHER_CONSENTS,
)
LOOKUP_UNION_TABLE = UnionTable(
    "mart_lookup", "lookup_name", {lookup.list_name: lookup for lookup in LOOKUP_TABLES}
)


class FlatExport:
    """Reads `entities` from an export folder. A missing table is treated as never written."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entities: Collection[Entity] = MART_TABLES,
    ) -> None:
        if not folders.exists(spark, folder):
            raise FileNotFoundError(f"no mart export at {folder}")
        self._spark = spark
        self._folder = folder
        self._wanted = {entity.name for entity in entities}
        self._opened: dict[str, SizedFrame] = {}

    def rows_of(self, entity: Entity) -> SizedFrame | None:
        """Return an entity's rows in its declared schema, or None if it is excluded or missing."""
        if entity is CONSENT_UNION_TABLE.others:
            return self.stacked(
                CONSENT_UNION_TABLE, without=CONSENT_UNION_TABLE.members
            )
        if entity.name not in self._wanted:
            return None
        for union_table in (CONSENT_UNION_TABLE, LOOKUP_UNION_TABLE):
            for label, member in union_table.members.items():
                if member.name == entity.name:
                    return self._member(union_table, label)
        table_name = (
            entity.name if entity.name == SYNC_STATE.name else f"mart_{entity.name}"
        )
        return self._open(table_name, entity.schema)

    def stacked(
        self, union_table: UnionTable, without: Collection[str]
    ) -> SizedFrame | None:
        """Read a union table's labelled rows in one scan, excluding the labels in `without`."""
        unselected = [
            label
            for label, member in union_table.members.items()
            if member.name not in self._wanted
        ]
        table = self._open(union_table.table_name, union_table.schema)
        is_excluded = F.col(union_table.label_column).isin(*without, *unselected)
        return table and table.reduced(lambda df: df.filter(~is_excluded))

    def _member(self, union_table: UnionTable, label: str) -> SizedFrame | None:
        table = self._open(union_table.table_name, union_table.schema)
        has_label = F.col(union_table.label_column) == label
        return table and table.reduced(
            lambda df: df.filter(has_label).drop(union_table.label_column)
        )

    def _open(self, table_name: str, schema: StructType) -> SizedFrame | None:
        path = f"{self._folder}/{table_name}.parquet"
        if table_name not in self._opened and folders.exists(self._spark, path):
            df = self._spark.read.schema(schema).parquet(path)
            table = SizedFrame(df, folders.size_bytes(self._spark, path))
            if fits_broadcast(table):
                row_count = folders.count_parquet_rows(self._spark, path)
                table = SizedFrame(
                    df, estimate_broadcast_size(self._spark, path, row_count)
                )
            self._opened[table_name] = table
        return self._opened.get(table_name)
