"""Types for declaring source tables, cohort criteria and mart tables.

Predicates are Spark SQL strings, so declarations do not need a SparkSession. Predicates on database
sources are also pushed down, and must be standard SQL except for `TIMESTAMP_NTZ` literals.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardsift.errors import EntityDefinitionError

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

CONFLICT_MODES = ("ignore", "update")


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class SourceTable:
    """A table in the source system.

    `arrival_column` is a sequence number that orders rows by arrival. It is never null, and only
    duplicate rows share a value.
    """

    name: str
    schema: StructType = field(repr=False)
    arrival_column: str = "src_seq"


@dataclass(frozen=True)
class Selection:
    """A source table filtered by a SQL predicate."""

    table: SourceTable
    where: str = "1 = 1"


@dataclass(frozen=True)
class Criterion:
    """A cohort criterion: the patient has at least one row in `table` matching `where`."""

    name: str
    table: SourceTable
    where: str


@dataclass(frozen=True)
class ForeignKey:
    """A column whose values must match a key in `parent`; nullable unless `required`."""

    column: str
    parent: Entity
    required: bool = False


@dataclass(frozen=True, eq=False)
class Entity:
    """A mart table and, if it has a source, its sync configuration.

    Attributes:
        schema: The target schema. Columns missing from the source are stored as null.
        key: The natural key, compared with null-safe equality. If empty, every row is appended.
        source: The source rows to fetch, or None for a table that is only written locally.
        renames: Mapping of source column names to target column names.
        defaults: Fill values for nulls, keyed by column.
        id_column: A surrogate key column that the sync fills with unique, increasing ids.
        cursor_column: The timestamp column for incremental loads; None re-reads all rows.
        days_per_partition: Days per time series partition; larger values suit sparse series.
        on_conflict: "ignore" keeps the first row per key; "update" upserts the latest.
    """

    name: str
    schema: StructType = field(repr=False)
    key: tuple[str, ...] = ()
    source: Selection | None = None
    renames: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str | float] = field(default_factory=dict)
    id_column: str | None = None
    cursor_column: str | None = None
    days_per_partition: int = 1
    on_conflict: str = "ignore"
    foreign_keys: tuple[ForeignKey, ...] = field(default=(), repr=False)

    def __post_init__(self) -> None:
        if self.on_conflict not in CONFLICT_MODES:
            raise EntityDefinitionError(
                f"{self.name}: unknown conflict mode {self.on_conflict!r}"
            )
        if self.on_conflict == "update" and not self.key:
            raise EntityDefinitionError(
                f"{self.name}: conflict mode 'update' needs a unique key"
            )
        referenced = {
            *self.key,
            self.id_column,
            self.cursor_column,
            *self.renames.values(),
        }
        referenced.update(
            self.defaults, (foreign_key.column for foreign_key in self.foreign_keys)
        )
        if undeclared := referenced - {None, *self.schema.names}:
            raise EntityDefinitionError(
                f"{self.name}: undeclared columns {sorted(undeclared)}"
            )
        if any(len(foreign_key.parent.key) != 1 for foreign_key in self.foreign_keys):
            raise EntityDefinitionError(
                f"{self.name}: a parent's key must be a single column"
            )
        if (
            self.source
            and self.cursor_column
            and self.source_type(self.cursor_column) != TIMESTAMP_NTZ
        ):
            raise EntityDefinitionError(
                f"{self.name}: the cursor must be a time column of the source"
            )

    @property
    def selection(self) -> Selection:
        """The source selection to fetch. Raises `EntityDefinitionError` if there is none."""
        if self.source is None:
            raise EntityDefinitionError(f"{self.name} has no source to fetch from")
        return self.source

    @property
    def arrival(self) -> str:
        """The source column that orders rows with the same key by arrival."""
        return self.selection.table.arrival_column

    @property
    def fetched_schema(self) -> StructType:
        """The target schema without the surrogate key, which is assigned on write."""
        return StructType(
            [column for column in self.schema if column.name != self.id_column]
        )

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a stored row."""
        return (self.id_column,) if self.id_column else self.key

    @property
    def day_column(self) -> str | None:
        """The timestamp column that partitions a series by day; immutable as part of the key."""
        return self.cursor_column if self.cursor_column in self.key else None

    def source_name(self, column: str) -> str:
        """Return the source name of a target column."""
        return next((old for old, new in self.renames.items() if new == column), column)

    def source_type(self, column: str) -> DataType | None:
        """Return the source data type of a target column, or None if it is not in the source."""
        schema = self.selection.table.schema
        name = self.source_name(column)
        return schema[name].dataType if name in schema.names else None


@dataclass(frozen=True, eq=False)
class Lookup(Entity):
    """A lookup table loaded during setup, either from its source or from `fixed_codes`."""

    schema: StructType = field(
        default=columns(lookup_code=BIGINT, code_text=TEXT), repr=False
    )
    key: tuple[str, ...] = ("lookup_code",)
    on_conflict: str = "update"
    fixed_codes: Mapping[int, str] = field(default_factory=dict)

    @property
    def list_name(self) -> str:
        """The lookup table's short name, used in reports and exports."""
        return self.name.removesuffix("_master")
