"""Validate the foreign keys of extracted rows and quarantine the rows that violate them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wardsift.model.declarations import TEXT, Entity, ForeignKey, Lookup, columns
from wardsift.operators.joins import with_exists_flag
from wardsift.plans.sync.extract import Batch
from wardsift.runtime.scratch import SizedFrame, materialize
from wardsift.sources.mart import Mart

_REASON_SCHEMA = columns(column=TEXT, parent=TEXT, value=TEXT)


class OrphanRowsError(RuntimeError):
    """Raised when a strict sync finds orphan rows. Nothing is written for the failing entity."""

    def __init__(
        self, entity: Entity, orphan_rows: int, violations: Sequence[str]
    ) -> None:
        super().__init__(
            f"{entity.name} has {orphan_rows} orphan rows: {'; '.join(violations)}"
        )
        self.entity = entity
        self.orphan_rows = orphan_rows


@dataclass(frozen=True)
class ValidatedBatch:
    """A batch whose `rows` include `is_orphan` and one `reasons` entry per violated foreign key."""

    batch: Batch
    rows: DataFrame

    @property
    def accepted(self) -> Batch:
        """The batch without orphan rows. Its statistics still describe the full batch."""
        valid_df = self.rows.filter("NOT is_orphan").drop("is_orphan", "reasons")
        return replace(
            self.batch, staged=SizedFrame(valid_df, self.batch.staged.size_bytes)
        )

    @property
    def rejected(self) -> DataFrame:
        """The full source rows that violate a foreign key, with their rejection reasons."""
        return self.rows.filter("is_orphan").drop("is_orphan")


def validate_foreign_keys(
    mart: Mart, batch: Batch, foreign_keys: Sequence[ForeignKey]
) -> ValidatedBatch:
    """Check each row's foreign keys against the current parent tables."""
    df = batch.staged.rows
    is_orphan = F.lit(False)
    reasons = []
    for index, foreign_key in enumerate(foreign_keys):
        if batch.entity.source_type(foreign_key.column) is None:
            continue
        column = batch.entity.source_name(foreign_key.column)
        exists_col = f"_found_{index}"
        parents = mart.table(foreign_key.parent).read_sized()
        parent_keys = SizedFrame(
            parents.rows.select(*foreign_key.parent.key).toDF(column),
            parents.size_bytes,
        )
        df = with_exists_flag(df, parent_keys, exists_col)
        is_violation = (
            ~F.col(exists_col)
            if foreign_key.required
            else ~F.col(exists_col) & F.isnotnull(column)
        )
        reason = (
            F.lit(foreign_key.column),
            F.lit(foreign_key.parent.name),
            F.col(column),
        )
        reasons.append(F.when(is_violation, F.struct(*reason).cast(_REASON_SCHEMA)))
        is_orphan |= is_violation
    reasons_array = F.array_compact(F.array(*reasons).cast(ArrayType(_REASON_SCHEMA)))
    validation_columns = is_orphan.alias("is_orphan"), reasons_array.alias("reasons")
    return ValidatedBatch(
        batch, df.select(*batch.staged.rows.columns, *validation_columns)
    )


def get_lookup_foreign_keys(entity: Entity) -> list[ForeignKey]:
    """Return the entity's foreign keys that reference lookup tables."""
    return [key for key in entity.foreign_keys if isinstance(key.parent, Lookup)]


def raise_on_orphans(validated: ValidatedBatch) -> None:
    """Raise `OrphanRowsError` describing each violated foreign key if the batch has orphans."""
    if orphan_count := validated.rejected.count():
        reasons = validated.rejected.select(F.inline("reasons"))
        summary_df = reasons.groupBy("column", "parent").agg(
            F.count("*"), F.min("value")
        )
        violations = [
            f"{column} is missing from {parent} in {count} rows, for example {example}"
            for column, parent, count, example in sorted(summary_df.collect())
        ]
        raise OrphanRowsError(validated.batch.entity, orphan_count, violations)


def quarantine_entity(entity: Entity) -> Entity:
    """Return the quarantine table definition for an entity's rejected source rows."""
    source = entity.selection.table
    schema = StructType([*source.schema, *columns(reasons=ArrayType(_REASON_SCHEMA))])
    return Entity(f"{entity.name}_quarantine", schema, key=(source.arrival_column,))


def set_aside(mart: Mart, validated: ValidatedBatch) -> int:
    """Quarantine the rejected rows without adding duplicates, and return the total rejected."""
    rejected = materialize(validated.rejected, "rejected")
    if rejected.count:
        quarantine = mart.table(quarantine_entity(validated.batch.entity))
        version = quarantine.version()
        join_keys = list(quarantine.entity.key)
        new_rows = rejected.rows.distinct().join(
            quarantine.read(), join_keys, "left_anti"
        )
        quarantine.append(new_rows, version)
        mart.compact_crowded(quarantine.entity)
    return rejected.count
