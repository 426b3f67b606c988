"""Batch and streaming readers for the source system's Parquet tables."""

from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.streaming import DataStreamReader

from wardsift.errors import TimezoneOffsetLostError, MissingColumnsError
from wardsift.functions.times import time_literal
from wardsift.model.declarations import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    SourceTable,
)

FILES_PER_BATCH = 1000

_NO_FILES_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

# Per-type sentinels that never occur in source data, read in place of a column missing from a file.
_MISSING_COLUMN_SENTINELS = {
    BIGINT: "-9223372036854775801L",
    INT: "-2147483641",
    DOUBLE: "-1.7976931348623151E308D",
    TEXT: "'<the file has no such column>'",
    DATE: "DATE '9876-05-04'",
    TIMESTAMP_NTZ: "TIMESTAMP_NTZ '9876-05-04 03:02:01'",
}


class Warehouse(Protocol):
    """Interface for reading source tables. A failed read must raise, never return empty results."""

    spark: SparkSession

    def read(self, table: SourceTable) -> DataFrame:
        """Read the table's current rows with its declared schema."""


def enforce_schema(df: DataFrame, table: SourceTable) -> DataFrame:
    """Cast `df` to the declared schema, raising if that would lose data.

    Spark would fill a missing column with nulls, and a timezone-aware timestamp is an instant whose
    local time cannot be recovered. In both cases the sync would silently store incorrect values.
    """
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    if missing := [
        name for name in table.schema.names if name.lower() not in actual_types
    ]:
        raise MissingColumnsError(
            f"source table {table.name} lacks the columns {missing}"
        )
    for column in table.schema:
        actual = actual_types[column.name.lower()]
        expected = column.dataType
        if actual == TimestampType() != expected or (actual, expected) == (
            TIMESTAMP_NTZ,
            TEXT,
        ):
            raise TimezoneOffsetLostError(
                f"{table.name}.{column.name} arrives without its offset; "
                f"have the source return it as {expected.simpleString()}"
            )
    return df.to(table.schema)


@dataclass(frozen=True)
class ParquetWarehouse:
    """A warehouse that reads each source table from a `NAME.parquet` file or subfolder."""

    spark: SparkSession
    folder: str
    _file_schemas: dict[str, StructType] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self, table: SourceTable) -> DataFrame:
        """Read the table with its declared schema. The file schema is inferred once and cached."""
        reader = self.spark.read
        if table.name in self._file_schemas:
            reader = reader.schema(self._file_schemas[table.name])
        raw_df = reader.parquet(f"{self.folder}/{table.name}.parquet")
        validated_df = enforce_schema(raw_df, table)
        self._file_schemas[table.name] = raw_df.schema
        return validated_df

    def read_every_file_checked(self, table: SourceTable) -> DataFrame:
        """Like `read`, but fail if any file is missing a declared column. Disables pushdown."""
        self.read(table)
        return _read_with_required_columns(
            self.spark.read, f"{self.folder}/{table.name}.parquet", table
        )

    def stream(
        self, table: SourceTable, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the table's files oldest first, splitting a backlog across micro-batches.

        A file missing a declared column fails its micro-batch before anything is written.
        """
        try:
            self.read(table)
        except AnalysisException as error:
            if error.getCondition() not in _NO_FILES_ERROR_CLASSES:
                raise

        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # Spark streams a plain path only if it is a folder; a glob can also match a single file.
        return _read_with_required_columns(
            reader, f"{self.folder}/{{{table.name}.parquet}}", table
        )


@dataclass(frozen=True)
class WarehouseAsOf:
    """A point-in-time view of another warehouse, based on each row's `loaded_at`."""

    current: Warehouse
    moment: datetime

    @property
    def spark(self) -> SparkSession:
        """The session of the underlying warehouse."""
        return self.current.spark

    def read(self, table: SourceTable) -> DataFrame:
        """Read the rows loaded at or before `moment`."""
        return self.current.read(table).filter(
            F.col("loaded_at") <= time_literal(self.moment)
        )


def _read_with_required_columns(
    reader: DataFrameReader | DataStreamReader, path: str, table: SourceTable
) -> DataFrame:
    """Read with sentinels as defaults for missing columns, and fail on any row containing one."""
    sentinels = {
        column.name: _missing_column_sentinel(column.dataType)
        for column in table.schema
    }
    fields_with_defaults = [
        StructField(
            column.name,
            column.dataType,
            True,
            {"EXISTS_DEFAULT": sentinels[column.name]},
        )
        for column in table.schema
    ]
    df = reader.schema(StructType(fields_with_defaults)).parquet(path)

    missing_column = F.coalesce(
        *(F.when(F.col(name) == F.expr(sentinels[name]), name) for name in sentinels)
    )
    # Spark does not push other predicates past a filter that uses input_file_name().
    error_message = F.format_string(
        "%s lacks the column %s", F.input_file_name(), missing_column
    )
    validated_df = df.filter(
        F.assert_true(missing_column.isNull(), error_message).isNull()
    )
    return validated_df.select(
        *(F.col(name).alias(name, metadata={}) for name in sentinels)
    )


def _missing_column_sentinel(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        return f"-{'9' * (data_type.precision - data_type.scale)}.{'7' * data_type.scale}BD"
    return _MISSING_COLUMN_SENTINELS.get(data_type, "NULL")
