"""Conform extracted rows to the mart's schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardsift.functions.times import wall_clock, whole_second


def conform_to_schema(
    df: DataFrame, schema: StructType, passthrough_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Select `passthrough_cols` unchanged, then the columns of `schema` with normalised values.

    Missing columns are filled with null. Timestamps are truncated to whole seconds, strings parsed
    as timestamps keep their wall-clock time and drop their UTC offset, and NaN becomes null.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    conformed_cols = [
        _normalise_column(field, source_types.get(field.name)).alias(field.name)
        for field in schema
    ]
    return df.select(*passthrough_cols, *conformed_cols)


def _normalise_column(target: StructField, source_type: DataType | None) -> Column:
    if source_type is None:
        return F.lit(None).cast(target.dataType)
    value = F.col(target.name)
    if target.dataType == TimestampNTZType():
        is_string = source_type == StringType()
        return whole_second(
            wall_clock(value) if is_string else value.cast("timestamp_ntz")
        )
    if source_type in (DoubleType(), FloatType()):
        value = F.when(~F.isnan(value), value)
    return value if source_type == target.dataType else value.cast(target.dataType)
