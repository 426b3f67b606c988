"""Patient deduplication queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from wardsift.model.source import DIM_PATIENT
from wardsift.plans.identity import suggestions
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import ParquetWarehouse


def duplicate_patient_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return id pairs that fuzzy-match on name and birth date, for study staff to confirm."""
    return suggestions.likely_duplicates(
        ParquetWarehouse(spark, data_dir).read(DIM_PATIENT)
    )


def intake_duplicate_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate suggestions, including identities entered at front-desk intake."""
    identities = suggestions.read_all_identities(ParquetWarehouse(spark, data_dir))
    return suggestions.likely_duplicates(identities)
