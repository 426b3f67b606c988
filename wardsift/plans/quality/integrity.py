"""Find rows that violate the mart's integrity constraints, before and after a sync."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.clinical import is_valid_gcs, series_name
from wardsift.functions.times import to_ordinal_second, from_ordinal_second
from wardsift.model import codes
from wardsift.model.declarations import Entity
from wardsift.model.entities import ADMISSIONS, GCS_SCORE, PATIENTS, REGISTER
from wardsift.model.source import DIM_PARAMETERS_TEXT, DIM_PATIENT, FACT_SIGNAL
from wardsift.operators.joins import (
    join_many_to_one,
    find_unmatched_keys,
    with_exists_flag,
)
from wardsift.operators.matches import explode_by_conditions
from wardsift.plans.sync.quarantine import get_lookup_foreign_keys
from wardsift.plans.sync.series import select_series_signals
from wardsift.runtime.scratch import materialize
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import Warehouse


def find_foreign_key_violations(
    mart: Mart, entities: Sequence[Entity] = (ADMISSIONS, GCS_SCORE, REGISTER)
) -> DataFrame:
    """Return one row per stored row and column that references a missing patient or code.

    Consents are always checked, each against the code list named after its series.
    `entities` are the other tables to check; each needs an id column.
    """
    consents = mart.consents().withColumnsRenamed(
        {"series_name": "child_table", "consent_id": "row_id"}
    )
    patient_ref_dfs = [_select_foreign_key_values(consents, "patient_id")]
    code_ref_dfs = [
        _select_foreign_key_values(consents, "text_id").withColumn(
            "lookup_name", F.col("child_table")
        )
    ]
    for entity in entities:
        row_identifiers = {
            "child_table": F.lit(entity.name),
            "row_id": F.col(entity.id_column),
        }
        child_rows = mart.read(entity).withColumns(row_identifiers)
        patient_ref_dfs += [
            _select_foreign_key_values(child_rows, key.column)
            for key in entity.foreign_keys
            if key.parent is PATIENTS
        ]
        code_ref_dfs += [
            _select_foreign_key_values(child_rows, key.column).withColumn(
                "lookup_name", F.lit(key.parent.list_name)
            )
            for key in get_lookup_foreign_keys(entity)
        ]

    patient_refs = reduce(DataFrame.union, patient_ref_dfs)
    code_refs = reduce(DataFrame.union, code_ref_dfs)
    patients = mart.read(PATIENTS).select(F.col("patient_id").alias("missing_value"))
    unknown_patients = find_unmatched_keys(patient_refs, patients, "missing_value")
    known_codes = mart.code_lists().reduced(
        lambda df: df.select("lookup_name", F.col("lookup_code").alias("missing_value"))
    )
    patient_violations = join_many_to_one(
        patient_refs, unknown_patients, ["missing_value"], "left_semi"
    )
    code_violations = join_many_to_one(
        code_refs, known_codes, known_codes.rows.columns, "left_anti"
    )
    return patient_violations.unionByName(code_violations.drop("lookup_name")).select(
        patient_refs.columns
    )


def signal_problems(source: Warehouse) -> DataFrame:
    """Validate source scores and consents, returning one row per signal and failed check."""
    signals = select_series_signals(source.read(FACT_SIGNAL))
    known_codes = (
        source.read(DIM_PARAMETERS_TEXT).select("parameter_id", "text_id").distinct()
    )
    unknown_patients = find_unmatched_keys(
        signals, source.read(DIM_PATIENT), "patient_id"
    )
    flagged = with_exists_flag(signals, unknown_patients, "is_stranger")
    flagged = with_exists_flag(flagged, materialize(known_codes, "codes"), "is_defined")

    is_score = F.col("parameter_id") == codes.GCS_PARAMETER
    score = F.col("signal_value").cast("double")
    code = F.col("text_id")
    failure_conditions = {
        "no_time": F.col("time_stamp").isNull(),
        "no_value": F.when(is_score, score.isNull()).otherwise(code.isNull()),
        "off_scale": is_score & ~(is_valid_gcs(score) & (score == F.rint(score))),
        "unknown_code": ~is_score & code.isNotNull() & ~F.col("is_defined"),
        "unknown_patient": F.col("is_stranger"),
    }
    violations = explode_by_conditions(flagged, failure_conditions, "problem")
    return violations.select("src_seq", "problem", "patient_id", "parameter_id")


def conflicting_readings(signals: DataFrame) -> DataFrame:
    """Find readings with different values for the same series, patient and second.

    The mart keeps only the first of these readings. Null counts as a distinct value.
    """
    is_score = F.col("parameter_id") == codes.GCS_PARAMETER
    per_value = (
        select_series_signals(signals.dropna(subset="time_stamp"))
        .groupBy(
            "parameter_id",
            "patient_id",
            to_ordinal_second(F.col("time_stamp")).alias("second"),
            F.when(is_score, F.col("signal_value")).alias("score"),
            F.when(~is_score, F.col("text_id")).alias("code"),
        )
        .agg(
            F.count("*").alias("n"),
            F.min("src_seq").alias("first"),
            F.max("src_seq").alias("last"),
        )
    )
    value = F.coalesce(F.col("score").cast("double"), F.col("code").cast("double"))
    aggregates = {
        "readings": F.sum("n"),
        "distinct_values": F.count("*"),
        "kept_value": F.min_by(value, "first"),
        "newest_value": F.max_by(value, "last"),
    }
    return (
        per_value.groupBy("parameter_id", "patient_id", "second")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .filter(F.col("distinct_values") > 1)
        .select(
            series_name(F.col("parameter_id")).alias("series_name"),
            "patient_id",
            from_ordinal_second(F.col("second")).alias("time_stamp"),
            *aggregates,
        )
    )


def _select_foreign_key_values(df: DataFrame, column: str) -> DataFrame:
    non_null_rows = df.dropna(subset=column)
    reference_columns = F.lit(column).alias("column_name"), F.col(column).alias(
        "missing_value"
    )
    return non_null_rows.select("child_table", "row_id", *reference_columns)
