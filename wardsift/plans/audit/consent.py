"""Consent validity periods and checks for included patients without valid consent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.clinical import is_consent_given
from wardsift.functions.times import to_ordinal_second, from_ordinal_second
from wardsift.model import codes
from wardsift.model.entities import CONSENT_ENTITIES, GCS_SCORE, REGISTER
from wardsift.operators.dedupe import last_per_key
from wardsift.operators.joins import join_many_to_one
from wardsift.operators.sequences import MergeableAggregate, as_of_join, runs
from wardsift.plans.review.overview import latest_consent_aggregates
from wardsift.plans.review.register import decisions
from wardsift.sources.mart import Mart


def build_consent_periods(mart: Mart) -> DataFrame:
    """Collapse each patient's consent records into contiguous validity periods with one code each.

    The last period of each patient and series is open-ended.
    """
    key = ["series_name", "patient_id"]
    consents_df = mart.consents().dropna(subset="time_stamp")
    entry_count = F.count("*").alias("entries")
    deduped_df = last_per_key(
        _with_second_number(consents_df), [*key, "second"], "consent_id", entry_count
    )
    periods_df = runs(
        deduped_df,
        key,
        "second",
        "text_id",
        {"entries": MergeableAggregate(F.sum, F.col("entries"))},
    )
    renames = {"lookup_name": "series_name", "lookup_code": "text_id"}
    code_lookup = mart.code_lists().reduced(lambda df: df.withColumnsRenamed(renames))
    return join_many_to_one(
        periods_df, code_lookup, ["series_name", "text_id"], "left"
    ).select(
        "series_name",
        "patient_id",
        from_ordinal_second(F.col("first_position")).alias("valid_from"),
        from_ordinal_second(F.col("next_position")).alias("valid_to"),
        "text_id",
        "code_text",
        "entries",
    )


def scores_with_consent(mart: Mart) -> DataFrame:
    """Return each score with the consent codes as of its timestamp and whether they cover it."""
    histories = {
        entity.name: _with_second_number(mart.read(entity)).drop("time_stamp")
        for entity in CONSENT_ENTITIES
    }
    scores_df = _with_second_number(mart.read(GCS_SCORE))
    general_code, unit_code = (
        F.col(f"{entity.name}_text_id") for entity in CONSENT_ENTITIES
    )
    return as_of_join(scores_df, ["patient_id"], "second", histories).select(
        "score_id",
        "patient_id",
        "time_stamp",
        general_code.alias("general_code"),
        unit_code.alias("unit_code"),
        is_consent_given(general_code, unit_code).alias("covered"),
    )


def unconsented_inclusions(mart: Mart) -> DataFrame:
    """Return included patients whose consent has lapsed, was never given, or is not on record."""
    series_codes = (
        F.when(F.col("series_name") == entity.name, F.col("text_id"))
        for entity in CONSENT_ENTITIES
    )
    consent_summary_df = (
        mart.consents()
        .dropna(subset="time_stamp")
        .groupBy("patient_id")
        .agg(
            *latest_consent_aggregates(),
            F.bool_or(is_consent_given(*series_codes)).alias("ever_given"),
        )
    )
    finding = F.when(F.col("ever_given"), "lapsed").when(
        ~F.col("ever_given"), "never_given"
    )
    return (
        decisions(mart.read(REGISTER))
        .filter(F.col("registered") == codes.DECISIONS["included"])
        .join(consent_summary_df, "patient_id", "left")
        .filter(~is_consent_given(F.col("general_code"), F.col("unit_code")))
        .withColumn("finding", finding.otherwise("no_record"))
        .select("patient_id", "finding", "general_code", "unit_code")
    )


def _with_second_number(df: DataFrame) -> DataFrame:
    return df.withColumn("second", to_ordinal_second(F.col("time_stamp")))
