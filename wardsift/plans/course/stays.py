"""Analyse patient stays: admission severity, readmissions and location start times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.clinical import decision_text, severity
from wardsift.functions.display import display_day, iso_day
from wardsift.functions.times import (
    SECONDS_PER_DAY,
    offset_minutes,
    to_ordinal_second,
    from_ordinal_second,
    wall_clock,
)
from wardsift.model.entities import ADMISSIONS, GCS_SCORE, REGISTER
from wardsift.operators.dedupe import last_per_key
from wardsift.operators.joins import join_many_to_one
from wardsift.operators.sequences import (
    MergeableAggregate,
    as_of_join,
    with_preceding_aggregates,
    previous,
)
from wardsift.plans.course.scores import score_aggregates, filter_valid_scores
from wardsift.plans.review.register import decisions
from wardsift.sources.mart import Mart


def graded_admissions(mart: Mart) -> DataFrame:
    """Summarise scores per admission, grading severity by the lowest score in the first 24 hours.

    An as-of join assigns each score to the latest admission started by its timestamp. Admissions
    without a date are dropped.
    """
    admissions = mart.read(ADMISSIONS).dropna(subset="admission_date")
    admissions = admissions.select(
        "admission_id",
        "patient_id",
        to_ordinal_second(F.col("admission_date")).alias("second"),
    )
    scores = filter_valid_scores(mart.read(GCS_SCORE)).select(
        "patient_id",
        to_ordinal_second(F.col("time_stamp")).alias("second"),
        "gcs_value",
    )
    in_first_24h = F.col("second") - F.col("stay_second") < SECONDS_PER_DAY
    gcs_lowest_24h = F.min(F.when(in_first_24h, F.col("gcs_value"))).alias(
        "gcs_lowest_24h"
    )
    admission_stats = (
        as_of_join(scores, ["patient_id"], "second", {"stay": admissions})
        .groupBy(F.col("stay_admission_id").alias("admission_id"))
        .agg(*score_aggregates("second"), gcs_lowest_24h)
    )
    return admissions.join(admission_stats, "admission_id", "left").select(
        "admission_id",
        "patient_id",
        F.zeroifnull("scores").alias("scores"),
        "gcs_first",
        "gcs_last",
        "gcs_lowest_24h",
        severity(F.col("gcs_lowest_24h")).alias("severity"),
    )


def find_readmissions(stay_versions: DataFrame, mart: Mart) -> DataFrame:
    """Return each readmission with the previous stay and the patient-level decision."""
    dated_versions = stay_versions.dropna(subset="addmission_date")
    dated_versions = dated_versions.withColumn(
        "second", to_ordinal_second(F.col("addmission_date"))
    )
    stays = last_per_key(dated_versions, ["patient_id", "second"], "src_seq")
    stays = stays.select("patient_id", "second", "logical_unit_id")

    aggregates = previous("previous", "second", "logical_unit_id") | {
        "earlier": MergeableAggregate(F.sum, F.lit(1))
    }
    readmissions = with_preceding_aggregates(
        stays, ["patient_id"], "second", aggregates
    ).dropna(subset="earlier")

    patient_decisions = mart.table(REGISTER).read_sized().reduced(decisions)
    admitted_at = from_ordinal_second(F.col("second"))
    previous_admitted_at = from_ordinal_second(F.col("previous_second"))
    return join_many_to_one(
        readmissions, patient_decisions, ["patient_id"], "left"
    ).select(
        "patient_id",
        admitted_at.alias("admission_date"),
        (F.col("earlier") + 1).alias("stay_no"),
        "logical_unit_id",
        previous_admitted_at.alias("previous_date"),
        F.col("previous_logical_unit_id").alias("previous_unit_id"),
        F.datediff(admitted_at.cast("date"), previous_admitted_at.cast("date")).alias(
            "days_between"
        ),
        decision_text(F.col("registered")).alias("registered"),
    )


def location_times(stay_versions: DataFrame) -> DataFrame:
    """Parse each stay version's location start as a wall-clock time, or null if unparseable."""
    raw_time = F.col("location_from_time")
    parsed = stay_versions.select(
        "src_seq",
        wall_clock(raw_time).alias("wall_time"),
        offset_minutes(raw_time).alias("offset_minutes"),
    )
    wall_time = F.col("wall_time")
    return parsed.withColumns(
        {"iso_day": iso_day(wall_time), "display_day": display_day(wall_time)}
    )
