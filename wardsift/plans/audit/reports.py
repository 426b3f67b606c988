"""Register export and summary reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.clinical import worklist_counts
from wardsift.functions.display import format_iso_month
from wardsift.functions.times import age_years
from wardsift.model import codes
from wardsift.model.declarations import (
    BIGINT,
    DATE,
    DOUBLE,
    TEXT,
    TIMESTAMP_NTZ,
    columns,
)
from wardsift.model.entities import GCS_SCORE, PATIENTS
from wardsift.operators.quantiles import with_exact_quantiles
from wardsift.plans.course.scores import summarise_patient_scores
from wardsift.plans.review.overview import with_latest_admission, with_latest_score
from wardsift.plans.review.register import get_worklist_patients, with_decision
from wardsift.runtime.local import create_local_dataframe
from wardsift.runtime.scratch import materialize
from wardsift.sources.handover import overwrite_part_files
from wardsift.sources.mart import Mart

EXPORT_SCHEMA = columns(
    patient_id=BIGINT,
    birth_date=DATE,
    social_security=TEXT,
    admission_date=TIMESTAMP_NTZ,
    logical_unit_id=BIGINT,
    scores=BIGINT,
    gcs_first=DOUBLE,
    gcs_lowest=DOUBLE,
    gcs_last=DOUBLE,
)


def export_register(mart: Mart, output_dir: str) -> str:
    """Overwrite `register.parquet` in `output_dir` with the included patients, omitting names.

    Return the table's path. Parquet preserves leading zeros and distinguishes nulls from empty
    strings.
    """
    included = with_latest_admission(get_worklist_patients(mart, "included"), mart)
    summarised = included.join(
        summarise_patient_scores(mart.read(GCS_SCORE)), "patient_id", "left"
    )
    path = f"{output_dir}/register.parquet"
    overwrite_part_files(summarised.fillna({"scores": 0}).to(EXPORT_SCHEMA), path)
    return path


def summarise_screening_outcomes(mart: Mart) -> DataFrame:
    """Return worklist sizes and inclusion rate by latest admission unit and month, with totals."""
    patients = with_decision(with_latest_admission(mart.read(PATIENTS), mart), mart)
    month = format_iso_month(F.col("admission_date")).alias("admission_month")
    grain = F.get(
        F.lit(["unit_month", "unit", "month", "all"]), F.grouping_id().cast("int")
    )
    groups = (
        patients.select("logical_unit_id", month, "worklist")
        .cube("logical_unit_id", "admission_month")
        .agg(
            grain.alias("grain"),
            F.count("*").alias("patients"),
            *worklist_counts(F.col("worklist")),
        )
    )
    # A cube over empty input has no grand total row, so union in a placeholder.
    grand_total = mart.spark.range(1).select(F.lit("all").alias("grain"))
    counts = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("patients", *codes.DECISIONS)
    )
    decided_count = F.col("included") + F.col("excluded")
    return (
        groups.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("grain", "logical_unit_id", "admission_month")
        .agg(*counts)
        .withColumn("inclusion_rate", F.try_divide("included", decided_count))
    )


def build_baseline_table(mart: Mart, reference_date: date) -> DataFrame:
    """Summarise age at `reference_date` and latest score per worklist, to reveal selection bias."""
    age = age_years(F.col("birth_date"), reference_date)
    patients = with_latest_score(
        get_worklist_patients(mart, *codes.DECISIONS), mart
    ).select(
        "worklist",
        F.when(age.between(0, codes.OLDEST_AGE), age).alias("age"),
        "gcs_latest",
    )
    aggregates = [
        F.count("*").alias("patients"),
        F.avg("age").alias("mean_age"),
        F.stddev_samp("age").alias("sd_age"),
        F.count("gcs_latest").alias("scored"),
        F.count_if(F.col("gcs_latest") <= codes.GCS_SEVERE).alias("severe"),
    ]
    worklist_stats = with_exact_quantiles(
        materialize(patients, "listed").rows,
        ["worklist"],
        "gcs_latest",
        {"median_gcs": 0.5},
        aggregates,
    )
    worklists = create_local_dataframe(
        mart.spark, zip(codes.DECISIONS), columns(worklist=TEXT)
    )
    return worklists.join(worklist_stats, "worklist", "left").fillna(
        0, ["patients", "scored", "severe"]
    )
