"""Estimate cohort sizes for candidate criteria."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.model import codes
from wardsift.model.source import ADMITTED_RECENTLY, DIM_PATIENT, FACT_SIGNAL
from wardsift.operators.sketches import partial_groups
from wardsift.sources.warehouse import Warehouse

# A sketch with 2**16 nominal entries is exact up to that many patients. Above that, an
# intersection has a standard error of at most 0.4% of the larger set.
_SKETCH_LG_NOM_ENTRIES = 16


def estimate_cohort_sizes(source: Warehouse) -> DataFrame:
    """Estimate the number of recently admitted patients for each diagnosis code and unit pair.

    The signal table is reduced to one theta sketch per code on the map side and is never shuffled
    by patient. The date criterion is applied exactly beforehand: intersecting with a third, far
    larger sketch would let its sampling error dominate the estimates for rare codes.
    """
    visits = (
        source.read(DIM_PATIENT)
        .groupBy("patient_id", "logical_unit_id")
        .agg(F.bool_or(F.expr(ADMITTED_RECENTLY.where)).alias("recent"))
        # After the aggregation, each patient has at most one row per unit.
        .withColumn("recent", F.expr("bool_or(recent) OVER (PARTITION BY patient_id)"))
    )
    visits = visits.withColumn(
        "patient_id", F.when(F.col("recent"), F.col("patient_id"))
    )
    unit_sketches = _build_patient_sketches(visits, "logical_unit_id", "in_unit")

    signals = source.read(FACT_SIGNAL).filter(
        F.col("parameter_id") == codes.DIAGNOSIS_PARAMETER
    )
    signals = signals.withColumnRenamed("text_id", "diagnosis_code")
    diagnosis_sketches = _build_patient_sketches(signals, "diagnosis_code", "diagnosed")

    # The report needs every unit and diagnosis pair. The hint prevents broadcasting either side.
    pairs = unit_sketches.crossJoin(diagnosis_sketches.hint("shuffle_replicate_nl"))
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("in_unit", "diagnosed")
    )
    return pairs.select(
        "diagnosis_code",
        "logical_unit_id",
        intersection_size.alias("patients_estimate"),
    )


def _build_patient_sketches(df: DataFrame, key_col: str, sketch_col: str) -> DataFrame:
    """Build a theta sketch of patient ids for each non-null value of `key_col`."""
    partial_sketches = partial_groups(df.dropna(subset=key_col), key_col).agg(
        F.theta_sketch_agg("patient_id", _SKETCH_LG_NOM_ENTRIES).alias(sketch_col)
    )
    return partial_sketches.groupBy(key_col).agg(
        F.theta_union_agg(sketch_col, _SKETCH_LG_NOM_ENTRIES).alias(sketch_col)
    )
