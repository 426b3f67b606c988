"""Read each patient's latest value of any parameter directly from the source."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.display import format_measurement
from wardsift.functions.latest import newest_known
from wardsift.functions.times import to_ordinal_second, from_ordinal_second
from wardsift.model import codes
from wardsift.model.source import DIM_PARAMETERS_TEXT, FACT_SIGNAL
from wardsift.operators.dedupe import last_per_key
from wardsift.operators.joins import join_many_to_one
from wardsift.plans.sync.series import (
    select_timestamped_signals,
    select_latest_candidates,
)
from wardsift.runtime.scratch import materialize
from wardsift.sources.warehouse import Warehouse


def latest_measurements(
    signals: DataFrame, parameters: Collection[int] = codes.NUMERIC_PARAMETERS
) -> DataFrame:
    """Return the latest non-null value and latest reading time per patient and parameter.

    The `display` column formats both as text.
    """
    latest = (
        select_latest_candidates(select_timestamped_signals(signals, parameters))
        .groupBy("patient_id", "parameter_id")
        .agg(
            newest_known("value", "second").alias("latest_value"),
            from_ordinal_second(F.max("second")).alias("latest_time"),
        )
    )
    display = format_measurement(F.col("latest_value"), F.col("latest_time"))
    return latest.withColumn("display", display)


def latest_codes(source: Warehouse) -> DataFrame:
    """Return the latest code, even if null, and its label per patient and coded parameter."""
    code_key = ["parameter_id", "text_id"]
    latest_labels = last_per_key(source.read(DIM_PARAMETERS_TEXT), code_key, "src_seq")
    code_labels = materialize(latest_labels.drop("src_seq"), "codes")
    coded_parameters = code_labels.reduced(
        lambda df: df.select("parameter_id").distinct()
    )

    signals = source.read(FACT_SIGNAL).dropna(subset=["parameter_id", "time_stamp"])
    signals = signals.withColumn("second", to_ordinal_second(F.col("time_stamp")))
    first_in_latest_second = F.struct("second", F.bitwise_not("src_seq"))
    latest = (
        join_many_to_one(signals, coded_parameters, ["parameter_id"], "left_semi")
        .groupBy("patient_id", "parameter_id")
        .agg(
            from_ordinal_second(F.max("second")).alias("latest_time"),
            F.max_by("text_id", first_in_latest_second).alias("text_id"),
        )
    )
    return join_many_to_one(latest, code_labels, code_key, "left").select(
        *latest.columns, "code_text"
    )
