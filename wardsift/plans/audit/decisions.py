"""Reconstruct the history of screening decisions from the edit log."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wardsift.functions.clinical import decision_text, decision_to_worklist
from wardsift.functions.latest import newest_known
from wardsift.functions.times import seconds_between, time_literal
from wardsift.model import codes
from wardsift.model.entities import ADMISSIONS, GCS_SCORE, REGISTER
from wardsift.operators.dedupe import first_per_key, last_per_key
from wardsift.operators.joins import join_many_to_one
from wardsift.operators.quantiles import with_exact_quantiles
from wardsift.operators.ranking import rank_rows
from wardsift.operators.sequences import (
    MergeableAggregate,
    first_in_run,
    with_preceding_aggregates,
    previous,
    runs,
)
from wardsift.plans.sync.extract import incremental_filter
from wardsift.runtime.scratch import materialize
from wardsift.sources.mart import Mart

_FINAL_DECISIONS = [codes.DECISIONS["included"], codes.DECISIONS["excluded"]]


def select_decision_edits(edits_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `patient_id`, `seq`, `decision`, `edited_at` and `extra_cols` from decision edits."""
    decision_edits_df = edits_df.filter(
        incremental_filter(REGISTER) & F.col("patient_id").isNotNull()
    )
    decision = decision_text(F.col("registered")).alias("decision")
    return decision_edits_df.select(
        "patient_id", "seq", decision, "edited_at", *extra_cols
    )


def decision_trail(edits_df: DataFrame) -> DataFrame:
    """Build each patient's decision history. Reconfirming a decision does not add a version.

    A version is a reversal if it changes directly from included to excluded or vice versa.
    """
    patient_key = ["patient_id"]
    ranked_df = rank_rows(
        select_decision_edits(edits_df).distinct(), [*patient_key, "seq"]
    ).rows
    first_edit_aggs = {
        "decided_at": first_in_run("edited_at"),
        "list_rank": first_in_run("list_rank"),
    }
    versions_df = runs(
        ranked_df,
        patient_key,
        "seq",
        "decision",
        first_edit_aggs,
        blocks_by="list_rank",
    )
    numbered_df = with_preceding_aggregates(
        materialize(versions_df, "versions").rows,
        patient_key,
        "first_position",
        previous("last", "first_position", "decision")
        | {"earlier": MergeableAggregate(F.sum, F.lit(1))},
        blocks_by="list_rank",
    )

    is_final = F.col("decision").isin(_FINAL_DECISIONS)
    was_final = F.col("last_decision").isin(_FINAL_DECISIONS)
    return numbered_df.select(
        "patient_id",
        (F.zeroifnull("earlier") + 1).alias("version_no"),
        "decision",
        F.col("first_position").alias("from_seq"),
        F.col("next_position").alias("to_seq"),
        "decided_at",
        F.col("run_length").alias("edits"),
        F.coalesce(is_final & was_final, F.lit(False)).alias("is_reversal"),
    )


def stale_edits(edits_df: DataFrame) -> DataFrame:
    """Find edits made on a worklist from which another session had just moved the patient.

    A browser shows other sessions' decisions only after a reload, so such an edit overwrites a
    decision that its author never saw. `is_current` marks edits that have not been superseded.
    """
    deduped_df = (
        select_decision_edits(edits_df, "session_id", "grid_name")
        .drop("edited_at")
        .distinct()
    )
    ranked_df = rank_rows(deduped_df, ["patient_id", "seq"]).rows

    # Self-join on rank to find adjacent edits, so a heavily edited patient does not cause skew.
    def shift_edits(prefix: str, offset: int, *columns: str) -> DataFrame:
        rank = (F.col("list_rank") + offset).alias("list_rank")
        prefixed_cols = (F.col(name).alias(f"{prefix}_{name}") for name in columns)
        return ranked_df.select("patient_id", rank, *prefixed_cols)

    join_key = ["patient_id", "list_rank"]
    stale_df = ranked_df.join(
        shift_edits("previous", 1, "seq", "session_id", "decision"), join_key
    ).filter(
        (decision_to_worklist(F.col("previous_decision")) != F.col("grid_name"))
        & (F.col("decision") != F.col("previous_decision"))
        & (F.col("session_id") != F.col("previous_session_id"))
    )
    return stale_df.join(shift_edits("next", -1, "seq"), join_key, "left").select(
        "seq",
        "patient_id",
        "session_id",
        "grid_name",
        "decision",
        "previous_seq",
        "previous_session_id",
        "previous_decision",
        F.col("next_seq").isNull().alias("is_current"),
    )


def build_worklist_snapshots(
    mart: Mart, edits_df: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Rebuild the worklists as of each of `snapshot_times`, scanning each table once."""

    def group_as_of(df: DataFrame, time_col: str) -> GroupedData:
        as_of = F.explode(F.array(*map(time_literal, snapshot_times)))
        exploded_df = df.filter(
            F.col(time_col) <= time_literal(max(snapshot_times))
        ).withColumn("as_of", as_of)
        return exploded_df.filter(F.col(time_col) <= F.col("as_of")).groupBy(
            "as_of", "patient_id"
        )

    admissions_df = group_as_of(mart.read(ADMISSIONS), "admission_date").agg(
        F.max("admission_date").alias("admission_date")
    )
    scores_df = group_as_of(mart.read(GCS_SCORE), "time_stamp").agg(
        newest_known("gcs_value", "time_stamp").alias("gcs_latest")
    )
    decisions_df = group_as_of(select_decision_edits(edits_df), "edited_at").agg(
        F.max_by("decision", "seq").alias("decision")
    )
    return (
        admissions_df.join(scores_df, ["as_of", "patient_id"], "left")
        .join(decisions_df, ["as_of", "patient_id"], "left")
        .withColumn("worklist", decision_to_worklist(F.col("decision")))
        .dropna(subset="worklist")
        .select("as_of", "patient_id", "worklist", "admission_date", "gcs_latest")
    )


def compute_daily_backlog(
    mart: Mart, edits_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the number of new patients and the size of each worklist for every day in a range.

    To avoid a row per patient per day, each worklist transition is counted once, on the day it
    occurs, and only the daily net changes are accumulated over the date range.
    """
    transitions_df = _build_worklist_transitions(mart, edits_df, start_date, end_date)
    net_change_aggs = [
        (F.count_if(F.col("onto") == name) - F.count_if(F.col("off") == name)).alias(
            name
        )
        for name in codes.DECISIONS
    ]
    daily_changes_df = transitions_df.groupBy("day").agg(
        F.count_if("is_entry").alias("entered"), *net_change_aggs
    )
    calendar_start_df = mart.spark.range(1).select(F.lit(start_date).alias("day"))

    report_days = F.explode(F.sequence("day", F.lit(end_date)))
    entered_on_report_day = F.when(
        F.col("day") == F.col("report_day"), F.col("entered")
    )
    return (
        daily_changes_df.unionByName(calendar_start_df, allowMissingColumns=True)
        .withColumn("report_day", report_days)
        .groupBy("report_day")
        .agg(
            F.sum(entered_on_report_day).alias("entered"),
            *(F.sum(name).alias(name) for name in codes.DECISIONS),
        )
        .fillna(0)
    )


def decision_waits(mart: Mart, edits_df: DataFrame) -> DataFrame:
    """Compute median and p90 hours from first screened admission to first decision, per unit."""
    first_admissions = (
        mart.table(ADMISSIONS).read_sized().reduced(_first_screened_admissions)
    )
    final_decisions_df = select_decision_edits(edits_df).filter(
        F.col("decision").isin(_FINAL_DECISIONS)
    )
    first_decisions_df = (
        join_many_to_one(final_decisions_df, first_admissions, ["patient_id"], "inner")
        .filter(F.col("edited_at") >= F.col("admission_date"))
        .groupBy("patient_id")
        .agg(F.min("edited_at").alias("decided_at"))
    )
    hours = (
        seconds_between(F.col("admission_date"), F.col("decided_at")) / 3600
    ).alias("hours")
    waits_df = first_admissions.rows.join(
        first_decisions_df, "patient_id", "left"
    ).select("logical_unit_id", hours)
    return with_exact_quantiles(
        materialize(waits_df, "waits").rows,
        ["logical_unit_id"],
        "hours",
        {"median_hours": 0.5, "p90_hours": 0.9},
        [F.count("*").alias("patients"), F.count("hours").alias("decided")],
    )


def _first_screened_admissions(
    admissions: DataFrame, start_date: date = codes.FIRST_SCREENING_DAY
) -> DataFrame:
    screened_df = admissions.filter(F.col("admission_date") >= time_literal(start_date))
    date_asc_id_desc = F.struct("admission_date", F.bitwise_not("admission_id"))
    first_admissions_df = first_per_key(screened_df, ["patient_id"], date_asc_id_desc)
    return first_admissions_df.select("patient_id", "admission_date", "logical_unit_id")


def _build_worklist_transitions(
    mart: Mart, edits_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return a transition from worklist `off` to `onto` for each patient's entry and edit days.

    Edits are first deduplicated to one per patient and day in the date range, which bounds the
    size of each window partition.
    """
    entries_df = _first_screened_admissions(mart.read(ADMISSIONS), start_date).select(
        "patient_id", F.col("admission_date").cast("date").alias("entry_day")
    )
    edit_date = F.col("edited_at").cast("date")
    period_edits_df = select_decision_edits(edits_df).filter(edit_date <= end_date)
    period_edits_df = period_edits_df.withColumn(
        "edit_day", F.greatest(edit_date, F.lit(start_date))
    )
    daily_edits_df = last_per_key(period_edits_df, ["patient_id", "edit_day"], "seq")

    # The entry row has a null `edit_day`, so it sorts first. Earlier edits apply from `entry_day`.
    patient_window = Window.partitionBy("patient_id").orderBy(
        F.asc_nulls_first("edit_day")
    )
    state_cols = {
        "entry_day": F.first("entry_day").over(patient_window),
        "onto": decision_to_worklist(F.max_by("decision", "seq").over(patient_window)),
    }
    events_df = entries_df.unionByName(
        daily_edits_df, allowMissingColumns=True
    ).withColumns(state_cols)
    return events_df.filter(F.col("entry_day") <= end_date).select(
        F.greatest("entry_day", "edit_day").alias("day"),
        F.col("edit_day").isNull().alias("is_entry"),
        F.lag("onto").over(patient_window).alias("off"),
        "onto",
    )
