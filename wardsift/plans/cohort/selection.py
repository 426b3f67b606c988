"""Select the cohort of patients who meet all of the given criteria."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.errors import SOURCE_EXCEPTIONS, MissingColumnsError
from wardsift.functions.times import time_literal
from wardsift.model.declarations import BIGINT, Criterion, SourceTable, columns
from wardsift.model.source import SCREENING_CRITERIA
from wardsift.operators.joins import join_many_to_one
from wardsift.runtime.local import create_local_dataframe
from wardsift.runtime.scratch import SizedFrame, materialize
from wardsift.sources.database import DatabaseWarehouse
from wardsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Cohort:
    """A set of patient ids, materialized so that every step of a job sees the same members.

    Every member meets `criteria`. `skipped` maps the name of each skipped criterion to its error
    message.
    """

    members: SizedFrame
    size: int
    criteria: Sequence[Criterion] = ()
    skipped: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, patients: DataFrame, criteria: Sequence[Criterion] = ()) -> Cohort:
        """Materialize a DataFrame of distinct `patient_id` values as a cohort."""
        materialized = materialize(patients, "cohort")
        return cls(materialized, materialized.count, criteria)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter `df` to cohort members with a semi join on `patient_id`."""
        return join_many_to_one(df, self.members, ["patient_id"], "left_semi")


def select_cohort(
    source: Warehouse,
    criteria: Sequence[Criterion] = SCREENING_CRITERIA,
    *,
    skip_failed: bool = False,
) -> Cohort:
    """Evaluate the criteria once and return the cohort, which is empty if there are no criteria.

    A source error fails the job, because skipping a criterion widens the cohort. With
    `skip_failed`, the criterion is skipped anyway, logged and reported in the result.
    """
    if not skip_failed:
        return Cohort.of(cohort_members(source, criteria), criteria)

    member_dfs, skipped = [], {}
    for criterion in criteria:
        try:
            member_dfs.append(
                materialize(cohort_members(source, [criterion]), "criterion").rows
            )
        except (*SOURCE_EXCEPTIONS, MissingColumnsError) as error:
            log.warning("skipping criterion %s: %s", criterion.name, error)
            skipped[criterion.name] = str(error)
    members = (
        reduce(DataFrame.intersect, member_dfs)
        if member_dfs
        else cohort_members(source, [])
    )
    applied_criteria = [
        criterion for criterion in criteria if criterion.name not in skipped
    ]
    return replace(Cohort.of(members, applied_criteria), skipped=skipped)


def select_cohorts_as_of(
    source: Warehouse,
    snapshot_times: Sequence[datetime],
    criteria: Sequence[Criterion] = SCREENING_CRITERIA,
) -> list[Cohort]:
    """Return the cohort as of each snapshot time, based on row load times, using a single scan."""
    if not criteria:
        return [select_cohort(source, criteria)] * len(snapshot_times)
    predicates = [
        F.col("entered_at") <= time_literal(as_of) for as_of in snapshot_times
    ]
    sizes = F.array(*map(F.count_if, predicates))
    entries = materialize(
        compute_entry_times(source.read, criteria), "entries", sizes=sizes
    )
    return [
        Cohort(
            SizedFrame(
                entries.rows.filter(predicate).select("patient_id"), entries.size_bytes
            ),
            size,
        )
        for predicate, size in zip(predicates, entries.observed["sizes"])
    ]


def compute_entry_times(
    read_table: Callable[[SourceTable], DataFrame], criteria: Sequence[Criterion]
) -> DataFrame:
    """Return each cohort member with a `NAME_met_at` column per criterion and `entered_at`.

    `NAME_met_at` is the earliest load time of a matching row. `entered_at` is the latest of those
    times, or null if any of them is null. `read_table` may return streaming DataFrames.
    """
    flags = compute_criteria_flags(
        read_table, criteria, {criterion.table: "loaded_at" for criterion in criteria}
    )
    met_at_cols = [f"{criterion.name}_met_at" for criterion in criteria]
    all_non_null = reduce(operator.and_, map(F.isnotnull, met_at_cols))
    entered_at = F.when(all_non_null, F.array_max(F.array(*met_at_cols))).alias(
        "entered_at"
    )
    return flags.filter(meets_all_criteria(criteria)).select(
        "patient_id", *met_at_cols, entered_at
    )


def cohort_members(
    source: Warehouse, criteria: Sequence[Criterion] = SCREENING_CRITERIA
) -> DataFrame:
    """Return the `patient_id` of every patient who meets all criteria, as a lazy plan."""
    if not criteria:
        return create_local_dataframe(source.spark, [], columns(patient_id=BIGINT))
    if isinstance(source, DatabaseWarehouse):
        return source.members(criteria)
    return (
        compute_criteria_flags(source.read, criteria)
        .filter(meets_all_criteria(criteria))
        .select("patient_id")
    )


def compute_criteria_flags(
    read_table: Callable[[SourceTable], DataFrame],
    criteria: Sequence[Criterion],
    time_cols: Mapping[SourceTable, str] | None = None,
) -> DataFrame:
    """Return one row per patient who meets any criterion, with a `by_NAME` flag per criterion.

    If `time_cols` maps a criterion's table to a time column, `NAME_met_at` is that column's
    minimum over the patient's matching rows. `read_table` may return streaming DataFrames.

    Each table is scanned once however many criteria use it, with their disjunction pushed down,
    and a single aggregation replaces a chain of intersections.
    """
    flagged_dfs = []
    for table in dict.fromkeys(criterion.table for criterion in criteria):
        predicates = {
            criterion.name: F.expr(criterion.where)
            for criterion in criteria
            if criterion.table == table
        }
        projection = [
            predicate.alias(f"by_{name}") for name, predicate in predicates.items()
        ]
        if time_col := (time_cols or {}).get(table):
            projection += [
                F.when(predicate, F.col(time_col)).alias(f"{name}_met_at")
                for name, predicate in predicates.items()
            ]
        matching_df = read_table(table).filter(
            reduce(operator.or_, predicates.values())
        )
        flagged_dfs.append(matching_df.select("patient_id", *projection))

    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), flagged_dfs
    )
    flag_aggs = [
        (F.count_if(flag_of(criterion)) > 0).alias(f"by_{criterion.name}")
        for criterion in criteria
    ]
    time_aggs = [
        F.min(name).alias(name)
        for name in combined_df.columns
        if name.endswith("_met_at")
    ]
    return combined_df.groupBy("patient_id").agg(*flag_aggs, *time_aggs)


def flag_of(criterion: Criterion) -> Column:
    """Return the criterion's flag column in the output of `compute_criteria_flags`."""
    return F.col(f"by_{criterion.name}")


def meets_all_criteria(criteria: Sequence[Criterion]) -> Column:
    """Return a predicate for `compute_criteria_flags` rows that meet all the given criteria."""
    return reduce(operator.and_, map(flag_of, criteria), F.lit(True))
