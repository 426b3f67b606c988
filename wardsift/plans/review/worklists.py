"""Build and publish the pending, included and excluded worklists, most severe patients first."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.clinical import worklist_counts
from wardsift.model import codes
from wardsift.model.declarations import BIGINT, INT, TEXT, Entity, columns
from wardsift.model.entities import PATIENTS
from wardsift.operators.ranking import rank_rows
from wardsift.plans.review.overview import build_patient_overview
from wardsift.plans.review.register import with_decision
from wardsift.runtime.local import create_local_dataframe
from wardsift.runtime.scratch import SizedFrame
from wardsift.sources.mart import Mart

log = logging.getLogger(__name__)

# Columns shown on every worklist, followed by those shown only on the pending worklist.
_COMMON_COLUMNS = dict(
    patient_id=BIGINT,
    worklist=TEXT,
    list_rank=BIGINT,
    registered=TEXT,
    social_security=TEXT,
    last_name=TEXT,
    first_name=TEXT,
)
_PENDING_ONLY_COLUMNS = dict(
    admission_day=TEXT,
    icu=TEXT,
    bed_id=BIGINT,
    status=TEXT,
    consent_general=TEXT,
    consent_unit=TEXT,
    age=INT,
    gcs_display=TEXT,
)

PUBLISHED_LISTS = Entity(
    "worklists", columns(**_COMMON_COLUMNS, **_PENDING_ONLY_COLUMNS)
)
PUBLISHED_SIZES = Entity("worklist_sizes", columns(worklist=TEXT, patients=BIGINT))


@dataclass(frozen=True)
class Worklists:
    """Patient rows for all three worklists, with `worklist` and `list_rank`, plus list sizes."""

    rows: DataFrame
    sizes: Mapping[str, int]

    def named(self, worklist: str) -> DataFrame:
        """Return the given worklist's display columns, ordered by rank."""
        if worklist not in codes.DECISIONS:
            raise ValueError(f"unknown worklist {worklist!r}")
        display_columns = (
            _COMMON_COLUMNS | _PENDING_ONLY_COLUMNS
            if worklist == "pending"
            else _COMMON_COLUMNS
        )
        worklist_df = self.rows.filter(F.col("worklist") == worklist)
        return (
            worklist_df.select(*display_columns).drop("worklist").orderBy("list_rank")
        )

    def stacked(self) -> DataFrame:
        """Return all worklists in one DataFrame, with pending-only columns null on other lists."""
        is_pending = F.col("worklist") == "pending"
        masked_columns = (
            F.when(is_pending, F.col(name)).alias(name)
            for name in _PENDING_ONLY_COLUMNS
        )
        return self.rows.select(*_COMMON_COLUMNS, *masked_columns)


def refresh_worklists(mart: Mart, reference_date: date) -> Worklists:
    """Build the worklists from the current mart and register, with ages as of `reference_date`."""
    return rank_worklists(
        with_decision(build_patient_overview(mart, reference_date), mart)
    )


def rank_worklists(patients: DataFrame) -> Worklists:
    """Rank patients by `gcs_latest` within each `worklist`, dropping rows with a null worklist."""
    listed_df = patients.filter(F.col("worklist").isNotNull())
    ranked = rank_rows(listed_df, _severity_order(), per_list="worklist")
    sizes = {name: ranked.sizes.get(name, 0) for name in codes.DECISIONS}
    log.info("worklist sizes: %s", sizes)
    return Worklists(ranked.rows, sizes)


def publish_worklists(mart: Mart, worklists: Worklists) -> None:
    """Publish the worklists, then their sizes.

    The worklists are written in a single commit, so readers never see a patient on two of them.
    """
    mart.publish(PUBLISHED_LISTS, worklists.stacked())
    publish_sizes(mart, PUBLISHED_SIZES, worklists.sizes)


def read_published_worklists(mart: Mart) -> Worklists:
    """Read the most recently published worklists."""
    return Worklists(
        mart.read(PUBLISHED_LISTS), dict(mart.read(PUBLISHED_SIZES).collect())
    )


def publish_sizes(mart: Mart, table: Entity, sizes: Mapping[str, int]) -> None:
    """Overwrite `table` with the worklist sizes as (`worklist`, `patients`) rows."""
    mart.publish(
        table,
        create_local_dataframe(mart.spark, sizes.items(), table.schema).coalesce(1),
    )


def count_worklists(mart: Mart, patient_ids: SizedFrame | None = None) -> DataFrame:
    """Return one row of total, per-worklist and `unlisted` counts, for `patient_ids` if given."""
    worklist = F.col("worklist")
    return with_decision(
        mart.table(PATIENTS).read(among=patient_ids), mart, patient_ids
    ).agg(
        F.count("*").alias("patients"),
        *worklist_counts(worklist),
        F.count_if(worklist.isNull()).alias("unlisted"),
    )


def sort_worklist(
    patients: DataFrame, order_by: Sequence[tuple[str, str]]
) -> DataFrame:
    """Rank a worklist by (column, "asc" or "desc") pairs, treating null as the smallest value.

    Ties are broken by the existing `list_rank` if present, otherwise by severity.
    """
    directions = {"asc": F.asc_nulls_first, "desc": F.desc_nulls_last}
    if unknown := {direction for _, direction in order_by} - directions.keys():
        raise ValueError(f"unknown sort directions {sorted(unknown)}")
    sort_columns = [directions[direction](column) for column, direction in order_by]
    tiebreakers = (
        ["list_rank"] if "list_rank" in patients.columns else _severity_order()
    )
    return rank_rows(patients, [*sort_columns, *tiebreakers]).rows


def _severity_order() -> list[Column]:
    return [F.asc_nulls_last("gcs_latest"), F.asc("patient_id")]
