"""Registry of reports and streaming queries that the CLI can run by name."""

from collections.abc import Callable
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardsift.cli.options import Invocation
from wardsift.model import codes
from wardsift.model.source import DIM_PATIENT, EDIT_EVENTS, FACT_SIGNAL
from wardsift.plans.audit import consent, decisions, reports
from wardsift.plans.cohort import explanation, feasibility, selection
from wardsift.plans.course import scores, stays
from wardsift.plans.identity import duplicates, suggestions
from wardsift.plans.learning import courses, inclusion
from wardsift.plans.quality import feed, integrity, reconciliation
from wardsift.plans.review import latest_values, overview, worklists
from wardsift.streaming import ingest, latest, review, tracking


def _read_signals(ctx: Invocation) -> DataFrame:
    return ctx.source.read(FACT_SIGNAL)


def _read_scores(ctx: Invocation) -> DataFrame:
    return scores.extract_source_scores(_read_signals(ctx))


def _read_stays(ctx: Invocation) -> DataFrame:
    return ctx.source.read(DIM_PATIENT)


def _make_cohort_loader(ctx: Invocation) -> Callable[[], selection.Cohort]:
    return lambda: tracking.current_cohort(ctx.source, ctx.mart)


REPORTS: dict[str, Callable[[Invocation], DataFrame]] = {
    "cohort": lambda ctx: selection.cohort_members(ctx.source),
    "cohort-flags": lambda ctx: explanation.flag_all_patients(ctx.source),
    "cohort-attrition": lambda ctx: explanation.compute_attrition(ctx.source),
    "cohort-consenting": lambda ctx: explanation.select_consenting_members(ctx.source),
    "cohort-drift": lambda ctx: explanation.drift(ctx.source, ctx.mart),
    "cohort-feasibility": lambda ctx: feasibility.estimate_cohort_sizes(ctx.source),
    "overview": lambda ctx: overview.build_patient_overview(ctx.mart, ctx.day),
    "roster": lambda ctx: overview.build_patient_roster(ctx.mart),
    "score-series": lambda ctx: overview.score_series(ctx.mart),
    "worklist-counts": lambda ctx: worklists.count_worklists(ctx.mart),
    "latest-measurements": lambda ctx: latest_values.latest_measurements(
        _read_signals(ctx)
    ),
    "latest-codes": lambda ctx: latest_values.latest_codes(ctx.source),
    "decision-trail": lambda ctx: decisions.decision_trail(ctx.edits),
    "stale-edits": lambda ctx: decisions.stale_edits(ctx.edits),
    "decision-waits": lambda ctx: decisions.decision_waits(ctx.mart, ctx.edits),
    "past-worklists": lambda ctx: decisions.build_worklist_snapshots(
        ctx.mart, ctx.edits, [datetime.combine(ctx.day, time.min)]
    ),
    "backlog": lambda ctx: decisions.compute_daily_backlog(
        ctx.mart, ctx.edits, codes.FIRST_SCREENING_DAY, ctx.day
    ),
    "consent-periods": lambda ctx: consent.build_consent_periods(ctx.mart),
    "scores-with-consent": lambda ctx: consent.scores_with_consent(ctx.mart),
    "unconsented-inclusions": lambda ctx: consent.unconsented_inclusions(ctx.mart),
    "outcomes": lambda ctx: reports.summarise_screening_outcomes(ctx.mart),
    "baseline": lambda ctx: reports.build_baseline_table(ctx.mart, ctx.day),
    "row-counts": lambda ctx: ctx.mart.row_counts(),
    "broken-keys": lambda ctx: integrity.find_foreign_key_violations(ctx.mart),
    "signal-problems": lambda ctx: integrity.signal_problems(ctx.source),
    "conflicting-readings": lambda ctx: integrity.conflicting_readings(
        _read_signals(ctx)
    ),
    "score-differences": lambda ctx: reconciliation.score_differences(
        ctx.source, ctx.mart
    ),
    "outdated-attributes": lambda ctx: reconciliation.outdated_attributes(
        ctx.source, ctx.mart
    ),
    "revised-diagnoses": lambda ctx: reconciliation.revised_diagnoses(
        ctx.source, ctx.mart
    ),
    "lateness": lambda ctx: feed.summarise_daily_lateness(_read_signals(ctx)),
    "lag-quantiles": lambda ctx: feed.estimate_lag_quantiles(_read_signals(ctx)),
    "overlap-losses": lambda ctx: feed.count_losses_by_overlap(_read_signals(ctx)),
    "parameter-coverage": lambda ctx: feed.parameter_coverage(_read_signals(ctx)),
    "daily-scores": lambda ctx: scores.summarise_daily_scores(_read_scores(ctx)),
    "deteriorations": lambda ctx: scores.deteriorations(_read_scores(ctx)),
    "severe-episodes": lambda ctx: scores.severe_episodes(_read_scores(ctx)),
    "graded-admissions": lambda ctx: stays.graded_admissions(ctx.mart),
    "readmissions": lambda ctx: stays.find_readmissions(_read_stays(ctx), ctx.mart),
    "location-times": lambda ctx: stays.location_times(_read_stays(ctx)),
    "persons": lambda ctx: duplicates.persons(_read_stays(ctx)),
    "likely-duplicates": lambda ctx: suggestions.likely_duplicates(_read_stays(ctx)),
    "intake-duplicates": lambda ctx: suggestions.likely_duplicates(
        suggestions.read_all_identities(ctx.source)
    ),
    "inclusion-scores": lambda ctx: inclusion.score_inclusion(ctx.mart, ctx.day).rows,
    "course-clusters": lambda ctx: courses.cluster_courses(ctx.mart).rows,
}

STREAMS: dict[str, Callable[[Invocation, timedelta | None], StreamingQuery]] = {
    "signals": lambda ctx, interval: ingest.ingest_signals(
        ctx.stream(FACT_SIGNAL), ctx.mart, _make_cohort_loader(ctx), every=interval
    ),
    "timely-scores": lambda ctx, interval: ingest.ingest_signals_with_watermark(
        ctx.stream(FACT_SIGNAL), ctx.mart, _make_cohort_loader(ctx), every=interval
    ),
    "admissions": lambda ctx, interval: tracking.start_admissions_stream(
        ctx.stream(DIM_PATIENT), ctx.mart, interval
    ),
    "cohort": lambda ctx, interval: tracking.start_cohort_stream(
        ctx.stream, ctx.mart, every=interval
    ),
    "feed-monitor": lambda ctx, interval: tracking.start_feed_metrics_stream(
        ctx.stream(FACT_SIGNAL), ctx.mart, interval
    ),
    "latest-values": lambda ctx, interval: latest.track_latest_values(
        ctx.stream(FACT_SIGNAL), ctx.mart, interval
    ),
    "register": lambda ctx, interval: review.start_register_stream(
        ctx.stream(EDIT_EVENTS), ctx.mart, interval
    ),
    "worklists": lambda ctx, interval: review.start_worklists_stream(
        ctx.stream(FACT_SIGNAL), ctx.stream(EDIT_EVENTS), ctx.mart, interval
    ),
}
