"""Screen intensive-care patients for a register."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import partial

from wardsift.cli.catalogue import REPORTS, STREAMS
from wardsift.cli.options import Invocation, UsageError, add_options
from wardsift.functions.predicates import is_after_day, number_filter, text_filter
from wardsift.model.codes import DECISIONS
from wardsift.model.entities import MART_TABLES, OTHER_CONSENTS, RETIRED_IDS
from wardsift.model.source import DIM_PATIENT, EDIT_EVENTS, FACT_SIGNAL
from wardsift.plans.audit.reports import export_register
from wardsift.plans.cohort.selection import select_cohort
from wardsift.plans.identity.duplicates import persons
from wardsift.plans.identity.merging import merge_patients
from wardsift.plans.review.register import apply_edits
from wardsift.plans.review.screening import screen_without_mart, sync_and_refresh
from wardsift.plans.review.worklists import (
    publish_worklists,
    read_published_worklists,
    refresh_worklists,
    sort_worklist,
)
from wardsift.plans.sync.purge import purge_former_members
from wardsift.plans.sync.quarantine import OrphanRowsError
from wardsift.plans.sync.repair import release_quarantined, deduplicate_table
from wardsift.plans.sync.series import split_signals
from wardsift.plans.sync.setup import set_up_mart
from wardsift.runtime.session import get_or_create_session
from wardsift.streaming.service import ScreeningService

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardsift").setLevel(logging.INFO)
    try:
        options.command(Invocation(get_or_create_session(), options))
    except UsageError as error:
        parser.error(str(error))
    except OrphanRowsError as error:
        log.error("the sync stopped: %s", error)
        return 1
    return 0


def _setup(ctx: Invocation) -> None:
    """Create the mart's tables and load or reload its code lists."""
    set_up_mart(ctx.source, ctx.mart)


def _sync(ctx: Invocation) -> None:
    """Copy the cohort's new rows from the source into the mart."""
    ctx.sync.run(ctx.run_at).counts().show(truncate=False)


def _refresh(ctx: Invocation) -> None:
    """Rebuild and publish the three worklists."""
    publish_worklists(ctx.mart, refresh_worklists(ctx.mart, ctx.day))


def _run(ctx: Invocation) -> None:
    """Sync, then publish the worklists."""
    report, worklists = sync_and_refresh(ctx.sync, ctx.run_at, ctx.day)
    publish_worklists(ctx.mart, worklists)
    report.counts().show(truncate=False)


def _list(ctx: Invocation) -> None:
    """Filter and sort one of the published worklists."""
    patients = read_published_worklists(ctx.mart).named(ctx.options.name)
    for column, op, *text in ctx.options.text:
        patients = patients.filter(text_filter(column, op, *text))
    for op, *bounds in ctx.options.age:
        patients = patients.filter(number_filter("age", op, *map(float, bounds)))
    if ctx.options.admitted_after:
        patients = patients.filter(
            is_after_day("admission_day", ctx.options.admitted_after)
        )
    ctx.deliver(sort_worklist(patients, ctx.options.sort).orderBy("list_rank"))


def _edits(ctx: Invocation) -> None:
    """Apply the edit log to the register."""
    apply_edits(ctx.mart, ctx.edit_log.read_every_file_checked(EDIT_EVENTS))


def _serve(ctx: Invocation) -> None:
    """Keep syncing, applying edits and publishing worklists until stopped."""
    with ScreeningService(ctx.sync, ctx.stream(EDIT_EVENTS)) as service:
        with suppress(KeyboardInterrupt):
            service.wait()


def _stream(ctx: Invocation) -> None:
    """Run one streaming job."""
    trigger_interval = (
        timedelta(seconds=ctx.options.every) if ctx.options.every else None
    )
    STREAMS[ctx.options.name](ctx, trigger_interval).awaitTermination()


def _screen(ctx: Invocation) -> None:
    """List the undecided cohort patients straight from the source, without a mart."""
    ctx.deliver(screen_without_mart(ctx.source, ctx.edits).orderBy("list_rank"))


def _split(ctx: Invocation) -> None:
    """Write the scores and consents of all patients as one new table per series."""
    for name, df in split_signals(ctx.source.read(FACT_SIGNAL)).tables().items():
        df.write.parquet(f"{ctx.options.folder}/{name}.parquet")


def _report(ctx: Invocation) -> None:
    """Run one report or check."""
    ctx.deliver(REPORTS[ctx.options.name](ctx))


def _sql(ctx: Invocation) -> None:
    """Run a Spark SQL statement over the mart's tables."""
    ctx.deliver(ctx.mart.sql(ctx.options.statement))


def _export(ctx: Invocation) -> None:
    """Export the included patients and print the folder that holds them."""
    print(export_register(ctx.mart, ctx.options.folder))


def _repair(ctx: Invocation) -> None:
    """Store quarantined rows whose codes are known by now, and remove repeated admissions."""
    release_quarantined(ctx.mart)
    deduplicate_table(ctx.mart)


def _merge(ctx: Invocation) -> None:
    """Apply the edit log, if there is one, and fold the ids that are one person into one."""
    if ctx.options.groups:
        groups = ctx.spark.read.parquet(ctx.options.groups)
    else:
        groups = persons(ctx.source.read(DIM_PATIENT))
    edits = (
        ctx.edit_log.read_every_file_checked(EDIT_EVENTS) if ctx.has_edit_log else None
    )
    merge_patients(ctx.mart, groups, edits=edits)


def _purge(ctx: Invocation) -> None:
    """Remove the patients who are neither in the cohort nor included in the register."""
    purge_former_members(ctx.mart, select_cohort(ctx.source))


def _compact(ctx: Invocation) -> None:
    """Rewrite each table as one folder, and print the paths that are no longer read."""
    for entity in (*MART_TABLES, OTHER_CONSENTS, RETIRED_IDS):
        ctx.mart.table(entity).compact()
    for path in ctx.mart.superseded_paths():
        print(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Invocation], None], *groups: str) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        add_options(subparser, *groups)
        return subparser

    add(_setup, "source", "mart")
    add(_sync, "source", "mart", "sync", "run_at")
    add(_refresh, "mart", "day")
    add(_run, "source", "mart", "sync", "run_at", "day")
    list_parser = add(_list, "mart", "output")
    list_parser.add_argument("name", choices=DECISIONS)
    add_repeatable = partial(list_parser.add_argument, action="append", default=[])
    add_repeatable(
        "--text",
        nargs="+",
        help="a column, a test and a text: last_name starts_with br",
    )
    add_repeatable("--age", nargs="+", help="a test and its bounds: in_range 18 65")
    add_repeatable("--sort", nargs=2, metavar=("COLUMN", "asc|desc"))
    list_parser.add_argument("--admitted-after", type=date.fromisoformat, metavar="DAY")
    add(_edits, "source", "edits", "mart")
    add(_serve, "source", "edits", "mart", "sync", "stream")
    stream_parser = add(_stream, "source", "edits", "mart", "stream")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", type=float, help="seconds between batches (default: run once)"
    )
    add(_screen, "source", "edits", "output")
    add(_split, "source").add_argument("folder")
    add(_report, "source", "edits", "mart", "day", "output").add_argument(
        "name", choices=REPORTS
    )
    add(_sql, "mart", "output").add_argument("statement")
    add(_export, "mart").add_argument("folder")
    add(_repair, "mart")
    add(_merge, "source", "edits", "mart").add_argument(
        "--groups",
        help="a Parquet table of patient_id and person_id (default: by exact evidence)",
    )
    add(_purge, "source", "mart")
    add(_compact, "mart")
    return parser
