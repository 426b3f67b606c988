"""Long-running screening service that syncs, applies edits and refreshes worklists concurrently.

Each of the three jobs is a streaming query triggered by Spark and is the only writer of its tables.
Edits for an unknown patient are applied after the sync that loads that patient.
All state that must survive a restart is persisted in the mart.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardsift.errors import SOURCE_EXCEPTIONS
from wardsift.functions.times import time_literal
from wardsift.model import codes
from wardsift.model.declarations import TIMESTAMP_NTZ, Entity, columns
from wardsift.model.entities import LOOKUP_TABLES, REGISTER
from wardsift.plans.review.worklists import publish_worklists, refresh_worklists
from wardsift.plans.sync.quarantine import OrphanRowsError
from wardsift.plans.sync.run import COUNTS_SCHEMA, Sync
from wardsift.plans.sync.setup import set_up_mart
from wardsift.runtime.scratch import scratch_path, scratch_scope
from wardsift.streaming.review import RegisterWriter
from wardsift.streaming.running import to_interval_string

log = logging.getLogger(__name__)

# Row counts for each sync run completed by the service.
SYNC_RUNS = Entity(
    "sync_runs", StructType([*columns(run_at=TIMESTAMP_NTZ), *COUNTS_SCHEMA])
)


class ScreeningService:
    """Runs a sync periodically, applies a stream of edits, and republishes the worklists.

    Use it as a context manager, or call `start` and `stop`.
    """

    def __init__(
        self,
        sync: Sync,
        edits: DataFrame,
        sync_every: timedelta = codes.SYNC_PERIOD,
        refresh_every: timedelta = timedelta(seconds=30),
        edits_every: timedelta = timedelta(seconds=1),
        clock: Callable[[], datetime] = datetime.now,
    ) -> None:
        self._sync = sync
        self._mart = sync.mart
        self._edits = edits
        self._register = RegisterWriter(sync.mart)
        self._sync_every = sync_every
        self._refresh_every = refresh_every
        self._edits_every = edits_every
        self._clock = clock
        self._queries: dict[str, StreamingQuery] = {}
        self._stopping = threading.Event()
        self._refreshing = threading.Lock()
        self._published_state: tuple | None = None

    def __enter__(self) -> ScreeningService:
        self.start()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.stop()

    def start(self) -> None:
        """Set up the mart and run a catch-up sync if needed, then start the three queries.

        The sync is skipped if one ran recently, so a crash loop cannot overload the source.
        """
        self._stopping.clear()
        if not all(self._mart.table(lookup).version() for lookup in LOOKUP_TABLES):
            with scratch_scope(self._mart.spark):
                set_up_mart(self._sync.source, self._mart)
        is_recent = F.col("run_at") > time_literal(self._clock() - self._sync_every)
        if self._mart.read(SYNC_RUNS).filter(is_recent).isEmpty():
            self._run_sync()
        self._queries["edits"] = self._register.follow(self._edits, self._edits_every)
        self._queries["sync"] = self._repeat(self._try_sync, self._sync_every)
        self._queries["refresh"] = self._repeat(self.refresh, self._refresh_every)

    def refresh(self) -> None:
        """Publish the worklists if the date or any input table has changed since the last refresh."""
        with self._refreshing, scratch_scope(self._mart.spark):
            today = self._clock().date()
            input_entities = (*LOOKUP_TABLES, *self._sync.entities, REGISTER)
            state = (
                today,
                *(self._mart.table(entity).version() for entity in input_entities),
            )
            if state != self._published_state:
                publish_worklists(self._mart, refresh_worklists(self._mart, today))
                self._published_state = state

    def settle(self) -> None:
        """Block until the published worklists reflect all available edits."""
        self._queries["edits"].processAllAvailable()
        self._register.catch_up()
        self.refresh()

    def wait(self) -> None:
        """Block until the service is stopped or a query terminates, propagating any query failure."""
        while not self._stopping.wait(timeout=1):
            for query in list(self._queries.values()):
                if not query.isActive:
                    query.awaitTermination()
                    return

    def stop(self, timeout: timedelta = timedelta(minutes=1)) -> None:
        """Wait up to `timeout` for active micro-batches, then stop. Interrupted work is rerun later."""
        self._stopping.set()
        deadline = time.monotonic() + timeout.total_seconds()
        while self._queries:
            _, query = self._queries.popitem()
            while query.status["isTriggerActive"] and time.monotonic() < deadline:
                time.sleep(0.05)
            query.stop()

    def _run_sync(self) -> None:
        with scratch_scope(self._mart.spark):
            report = self._sync.run(self._clock())
            counts_df = report.counts().withColumn(
                "run_at", time_literal(report.run_at)
            )
            self._mart.table(SYNC_RUNS).append(counts_df.coalesce(1))
            self._mart.compact_crowded(SYNC_RUNS)
        self._register.catch_up()

    def _try_sync(self) -> None:
        """Run a sync, logging source and orphan-row errors so worklists stay available in an outage."""
        try:
            self._run_sync()
        except (*SOURCE_EXCEPTIONS, OrphanRowsError):
            log.exception(
                "the sync failed and will be tried again in %s", self._sync_every
            )

    def _repeat(self, job: Callable[[], None], every: timedelta) -> StreamingQuery:
        """Run `job` on each trigger of a rate stream except the first, which fires immediately."""
        spark = self._mart.spark

        def run_job(_batch_df: DataFrame, batch_id: int) -> None:
            if batch_id and not self._stopping.is_set():
                job()

        rate_df = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        return (
            rate_df.writeStream.option(
                "checkpointLocation", scratch_path(spark, "ticks")
            )
            .trigger(processingTime=to_interval_string(every))
            .foreachBatch(run_job)
            .start()
        )
