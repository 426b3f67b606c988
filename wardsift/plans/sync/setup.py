"""Set up a mart: create its tables and load its lookup tables. Setup is idempotent."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.errors import SOURCE_EXCEPTIONS, MissingColumnsError
from wardsift.model.declarations import Entity, Lookup
from wardsift.model.entities import MART_TABLES
from wardsift.operators.dedupe import last_per_key
from wardsift.plans.sync.extract import extract
from wardsift.runtime.concurrency import parallel_map
from wardsift.runtime.local import create_local_dataframe
from wardsift.runtime.scratch import materialize
from wardsift.sources.mart import Mart
from wardsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LookupLoad:
    """Result of loading a lookup table: each code's `outcome` and the source error, if any."""

    lookup: Lookup
    codes: DataFrame
    error: str | None


@dataclass(frozen=True)
class SetupReport:
    """The lookup load results and final table row counts of one setup run."""

    loads: Sequence[LookupLoad]
    row_counts: Mapping[str, int]

    def codes(self) -> DataFrame:
        """Return the stored codes of all lookup tables, each marked as added, replaced or kept."""
        return reduce(DataFrame.unionByName, [load.codes for load in self.loads])


def set_up_mart(
    source: Warehouse, mart: Mart, entities: Sequence[Entity] = MART_TABLES
) -> SetupReport:
    """Create missing tables, load every lookup table and report the row counts."""
    missing_tables = [
        table for table in map(mart.table, entities) if not table.exists()
    ]
    parallel_map(
        mart.spark,
        lambda table: table.replace(table.read(), based_on=0),
        missing_tables,
    )

    lookups = [entity for entity in entities if isinstance(entity, Lookup)]
    loads = parallel_map(mart.spark, partial(load_lookup, source, mart), lookups)

    row_counts = dict(
        sorted(mart.row_counts(entities).select("table_name", "row_count").collect())
    )
    log.info("rows after setup: %s", row_counts)
    return SetupReport(loads, row_counts)


def read_current_codes(source: Warehouse, lookup: Lookup) -> DataFrame:
    """Return the latest source record per code, or the fixed codes if the lookup has no source."""
    if lookup.source is None:
        return create_local_dataframe(
            source.spark, lookup.fixed_codes.items(), lookup.schema
        )
    if missing_columns := [
        name for name in lookup.schema.names if lookup.source_type(name) is None
    ]:
        raise MissingColumnsError(
            f"the source of {lookup.name} lacks the columns {missing_columns}"
        )
    codes_df = extract(source, lookup).dropna(subset=lookup.key)
    return last_per_key(codes_df, lookup.key, lookup.arrival).select(
        lookup.schema.names
    )


def load_lookup(source: Warehouse, mart: Mart, lookup: Lookup) -> LookupLoad:
    """Upsert rows by code. Codes deleted from the source are kept, as old rows reference them.

    An empty or unreadable source leaves the lookup table unchanged. A source that is missing a
    declared column raises MissingColumnsError, because retrying will not fix it.
    """
    table = mart.table(lookup)
    join_key = list(lookup.key)
    error = None
    version = table.version()
    existing_df = table.read()
    try:
        source_codes = materialize(read_current_codes(source, lookup), "codes")
    except SOURCE_EXCEPTIONS as exc:
        log.warning("%s is left unchanged: %s", lookup.name, exc)
        loaded_df, error = existing_df.limit(0), str(exc)
    else:
        loaded_df = source_codes.rows
        if source_codes.count:
            table.replace(
                existing_df.join(loaded_df, join_key, "left_anti").unionByName(
                    loaded_df
                ),
                version,
            )

    outcome = (
        F.when(F.col("was_stored").isNull(), "added")
        .when(F.col("was_loaded"), "replaced")
        .otherwise("kept")
    )
    codes_df = (
        table.read()
        .join(
            existing_df.select(*join_key, F.lit(True).alias("was_stored")),
            join_key,
            "left",
        )
        .join(
            loaded_df.select(*join_key, F.lit(True).alias("was_loaded")),
            join_key,
            "left",
        )
        .withColumns({"lookup_name": F.lit(lookup.list_name), "outcome": outcome})
        .select("lookup_name", *lookup.schema.names, "outcome")
    )
    return LookupLoad(lookup, codes_df, error)
