"""Read the source system from a relational database over JDBC."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from wardsift.model.declarations import (
    BIGINT,
    TIMESTAMP_NTZ,
    Criterion,
    SourceTable,
    columns,
)
from wardsift.sources.warehouse import enforce_schema

_HISTOGRAM_BINS = 1024
_TIME_LITERAL = re.compile(r"TIMESTAMP_NTZ '([^']*)'")


@dataclass(frozen=True)
class DatabaseWarehouse:
    """A JDBC source that executors read in parallel using range partitioning.

    Spark pushes filters and projections down to the database. Connection and query errors propagate.

    Attributes:
        options: Spark JDBC options; `url` is required.
        statements: The query for each source table that is not stored under its own name. It must
            alias columns to their declared names and return timestamps with an offset as text.
        connections: The maximum number of concurrent connections per read.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    statements: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def read(
        self,
        table: SourceTable,
        where: str = "1 = 1",
        criteria: Sequence[Criterion] = (),
    ) -> DataFrame:
        """Read rows matching `where` for patients who meet `criteria`, in the declared schema.

        Both filters are applied before the query is partitioned, so that even a small incremental
        load is evenly distributed and the database never counts irrelevant rows.
        """
        statement = f"SELECT * FROM {self._rows_of(table, where, criteria)}"
        return enforce_schema(
            self.query(statement, split_by=table.arrival_column), table
        )

    def members(self, criteria: Sequence[Criterion]) -> DataFrame:
        """Return each `patient_id` that meets all `criteria`. Requires at least one criterion."""
        *other_criteria, last_criterion = criteria
        from_clause = self._rows_of(
            last_criterion.table, last_criterion.where, other_criteria
        )
        ids_df = self.query(
            f"SELECT DISTINCT patient_id FROM {from_clause}", split_by="patient_id"
        )
        return ids_df.to(columns(patient_id=BIGINT))

    def query(
        self, statement: str, split_by: str, renames: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read a query's result, range-partitioned on the integer column `split_by`.

        Column name casing varies between databases, so names are lower-cased before `renames`.
        """
        df = self._fetch(
            statement,
            _build_partition_predicates(split_by, self._even_cuts(statement, split_by)),
        )
        if any(column.dataType == TIMESTAMP_NTZ for column in df.schema):
            _require_utc_jvm(self.spark)
        return df.toDF(*map(str.lower, df.columns)).withColumnsRenamed(
            dict(renames or {})
        )

    def _rows_of(
        self, table: SourceTable, where: str, criteria: Sequence[Criterion]
    ) -> str:
        """Build the subquery and WHERE clause that follow FROM in a query on a source table."""
        conditions = [_TIME_LITERAL.sub(_to_jdbc_timestamp, where)]
        for criterion in criteria:
            from_clause = self._rows_of(criterion.table, criterion.where, ())
            conditions.append(f"patient_id IN (SELECT patient_id FROM {from_clause})")
        statement = self.statements.get(table.name, f"SELECT * FROM {table.name}")
        return f"({statement}) declared WHERE " + " AND ".join(
            f"({cond})" for cond in conditions
        )

    def _even_cuts(self, statement: str, column: str) -> list[int]:
        """Compute boundaries that split the rows into partitions of roughly equal size.

        Equal-width ranges would be skewed, because most of a warehouse's rows are recent.
        """
        values_sql = f"SELECT {column} AS n FROM ({statement}) numbered"
        bounds_sql = f"SELECT MIN(n) AS low, MAX(n) AS high, COUNT(n) AS total FROM ({values_sql}) numbers"
        low, high, total = self._fetch(bounds_sql).first()
        if not total:
            return []
        rows_per_partition = int(total) / self.connections
        boundaries = []
        cumulative_count = 0
        for bin_min, count in self._histogram(
            values_sql, int(low), int(high), fullest=rows_per_partition / 4
        ):
            if cumulative_count >= rows_per_partition * (len(boundaries) + 1):
                boundaries.append(bin_min)
            cumulative_count += count
        return boundaries

    def _histogram(
        self, values_sql: str, low: int, high: int, fullest: float
    ) -> Iterator[tuple[int, int]]:
        """Query each bin's minimum and row count, recursively splitting bins over `fullest` rows."""
        bin_width = (high - low) // _HISTOGRAM_BINS + 1
        bins_df = self._fetch(f"""
            SELECT MIN(n) AS low, MAX(n) AS high, COUNT(n) AS total
            FROM (SELECT n, FLOOR(n / {bin_width}) AS bin_no FROM ({values_sql}) numbers
                  WHERE n BETWEEN {low} AND {high}) binned
            GROUP BY bin_no""")
        for bin_min, bin_max, count in sorted(
            tuple(map(int, row)) for row in bins_df.collect()
        ):
            if count > fullest and 0 < bin_max - bin_min < high - low:
                yield from self._histogram(values_sql, bin_min, bin_max, fullest)
            else:
                yield bin_min, count

    def _fetch(self, statement: str, predicates: list[str] | None = None) -> DataFrame:
        options = {"fetchsize": "10000", **self.options, "preferTimestampNTZ": "true"}
        url = options.pop("url")
        table = f"({statement}) fetched"
        return self.spark.read.jdbc(
            url, table, predicates=predicates, properties=options
        )


def _to_jdbc_timestamp(match: re.Match) -> str:
    """Convert a matched timestamp literal to the portable JDBC escape syntax."""
    return f"{{ts '{datetime.fromisoformat(match[1])}'}}"


def _build_partition_predicates(
    column: str, boundaries: Sequence[int]
) -> list[str] | None:
    """Build non-overlapping predicates that cover every row, even rows inserted during the read."""
    if not boundaries:
        return None
    inner_predicates = (
        f"{column} >= {start} AND {column} < {end}"
        for start, end in pairwise(boundaries)
    )
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


def _require_utc_jvm(spark: SparkSession) -> None:
    """Require a UTC JVM: JDBC reads timestamps in the JVM's time zone, so any other shifts them."""
    time_zone_class = spark._jvm.java.util.TimeZone
    if not time_zone_class.getDefault().hasSameRules(
        time_zone_class.getTimeZone("UTC")
    ):
        raise RuntimeError(
            "start all of Spark's JVMs with -Duser.timezone=UTC to read over JDBC"
        )
