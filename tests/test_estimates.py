"""Tests that sketch estimates stay close to exact results, even beyond sketch capacity."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import run_sql
from wardsift.model.source import DIM_PATIENT, FACT_SIGNAL
from wardsift.plans.cohort.queries import approx_cohort_feasibility
from wardsift.plans.quality.queries import (
    approx_lag_quantiles,
    approx_parameter_coverage,
)


@pytest.fixture(scope="module")
def many_patients(spark, tmp_path_factory):
    """Write synthetic tables with more patients than a sketch retains and one very rare code."""
    folder = tmp_path_factory.mktemp("many")
    patients_df = spark.range(600_000).select(F.col("id").alias("src_seq"))
    patients_df = patients_df.withColumn("patient_id", F.col("src_seq"))
    time_expr = "TIMESTAMP_NTZ '2026-04-01' + make_dt_interval(src_seq % 90)"
    exprs_by_table = {
        DIM_PATIENT: [
            f"{time_expr} AS addmission_date",
            "src_seq % 7 div 5 AS logical_unit_id",
        ],
        FACT_SIGNAL: [
            "25671L AS parameter_id",
            "if(src_seq % 50000 = 0, 9, src_seq % 11 div 8) AS text_id",
            f"{time_expr} AS time_stamp",
            f"{time_expr} + make_dt_interval(0, 0, 0, hash(src_seq) / 1e5) AS loaded_at",
        ],
    }
    for table, exprs in exprs_by_table.items():
        df = patients_df.selectExpr("*", *exprs).to(table.schema)
        df.write.parquet(str(folder / f"{table.name}.parquet"))
    return folder


@pytest.fixture(params=["awkward_tables", "many_patients"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_cohort_sizes_are_within_tolerance(spark, folder):
    def group_patients_by(key_expr, from_clause):
        groups = run_sql(
            folder,
            f"SELECT {key_expr}, list(patient_id) FROM {from_clause} GROUP BY ALL",
        )
        return {key: set(patient_ids) for key, patient_ids in groups if key is not None}

    ids_by_diagnosis = group_patients_by(
        "text_id", "fact_signal WHERE parameter_id = 25671"
    )
    ids_by_unit = group_patients_by("logical_unit_id", "dim_patient")
    recent_ids = group_patients_by("addmission_date >= '2026-05-01'", "dim_patient")[
        True
    ]

    estimates = approx_cohort_feasibility(spark, str(folder)).collect()
    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == len(ids_by_diagnosis) * len(ids_by_unit)
    )
    for code, unit, estimate in estimates:
        tolerance = max(2, 0.02 * len(ids_by_diagnosis[code] | ids_by_unit[unit]))
        assert (
            abs(estimate - len(ids_by_diagnosis[code] & ids_by_unit[unit] & recent_ids))
            <= tolerance
        )


def test_parameter_coverage_is_within_tolerance(spark, folder):
    statement = """
        SELECT parameter_id, coalesce(month, 'all'), count(*), count(DISTINCT patient_id)
        FROM (SELECT *, strftime(time_stamp, '%Y-%m') AS month FROM fact_signal)
        WHERE parameter_id IS NOT NULL AND month IS NOT NULL
        GROUP BY parameter_id, ROLLUP (month)
    """
    exact = {row[:2]: row[2:] for row in run_sql(folder, statement)}
    actual = {
        row[:2]: row[2:]
        for row in approx_parameter_coverage(spark, str(folder)).collect()
    }
    assert actual == {
        group: (n_signals, pytest.approx(n_patients, rel=0.05, abs=2))
        for group, (n_signals, n_patients) in exact.items()
    }


def test_lag_quantiles_are_within_rank_error(spark, folder):
    statement = """
        SELECT parameter_id, list_sort(list(date_diff('microsecond', time_stamp, loaded_at) / 1e6))
        FROM fact_signal
        WHERE parameter_id IS NOT NULL AND time_stamp IS NOT NULL AND loaded_at IS NOT NULL
        GROUP BY ALL
    """
    exact = dict(run_sql(folder, statement))
    actual = approx_lag_quantiles(spark, str(folder)).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (key, len(exact[key])) for key in exact
    )
    for parameter_id, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count + 1), count)
            assert (
                exact[parameter_id][min_rank - 1]
                <= estimate
                <= exact[parameter_id][max_rank - 1]
            )
