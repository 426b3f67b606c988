"""Tests for the inclusion model and clinical course clustering."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.hospital import TODAY
from tests.support import parse_timestamp, rows_of, run_sql
from wardsift.model.entities import GCS_SCORE, GENERAL_CONSENT, PATIENTS, REGISTER
from wardsift.plans.learning.courses import cluster_courses
from wardsift.plans.learning.inclusion import score_inclusion
from wardsift.runtime.local import create_local_dataframe
from wardsift.sources.mart import Mart


def make_mart(spark, tables):
    mart = Mart.trial(spark)
    for entity, rows in tables.items():
        mart.table(entity).replace(create_local_dataframe(spark, rows, entity.schema))
    return mart


def test_held_out_auc_exceeds_threshold(spark, sample_tables):
    scores = score_inclusion(Mart.of_export(spark, str(sample_tables / "sf0.1")), TODAY)
    rows = scores.rows.collect()
    included, excluded = (
        np.array([row.p_include for row in rows if row.known_label == label])
        for label in (1, 0)
    )
    auc = (np.sign(included[:, None] - excluded).mean() + 1) / 2
    assert auc > 0.75
    assert scores.held_out_auc == pytest.approx(auc, abs=0.005)


def test_own_label_does_not_leak_into_patient_probability(spark, awkward_tables):
    def predict_probabilities():
        return dict(
            rows_of(score_inclusion(mart, TODAY).rows, "patient_id", "p_include")
        )

    mart = Mart.trial(spark, str(awkward_tables))
    before = predict_probabilities()
    assert len(before) == mart.read(PATIENTS).count()
    assert all(0 <= probability <= 1 for probability in before.values())

    included_df = mart.read(REGISTER).filter("register_confirmed = 'Ja'")
    patient_id = min(
        pid for (pid,) in rows_of(included_df, "patient_id") if pid in before
    )
    flipped_df = included_df.filter(F.col("patient_id") == patient_id).replace(
        "Ja", "Nein"
    )
    mart.table(REGISTER).upsert(flipped_df)
    after = predict_probabilities()
    assert after[patient_id] == before[patient_id] and after != before


def test_probability_defaults_to_half_with_too_few_labels(spark):
    patients = [(pid, None, None, None) for pid in range(5)]
    register = [(0, "Ja", 0), (1, "Ja", 1), (2, "Nein", 2), (3, "nein", 3)]
    scores = score_inclusion(
        make_mart(spark, {PATIENTS: patients, REGISTER: register}), TODAY
    )
    labels = [1, 1, 0, None, None]
    assert rows_of(scores.rows) == [
        (pid, label, 0.5) for pid, label in enumerate(labels)
    ]
    assert scores.held_out_auc is None


def test_model_distinguishes_arbitrary_consent_codes(spark):
    patient_ids = range(200)
    consent_time = datetime(2026, 6, 1)
    tables = {
        PATIENTS: [
            (pid, date(1950 + pid % 50, 1, 1 + pid % 7), None, None)
            for pid in patient_ids
        ],
        REGISTER: [(pid, ["Nein", "Ja"][pid % 2], pid) for pid in patient_ids],
        GENERAL_CONSENT: [
            (pid, pid, consent_time, [17, 2**40][pid % 2]) for pid in patient_ids
        ],
    }
    assert score_inclusion(make_mart(spark, tables), TODAY).held_out_auc > 0.99


def assert_converged(clusters, k):
    """Assert at least 99% of points belong to the nearest centroid and reported centroids match."""
    rows = np.array(rows_of(clusters.rows.drop("patient_id")))
    points = rows[:, :4]
    labels = rows[:, 4].astype(int)
    assert set(labels) == set(range(k))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(k)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (
        np.mean(distances[range(len(points)), labels] <= distances.min(axis=1) + 1e-9)
        >= 0.99
    )
    assert list(centroids[:, 3]) == sorted(centroids[:, 3])
    assert np.allclose(
        clusters.courses, np.column_stack([centroids, np.bincount(labels)])
    )


def test_course_clustering_on_sample_tables(spark, sample_tables):
    data_dir = sample_tables / "sf0.01"
    clusters = cluster_courses(Mart.of_export(spark, str(data_dir)))
    assert_converged(clusters, 4)
    sql = """
        SELECT patient_id, arg_min(gcs_value, time_stamp), arg_max(gcs_value, time_stamp),
               min(gcs_value), avg(gcs_value)
        FROM mart_gcs_score WHERE time_stamp IS NOT NULL AND gcs_value BETWEEN 3 AND 15
        GROUP BY patient_id HAVING count(*) >= 3 ORDER BY patient_id
    """
    expected = run_sql(data_dir, sql)
    assert np.allclose(rows_of(clusters.rows.drop("cluster_no")), expected, rtol=1e-12)


@pytest.mark.parametrize(
    "levels, count",
    [([7] * 5, 1), ([3, 3, 9, 15], 3), ([3] * 40 + [3.000001, 3.0001, 3.01, 15], 4)],
    ids=["one point", "three points", "points at very different distances"],
)
def test_no_cluster_is_empty(spark, levels, count):
    scores = [
        (
            3 * pid + hour,
            pid,
            parse_timestamp("2026-06-01") + timedelta(hours=hour),
            float(level),
        )
        for pid, level in enumerate(levels)
        for hour in range(3)
    ]
    assert_converged(cluster_courses(make_mart(spark, {GCS_SCORE: scores})), count)


def test_empty_mart_yields_no_clusters(spark):
    clusters = cluster_courses(Mart.trial(spark))
    assert (clusters.rows.collect(), clusters.courses) == ([], [])
