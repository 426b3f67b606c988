"""Entry points that run the models on a folder containing an exported mart."""

from pyspark.sql import DataFrame, SparkSession

from wardsift.plans.learning import courses, inclusion
from wardsift.plans.review.queries import AGE_REFERENCE_DATE
from wardsift.sources.mart import Mart


def inclusion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each stored patient's probability of inclusion."""
    return inclusion.score_inclusion(
        Mart.of_export(spark, folder), AGE_REFERENCE_DATE
    ).rows


def gcs_course_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign patients to one of four clusters by the course of their GCS scores."""
    return courses.cluster_courses(Mart.of_export(spark, folder)).rows
