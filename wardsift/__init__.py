"""Cohort selection, incremental sync and screening worklists for clinical registers, on Spark."""

__version__ = "0.2.0"
