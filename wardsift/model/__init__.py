"""Declarations of source tables, cohort criteria and mart entities."""
