"""Screening cohort selection, eligibility reports and feasibility estimates."""
