"""Screening audit jobs: decision trails, consent compliance, reports and the export."""
