"""Spark MLlib models trained on the mart."""
