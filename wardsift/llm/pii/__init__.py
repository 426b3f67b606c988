"""Detect PII by its format and by the contexts in which known formats appear."""
