"""Mart loading: setup, periodic sync, quarantine and repairs."""
