"""Classify documents by their text and the reputation of their source site."""
