"""Data quality checks for the source and the mart, and reconciliation between them."""
