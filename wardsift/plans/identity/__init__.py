"""Entity resolution: find patient ids that belong to the same person."""
