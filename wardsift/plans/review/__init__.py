"""The patient overview, worklists and register used by study staff."""
