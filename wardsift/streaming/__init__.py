"""Structured Streaming jobs that keep mart tables up to date.

Each job stores its checkpoint inside the mart and applies micro-batches idempotently, so it can be
stopped and restarted at any time. With a trigger interval (`every`), a job runs until it is
stopped; without one, it processes all available data and terminates.
"""
