"""Incremental jobs: keyed upserts and the streaming latest-lab table."""
