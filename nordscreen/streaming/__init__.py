"""Incremental and streaming ingestion that keeps stored tables equal to a full run."""
