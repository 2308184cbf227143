"""Pipelines that publish or update tables in order: refresh, restart, incremental load, backfill."""
