"""Structured Streaming jobs: incremental audit, file loading, cleanup and monthly KPIs."""
