"""Structured Streaming jobs: incremental ingest and live sprint reports."""
