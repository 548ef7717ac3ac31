"""Structured Streaming jobs: keep the fact table and the raw table current as inputs arrive."""
