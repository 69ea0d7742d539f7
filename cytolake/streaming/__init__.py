"""Incremental merges into stored tables, shared by batch jobs and Structured Streaming queries."""
