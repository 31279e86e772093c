"""Batch jobs that persist their output: builds, releases, incremental merges and file exchange."""
