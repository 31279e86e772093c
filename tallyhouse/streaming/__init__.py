"""Structured Streaming jobs that keep stored tables up to date.

Records can arrive months late and replayed duplicates even later. Finance needs both handled
correctly, so no job sets a watermark. State is kept in RocksDB, where each micro-batch accesses
only its own keys.
"""
