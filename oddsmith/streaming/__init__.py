"""Structured Streaming jobs that process run log and request log files as they arrive.

Each row must be counted exactly once, however late it or a duplicate arrives, so these streams use
no watermark. Deduplication state is kept indefinitely on disk in Spark's RocksDB state store.
"""
