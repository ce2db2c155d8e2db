"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must not be dropped, so there are no watermarks. Spark's state store
holds only state bounded by the number of calendar periods. State that grows with the user count is
kept in tables partitioned by time or user, and each micro-batch reads only the affected partitions.
"""
