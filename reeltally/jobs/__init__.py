"""Batch jobs that write the daily report, its history, extracts and incremental tables to a store."""
