"""Readers that load the five input tables from files or a database with their declared schemas."""
