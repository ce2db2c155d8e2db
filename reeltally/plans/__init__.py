"""Utilities for scalable query plans: pruning, skew handling and materialization."""
