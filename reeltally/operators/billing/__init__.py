"""Trials, charges and partner commissions."""
