"""Defaults for the built-in queries. Every job that depends on a date also takes it as an argument."""

from datetime import date

# The business date that the built-in queries report on.
AS_OF = date(2025, 8, 24)
