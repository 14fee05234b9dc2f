"""Medallion tables, data quality checks and analytics for a payments business that earns fees and pays cashback."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
