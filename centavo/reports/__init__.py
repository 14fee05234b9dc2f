"""Metrics for the executive, financial, incentive and customer dashboards.

Reports take silver DataFrames. Unless noted otherwise, they include all transactions regardless of status, keep
duplicates, treat nulls as 0 in sums, and group a null category or income range separately.
"""
