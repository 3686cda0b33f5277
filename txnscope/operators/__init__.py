"""Reusable DataFrame operators: group statistics, time windows, ranking and quantiles."""
