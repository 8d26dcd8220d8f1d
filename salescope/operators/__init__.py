"""Reusable DataFrame operators: versions, lookups, ranking, quantiles, cleaning, profiling."""
