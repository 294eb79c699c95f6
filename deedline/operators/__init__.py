"""Reusable DataFrame operators: keep-first deduplication, distributed global
ranking and quantiles, exact percentiles, rolling frames, latest-row lookup and
calendar spines."""
