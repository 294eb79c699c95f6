"""Analytical plans: cleaning, staging, marts, reports, dashboard datasets,
data checks, loads and the delay model."""
