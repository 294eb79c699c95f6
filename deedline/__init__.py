"""deedline: Spark jobs for a residential real-estate registry.

The package cleans landed project filings, complaints and sale deeds, and
builds builder scorecards, quarterly supply and demand, launch-price
benchmarks, dashboard datasets, data-quality checks and a delay model, all
as DataFrame functions planned by Catalyst.
"""

__version__ = "0.1.0"
