"""Lazily built tables of one registry folder.

A ``Registry`` reads the landing tables of a folder and exposes the raw
tables, staging views and marts as DataFrames, each built once per registry
so that composed jobs share one plan per table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from deedline.plans import builders, cleaning, features, market, pricing, staging
from deedline.sources import landing


class Registry:
    """Tables derived from the landing tables in ``folder``.

    ``raw`` may supply already-loaded raw tables (``projects``, ``complaints``,
    ``transactions``) in place of cleaning the landing tables.
    """

    def __init__(self, spark: SparkSession, folder: str | None, raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._raw = dict(raw or {})

    def landing(self, name: str) -> DataFrame:
        return landing.read_table(self.spark, self.folder, name)

    @cached_property
    def raw_projects(self) -> DataFrame:
        if "projects" in self._raw:
            return self._raw["projects"]
        return cleaning.clean_projects(self.landing(landing.PROJECT_FILINGS))

    @cached_property
    def raw_complaints(self) -> DataFrame:
        if "complaints" in self._raw:
            return self._raw["complaints"]
        return cleaning.clean_complaints(self.landing(landing.COMPLAINT_FILINGS))

    @cached_property
    def raw_transactions(self) -> DataFrame:
        if "transactions" in self._raw:
            return self._raw["transactions"]
        return cleaning.clean_transactions(self.landing(landing.DEED_REGISTRATIONS))

    @cached_property
    def stg_projects(self) -> DataFrame:
        return staging.stg_projects(self.raw_projects)

    @cached_property
    def stg_complaints(self) -> DataFrame:
        return staging.stg_complaints(self.raw_complaints)

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return staging.stg_transactions(self.raw_transactions)

    @cached_property
    def stg_builders(self) -> DataFrame:
        return staging.stg_builders(self.stg_projects)

    @cached_property
    def builder_scorecard(self) -> DataFrame:
        return builders.builder_scorecard(self.stg_projects, self.stg_complaints)

    @cached_property
    def supply_demand(self) -> DataFrame:
        return market.supply_demand(self.stg_projects, self.stg_transactions)

    @cached_property
    def price_fairness(self) -> DataFrame:
        return pricing.price_fairness(self.stg_projects, self.stg_transactions)

    @cached_property
    def delay_features(self) -> DataFrame:
        return features.delay_features(self.stg_projects, self.builder_scorecard, self.supply_demand)

    @cached_property
    def delay_features_no_leak(self) -> DataFrame:
        return features.delay_features_no_leak(self.stg_projects, self.stg_complaints, self.supply_demand)

    def check_tables(self) -> dict[str, DataFrame]:
        """The tables the declared data checks run on, by check table name."""
        return {
            "raw_projects": self.raw_projects, "raw_complaints": self.raw_complaints,
            "raw_transactions": self.raw_transactions, "stg_projects": self.stg_projects,
            "stg_builders": self.stg_builders, "stg_complaints": self.stg_complaints,
            "stg_transactions": self.stg_transactions, "builder_scorecard": self.builder_scorecard,
            "supply_demand": self.supply_demand, "price_fairness": self.price_fairness,
            "delay_features": self.delay_features,
        }
