"""One job per published table or report, each a function of (spark, folder).

``folder`` holds the landing tables as ``<name>.parquet``. Every job reads
the whole landing tables it needs and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedline.catalog import Registry
from deedline.plans import (
    builder_names, builders, complaints, features, filings, forecasts, loads, market, mart_refresh, measures, model, nowcast, price_index as prices, pricing,
    quality, reports, staging, training,
)
from deedline.sources import csv_drop, landing, listings, sinks
from deedline.streaming import deed_stream


def _reg(spark: SparkSession, folder: str) -> Registry:
    return Registry(spark, folder)


# cleaning and staging
def clean_projects(spark: SparkSession, folder: str) -> DataFrame:
    return _reg(spark, folder).raw_projects


def clean_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return _reg(spark, folder).raw_complaints


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _reg(spark, folder).raw_transactions


def stg_projects(spark: SparkSession, folder: str) -> DataFrame:
    return _reg(spark, folder).stg_projects


def stg_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return _reg(spark, folder).stg_complaints


def stg_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _reg(spark, folder).stg_transactions


def stg_builders(spark: SparkSession, folder: str) -> DataFrame:
    return _reg(spark, folder).stg_builders


def project_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return staging.project_outcomes(_reg(spark, folder).stg_projects)


# landed lines that the loads leave out
def project_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return filings.project_revisions(landing.read_table(spark, folder, landing.PROJECT_FILINGS))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected lines as landed to the quarantine table, and return where and why each was rejected."""
    feeds = (landing.PROJECT_FILINGS, landing.COMPLAINT_FILINGS, landing.DEED_REGISTRATIONS)
    rows = filings.rejected_lines(*[landing.read_table(spark, folder, feed) for feed in feeds])
    written = sinks.write_table(rows, f"{sinks.warehouse_root(spark)}/quarantine")
    return spark.read.parquet(written.path).select(
        "feed", "source_file", "line_no", "reason", "record_id", "kept_file", "kept_line"
    )


# builders
def resolve_builders(spark: SparkSession, folder: str) -> DataFrame:
    r = _reg(spark, folder)
    return builder_names.resolve_builders(r.stg_projects, r.stg_complaints)


def complaint_summary(spark: SparkSession, folder: str) -> DataFrame:
    return builders.complaint_summary(_reg(spark, folder).stg_complaints)


def builder_stats(spark: SparkSession, folder: str) -> DataFrame:
    r = _reg(spark, folder)
    return builders.builder_stats(r.stg_projects, r.stg_complaints)


def builder_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return _reg(spark, folder).builder_scorecard


def builder_scorecard_by_quarter(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    r = _reg(spark, folder)
    return builders.builder_scorecard_by_quarter(r.stg_projects, r.stg_complaints, as_of)


def builder_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    r = _reg(spark, folder)
    return builders.builder_leaderboard(r.raw_projects, r.raw_complaints)


def builder_history(spark: SparkSession, folder: str) -> DataFrame:
    return builders.builder_history(_reg(spark, folder).raw_projects)


def builder_delay_tier(spark: SparkSession, folder: str) -> DataFrame:
    return builders.builder_delay_tier(_reg(spark, folder).raw_projects)


def complaint_density(spark: SparkSession, folder: str, fanout_rate: bool = False) -> DataFrame:
    r = _reg(spark, folder)
    return builders.complaint_density(r.raw_complaints, r.raw_projects, fanout_rate=fanout_rate)


# market
def supply_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return market.supply_by_quarter(_reg(spark, folder).stg_projects)


def demand_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return market.demand_by_quarter(_reg(spark, folder).stg_transactions)


def supply_demand(spark: SparkSession, folder: str) -> DataFrame:
    return _reg(spark, folder).supply_demand


def supply_demand_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    r = _reg(spark, folder)
    return market.supply_demand_gap_filled(r.stg_projects, r.stg_transactions)


def market_health(spark: SparkSession, folder: str) -> DataFrame:
    r = _reg(spark, folder)
    return market.market_health(r.raw_projects, r.raw_transactions)


def locality_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    return market.locality_price_stats(_reg(spark, folder).stg_transactions)


def latest_locality_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return market.latest_locality_snapshot(_reg(spark, folder).supply_demand)


# pricing
def price_fairness(spark: SparkSession, folder: str) -> DataFrame:
    return _reg(spark, folder).price_fairness


def quarter_spine(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return pricing.quarter_spine(_reg(spark, folder).raw_transactions, as_of)


def trailing_price_benchmark(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return pricing.trailing_price_benchmark(_reg(spark, folder).raw_transactions, as_of)


def approx_price_benchmark(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return pricing.approx_price_benchmark(_reg(spark, folder).raw_transactions, as_of)


def price_benchmark(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    r = _reg(spark, folder)
    return pricing.price_benchmark(r.raw_projects, r.raw_transactions, as_of)


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sums that the fit needs, so that sales are read once, and return the index."""
    sums = sinks.write_table(prices.sale_sums(_reg(spark, folder).stg_transactions), f"{sinks.warehouse_root(spark)}/sale_sums")
    return prices.price_index(spark.read.parquet(sums.path))


# outlook
def delivery_forecast(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Write how late each risk tier delivers to the table of delivery curves, and judge unfinished projects by it."""
    r = _reg(spark, folder)
    followed = forecasts.followed_projects(r.stg_projects, r.builder_scorecard, as_of)
    curves = sinks.write_table(forecasts.delivery_curves(followed), f"{sinks.warehouse_root(spark)}/delivery_curves")
    return forecasts.delivery_forecast(followed, spark.read.parquet(curves.path))


def upcoming_supply(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    r = _reg(spark, folder)
    return forecasts.upcoming_supply(forecasts.followed_projects(r.stg_projects, r.builder_scorecard, as_of), r.stg_transactions, as_of)


def sales_nowcast(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return nowcast.sales_nowcast(landing.read_table(spark, folder, landing.DEED_REGISTRATIONS), as_of)


def complaint_backlog(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return complaints.complaint_backlog(_reg(spark, folder).stg_complaints, as_of)


# features
def delay_features(spark: SparkSession, folder: str) -> DataFrame:
    return _reg(spark, folder).delay_features


def delay_features_no_leak(spark: SparkSession, folder: str) -> DataFrame:
    return _reg(spark, folder).delay_features_no_leak


def delay_features_standalone(spark: SparkSession, folder: str) -> DataFrame:
    r = _reg(spark, folder)
    return features.delay_features_standalone(r.raw_projects, r.raw_complaints, r.raw_transactions)


def encode_risk_tier(spark: SparkSession, folder: str) -> DataFrame:
    return features.encode_risk_tier(_reg(spark, folder).delay_features)


# dashboard
def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    r = _reg(spark, folder)
    return measures.kpi_overview(r.price_fairness, r.builder_scorecard, r.supply_demand)


def kpi_builders(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_builders(_reg(spark, folder).builder_scorecard)


def kpi_market(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_market(_reg(spark, folder).supply_demand)


def kpi_pricing(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_pricing(_reg(spark, folder).price_fairness)


def kpi_delay(spark: SparkSession, folder: str) -> DataFrame:
    return measures.kpi_delay(_reg(spark, folder).delay_features)


def kpi_by_slicer(spark: SparkSession, folder: str, filters=None) -> DataFrame:
    r = _reg(spark, folder)
    return measures.kpi_by_slicer(r.builder_scorecard, r.supply_demand, r.price_fairness, r.delay_features, filters)


def projects_by_locality(spark: SparkSession, folder: str) -> DataFrame:
    return measures.projects_by_locality(_reg(spark, folder).price_fairness)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return measures.status_distribution(_reg(spark, folder).price_fairness)


def registration_trend(spark: SparkSession, folder: str, grain: str = "quarter") -> DataFrame:
    return measures.registration_trend(_reg(spark, folder).price_fairness, grain)


def cross_filter_builders(spark: SparkSession, folder: str, tiers=(4,)) -> DataFrame:
    r = _reg(spark, folder)
    return measures.cross_filter_builders(r.builder_scorecard, r.delay_features, tiers)


def risk_tier_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return measures.risk_tier_by_district(_reg(spark, folder).builder_scorecard)


def top_delayed_builders(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_delayed_builders(_reg(spark, folder).builder_scorecard)


def builder_table(spark: SparkSession, folder: str) -> DataFrame:
    return measures.builder_table(_reg(spark, folder).builder_scorecard)


def supply_vs_demand(spark: SparkSession, folder: str, localities=None) -> DataFrame:
    return measures.supply_vs_demand(_reg(spark, folder).supply_demand, localities)


def absorption_trend(spark: SparkSession, folder: str) -> DataFrame:
    return measures.absorption_trend(_reg(spark, folder).supply_demand)


def inventory_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return measures.inventory_heatmap(_reg(spark, folder).supply_demand)


def price_scatter(spark: SparkSession, folder: str) -> DataFrame:
    return measures.price_scatter(_reg(spark, folder).price_fairness)


def top_overpriced(spark: SparkSession, folder: str) -> DataFrame:
    return measures.top_overpriced(_reg(spark, folder).price_fairness)


def high_risk_projects(spark: SparkSession, folder: str) -> DataFrame:
    return measures.high_risk_projects(_reg(spark, folder).delay_features)


def mart_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    r = _reg(spark, folder)
    return measures.mart_row_counts(r.builder_scorecard, r.supply_demand, r.price_fairness, r.delay_features)


# data checks
def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(_reg(spark, folder).check_tables())


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_reg(spark, folder).check_tables())


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_reg(spark, folder).check_tables())


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.accepted_value_failures(_reg(spark, folder).builder_scorecard)


# loads and refreshes (these write tables under the session's warehouse folder)
def ingest_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return loads.ingest_feeds(spark, folder)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    return loads.build_marts(spark, folder)


def refresh_changed_marts(spark: SparkSession, folder: str, since: str | None = None) -> DataFrame:
    return mart_refresh.refresh_changed_marts(spark, folder, since)


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return loads.nightly_refresh(spark, folder)


def export_reports(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return loads.export_reports(spark, folder, as_of)


def scrape_and_load(spark: SparkSession, folder: str) -> DataFrame:
    return loads.scrape_and_load(spark, folder)


def csv_drop_load(spark: SparkSession, folder: str) -> DataFrame:
    return loads.csv_drop_load(spark, folder)


# landed sources
def listing_page_count(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_page_count(landing.read_table(spark, folder, landing.LISTING_PAGES))


def listing_feed_rows(spark: SparkSession, folder: str, max_pages: int | None = None) -> DataFrame:
    return listings.listing_feed_rows(landing.read_table(spark, folder, landing.LISTING_PAGES), max_pages)


def landed_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return csv_drop.landed_feed_rows(landing.read_table(spark, folder, landing.FEED_FILES))


# delay model
def label_summary(spark: SparkSession, folder: str) -> DataFrame:
    return model.label_summary(_reg(spark, folder).delay_features)


def delay_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return model.delay_box_stats(_reg(spark, folder).delay_features)


def stratified_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return model.stratified_split(_reg(spark, folder).delay_features, seed)


def median_impute(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    feats = _reg(spark, folder).delay_features
    return model.median_impute(feats, model.stratified_split(feats, seed))


def standardize(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    feats = _reg(spark, folder).delay_features
    split = model.stratified_split(feats, seed)
    medians = {r["feature"]: r["train_median"] for r in model.median_impute(feats, split).collect()}
    return model.standardize(model.apply_impute(feats, medians), split)


def class_weights(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return model.class_weights(model.stratified_split(_reg(spark, folder).delay_features, seed))


def logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    return model.test_predictions(training.fitted(spark, folder), "logistic").drop("model")


def boosted_model(spark: SparkSession, folder: str) -> DataFrame:
    return model.test_predictions(training.fitted(spark, folder), "boosted").drop("model")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return model.classification_report(model.all_test_predictions(training.fitted(spark, folder)))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return model.roc_auc(model.all_test_predictions(training.fitted(spark, folder)))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return model.roc_curve(model.all_test_predictions(training.fitted(spark, folder)))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return training.importances(spark, folder)


def shap_attributions(spark: SparkSession, folder: str) -> DataFrame:
    return training.shap_for_tests(spark, folder)


def risk_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    return training.publish_watchlist(spark, training.fitted(spark, folder))


def train_delay_models(spark: SparkSession, folder: str) -> DataFrame:
    return training.train_delay_models(spark, folder)


def backtest_delay_models(spark: SparkSession, folder: str, cutoff: str = "2023-01-01") -> DataFrame:
    r = training.with_stored_filings(spark, folder)
    return training.backtest(r.delay_features_no_leak, r.stg_projects, cutoff)


def buyer_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    r = _reg(spark, folder)
    scores = model.delay_scores(training.fitted(spark, folder)).select("project_id", "delay_probability")
    return reports.buyer_report(price_benchmark(spark, folder, as_of), r.builder_scorecard, market_health(spark, folder), scores)


# streaming
def incremental_deed_load(spark: SparkSession, folder: str) -> DataFrame:
    return deed_stream.incremental_deed_load(spark, folder)
