"""Bring the stored marts up to date with the lines that landed since the last refresh.

A loaded row is never replaced by a later line, so the raw tables only gain
rows. The new rows name the builders, localities and quarters that they touch.
Only those are computed again; all other rows are taken over from the stored
marts. Sales are the largest table by far, and only those of touched quarters
are read again.

A refresh counts once its state is written: a small table that lists the
folders of every table that belongs to it. A refresh that fails halfway leaves
the last one as it was.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.catalog import Registry
from deedline.functions.text import builder_key
from deedline.plans import builders, features, market, pricing
from deedline.plans.cleaning import clean_complaints, clean_projects, clean_transactions
from deedline.sources import landing, sinks

#: Per raw table: its landing table, how it is cleaned, and its id.
FEEDS = {
    "projects": (landing.PROJECT_FILINGS, clean_projects, "project_id"),
    "complaints": (landing.COMPLAINT_FILINGS, clean_complaints, "complaint_id"),
    "transactions": (landing.DEED_REGISTRATIONS, clean_transactions, "transaction_id"),
}

#: Per mart: the columns that identify a row, under the names that the list of changes gives them.
MART_KEYS = {
    "builder_scorecard": {"builder_key": "builder_key", "builder_name": "builder_name", "district": "district"},
    "supply_demand": {"locality": "locality", "district": "district", "quarter": "report_quarter"},
    "price_fairness": {"project_id": "project_id"},
    "delay_features": {"project_id": "project_id"},
}
KEY_TYPES = {
    "project_id": "string", "builder_key": "string", "builder_name": "string", "locality": "string",
    "district": "string", "quarter": "date",
}


class State(NamedTuple):
    """What a refresh left: the last arrival that it loaded, and the folders of each table."""

    last_arrival: str | None
    folders: dict[str, list[str]]


def _read_state(spark: SparkSession, root: str) -> State:
    version = sinks.latest_version(spark, f"{root}/mart_state")
    if version is None:
        return State(None, {})
    folders: dict[str, list[str]] = {}
    last = None
    for row in spark.read.parquet(version).collect():  # a row for each table and refresh
        folders.setdefault(row.table_name, []).append(row.folder)
        last = row.last_arrival
    return State(last, folders)


def _write_state(spark: SparkSession, root: str, state: State) -> None:
    rows = [(table, folder, state.last_arrival) for table, folders in state.folders.items() for folder in folders]
    sinks.write_table(spark.createDataFrame(rows, "table_name string, folder string, last_arrival string"), f"{root}/mart_state")


def _matching(rows: DataFrame, touched: DataFrame | None, how: str = "left_semi") -> DataFrame:
    """Rows whose values in the columns of ``touched`` are listed there (``left_anti``: aren't); nulls are equal.

    Without ``touched``, everything is.
    """
    if touched is None:
        return rows if how == "left_semi" else rows.where(F.lit(False))
    listed = touched.select([F.col(c).alias(f"_touched_{c}") for c in touched.columns])
    met = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(listed[f"_touched_{c}"]) for c in touched.columns])
    return rows.join(listed, met, how)


def mart_changes(old: DataFrame, new: DataFrame, mart: str) -> DataFrame:
    """Keys that were added to or removed from a mart, or whose values changed, and in which columns.

    Where a key repeats, the values of each column are compared as a bag, so
    another number of rows changes the key's columns too.
    """
    key, values = MART_KEYS[mart], new.columns
    side = lambda df, is_new: df.select(
        *[F.col(c).alias(f"_key_{k}") for k, c in key.items()], F.lit(is_new).alias("_new"), *values
    )
    bag = lambda c, is_new: F.sort_array(F.collect_list(F.when(F.col("_new") == is_new, F.struct(c))))
    keys = [f"_key_{k}" for k in key]
    compared = side(old, False).unionByName(side(new, True)).groupBy(*keys).agg(
        F.bool_or(~F.col("_new")).alias("_before"), F.bool_or("_new").alias("_after"),
        F.array_compact(F.array(*[F.when(bag(c, False) != bag(c, True), F.lit(c)) for c in values])).alias("_differing"),
    )
    change = F.when(~F.col("_before"), "added").when(~F.col("_after"), "removed").when(F.size("_differing") > 0, "changed")
    return compared.withColumn("change", change).where("change is not null").select(
        F.lit(mart).alias("mart_name"),
        *[(F.col(f"_key_{k}") if k in key else F.lit(None)).cast(t).alias(k) for k, t in KEY_TYPES.items()],
        "change",
        F.when(F.col("change") == "changed", F.col("_differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def _load_new_rows(spark: SparkSession, folder: str, root: str, state: State, before: str | None) -> tuple[State, dict[str, DataFrame]]:
    """Append the rows of lines that landed since ``state``; return the new state and the rows."""
    folders, added, arrivals = dict(state.folders), {}, [state.last_arrival]
    for feed, (table, clean, id_column) in FEEDS.items():
        lines = landing.read_table(spark, folder, table)
        arrival = lines.schema["landed_at"].dataType
        if state.last_arrival is not None:
            lines = lines.where(F.col("landed_at") > F.lit(state.last_arrival).cast(arrival))
        if before is not None:
            lines = lines.where(F.col("landed_at") < F.lit(before).cast(arrival))
        arrivals.append(lines.agg(F.max("landed_at").cast("string")).first()[0])
        rows = clean(lines)
        if feed in folders:
            # looking up the few new ids in the stored rows keeps the stored rows where they are
            loaded = spark.read.parquet(*folders[feed]).select(id_column)
            rows = rows.join(_matching(loaded, rows.select(id_column)), id_column, "left_anti").select(rows.columns)
        written = sinks.write_table(rows, f"{root}/mart_rows/{feed}")
        folders[feed] = [*folders.get(feed, []), written.path]
        added[feed] = spark.read.parquet(written.path)
    return State(max((a for a in arrivals if a), default=None), folders), added


def refresh(spark: SparkSession, folder: str, root: str, state: State, before: str | None = None) -> tuple[State, DataFrame]:
    """Load the lines after ``state`` and update the four marts; return the new state and the changes."""
    first = not state.folders
    loaded, added = _load_new_rows(spark, folder, root, state, before)
    whole = Registry(spark, None, {feed: spark.read.parquet(*loaded.folders[feed]) for feed in FEEDS})
    new = Registry(spark, None, added)
    folders = dict(loaded.folders)

    def replaced(table: str, fresh: DataFrame, touched: DataFrame | None, stored_key=None) -> tuple[DataFrame, DataFrame]:
        """Write ``table`` with its touched rows replaced by ``fresh``; return it as it was and as it is."""
        old, out = None, fresh
        if not first:
            old = spark.read.parquet(*state.folders[table])
            out = _matching(old.withColumns(stored_key or {}), touched, "left_anti").select(fresh.columns).unionByName(fresh)
        if table == "builder_scorecard":
            out = builders.with_risk_tiers(out)
        folders[table] = [sinks.write_table(out, f"{root}/{table}").path]
        now = spark.read.parquet(*folders[table])
        return now.where(F.lit(False)) if first else old, now

    names = lambda *frames: None if first else reduce(DataFrame.union, frames).distinct()
    sold = names(new.stg_transactions.select("locality", "registration_quarter"))
    localities = names(new.stg_projects.select("locality"), new.stg_transactions.select("locality"))
    keys = names(new.stg_projects.select("builder_key"), new.stg_complaints.select("builder_key"))

    sales = _matching(whole.stg_transactions, sold)
    demand = market.demand_by_quarter(sales).withColumnRenamed("demand_quarter", "registration_quarter")
    demand = replaced("quarterly_demand", demand, sold)[1].withColumnRenamed("registration_quarter", "demand_quarter")
    medians = replaced("quarterly_medians", pricing.quarter_medians(sales), sold)[1]

    near = _matching(whole.stg_projects, localities)
    old_market, new_market = replaced(
        "supply_demand", market.supply_against_demand(market.supply_by_quarter(near), _matching(demand, localities)), localities
    )
    old_prices, new_prices = replaced("price_fairness", pricing.fairness_against(near, _matching(medians, localities)), localities)
    rates = builders.builder_rates(_matching(whole.stg_projects, keys), _matching(whole.stg_complaints, keys))
    old_card, new_card = replaced("builder_scorecard", rates, keys)

    # quartiles compare all builders, so new filings of one can change the tier of another
    regraded = None
    if not first:
        moved = new_card.exceptAll(old_card).union(old_card.exceptAll(new_card)).select("builder_key")
        regraded = names(moved, keys, near.select("builder_key"))
    fresh = features.delay_features(_matching(whole.stg_projects, regraded), new_card, new_market)
    old_features, new_features = replaced("delay_features", fresh, regraded, {"builder_key": builder_key("builder_name")})

    by_builder = lambda df: _matching(df.withColumn("builder_key", builder_key("builder_name")), regraded).drop("builder_key")
    changes = [
        mart_changes(old_card, new_card, "builder_scorecard"),
        mart_changes(_matching(old_market, localities), _matching(new_market, localities), "supply_demand"),
        mart_changes(_matching(old_prices, localities), _matching(new_prices, localities), "price_fairness"),
        mart_changes(by_builder(old_features), by_builder(new_features), "delay_features"),
    ]
    return State(loaded.last_arrival, folders), reduce(DataFrame.unionByName, changes)


def refresh_changed_marts(spark: SparkSession, folder: str, since: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Update the four stored marts with newly landed lines and list every changed row.

    By default the lines after the last refresh are loaded; without one, all
    are new. ``since`` first builds the marts anew from the lines that landed
    before that time. The list is also written, to the table ``mart_changes``.
    Lines must not land with an earlier ``landed_at`` than lines already loaded.
    """
    root = sinks.warehouse_root(spark, warehouse)
    state = _read_state(spark, root)
    if since is not None:
        state = refresh(spark, folder, root, State(None, {}), before=since)[0]
    state, changes = refresh(spark, folder, root, state)
    written = sinks.write_table(changes, f"{root}/mart_changes")
    _write_state(spark, root, state)
    return spark.read.parquet(written.path)
