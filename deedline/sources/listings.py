"""Stored listing pages: record totals, page counts and table rows.

Each page is parsed once on the executors (``mapInPandas`` with the standard
library's HTML parser); page selection (failed pages, the first empty page,
the page cap) is then plain DataFrame logic per listing.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.shipping import ship_by_value

from deedline.sources.headers import LISTING_COLUMNS, mangle_duplicates, snake

PAGE_SIZE = 20
DEFAULT_PAGES = 350
PAGES_AT_ONCE = 100
_TOTAL_HINT = re.compile(r"total|records|showing", re.I)
_NUMBER = re.compile(r"[\d,]+")
_ASCII_LETTER = re.compile(r"[A-Za-z]")


class _PageParser(HTMLParser):
    """Collects every text node and the cells of the first table's rows."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.rows: list[list[str]] = []
        self.has_table = False
        self._depth = 0  # nesting of tables inside the first table
        self._done = False
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            if not self.has_table:
                self.has_table = True
                self._depth = 1
            elif self._depth:
                self._depth += 1
        elif self._depth and not self._done:
            if tag == "tr":
                self._close_row()
                self._row = []
            elif tag in ("td", "th"):
                self._close_cell()
                if self._row is None:
                    self._row = []
                self._cell = []

    def handle_endtag(self, tag):
        if not self._depth or self._done:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag == "table":
            self._depth -= 1
            if self._depth == 0:
                self._close_row()
                self._done = True

    def handle_data(self, data):
        self.texts.append(data)
        if self._cell is not None and self._depth and not self._done:
            self._cell.append(data.strip())

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell))
        self._cell = None

    def _close_row(self):
        self._close_cell()
        if self._row:
            self.rows.append(self._row)
        self._row = None


def advertised_total(texts: list[str]) -> int | None:
    """Largest number of the first text node naming a total and holding a number above 20."""
    for t in texts:
        if not _TOTAL_HINT.search(t):
            continue
        nums = [int(n.replace(",", "")) for n in _NUMBER.findall(t) if n.replace(",", "")]
        big = [n for n in nums if n > PAGE_SIZE]
        if big:
            return max(big)
    return None


def table_records(rows: list[list[str]], feed: str) -> list[dict]:
    """Rows of the first table as name → value maps (header or positional names)."""
    if not rows:
        return []
    first = rows[0]
    if any(_ASCII_LETTER.search(c) for c in first):
        names = [snake(n) for n in mangle_duplicates(first)]
        data = rows[1:]
    else:
        names = list(LISTING_COLUMNS.get(feed, ()))
        data = rows
    out = []
    for r in data:
        rec = {}
        for i, v in enumerate(r):
            rec[names[i] if i < len(names) else str(i)] = v
        for n in names[len(r):]:
            rec.setdefault(n, None)
        out.append(rec)
    return out


PARSED_SCHEMA = (
    "crawl_id bigint, feed string, page_no int, advertised_total bigint, has_table boolean, "
    "records array<map<string,string>>"
)


def _parse_batches(batches):
    """Parse ``PAGES_AT_ONCE`` pages at a time: their records take many times the memory of the stored pages."""
    for batch in batches:
        for start in range(0, len(batch), PAGES_AT_ONCE):
            pdf = batch.iloc[start:start + PAGES_AT_ONCE]
            totals, tables, records = [], [], []
            for html, feed in zip(pdf["html"], pdf["feed"]):
                p = _PageParser()
                p.feed(html)
                p.close()
                totals.append(advertised_total(p.texts))
                tables.append(p.has_table)
                records.append(table_records(p.rows, feed))
            yield pd.DataFrame({
                "crawl_id": pdf["crawl_id"].array, "feed": pdf["feed"].array, "page_no": pdf["page_no"].array,
                "advertised_total": pd.array(totals, dtype="Int64"), "has_table": tables,
                "records": records,
            })


def fetched_pages(pages: DataFrame) -> DataFrame:
    """Pages stored once per (crawl, feed, page) that were fetched (status 200 with html)."""
    return pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull()).dropDuplicates(
        ["crawl_id", "feed", "page_no"]
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per fetched page: its advertised total, whether it has a table, and its records."""
    ship_by_value()
    ok = fetched_pages(pages).select("crawl_id", "feed", "page_no", "html")
    return ok.mapInPandas(_parse_batches, PARSED_SCHEMA)


def listing_page_count(pages: DataFrame) -> DataFrame:
    """Per crawl and feed: advertised total, expected pages, pages stored and fetched, pages missing.

    Only first pages are parsed here (the filter runs before the parser).
    """
    first = parse_pages(pages.filter(F.col("page_no") == 1)).select("crawl_id", "feed", "advertised_total")
    stored = pages.groupBy("crawl_id", "feed").agg(F.count(F.lit(1)).alias("stored_pages"))
    listing = stored.join(first, ["crawl_id", "feed"], "left").withColumn(
        "expected_pages",
        F.coalesce(F.ceil(F.col("advertised_total") / PAGE_SIZE).cast("int"), F.lit(DEFAULT_PAGES)),
    )
    ok = fetched_pages(pages).select("crawl_id", "feed", "page_no")
    got = ok.join(listing.select("crawl_id", "feed", "expected_pages"), ["crawl_id", "feed"]).filter(
        F.col("page_no").between(1, F.col("expected_pages"))
    ).groupBy("crawl_id", "feed").agg(F.count_distinct("page_no").alias("fetched_pages"))
    out = listing.join(got, ["crawl_id", "feed"], "left").withColumn(
        "fetched_pages", F.coalesce(F.col("fetched_pages"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "crawl_id", "feed", F.col("advertised_total").cast("bigint"), "expected_pages",
        F.col("stored_pages").cast("bigint"), "fetched_pages",
        (F.col("expected_pages") - F.col("fetched_pages")).cast("bigint").alias("missing_pages"),
    )


def listing_feed_rows(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Landing rows of every listing: pages in order, failed pages skipped, stop at the first empty page."""
    parsed = parse_pages(pages)
    counts = listing_page_count(pages).select("crawl_id", "feed", "expected_pages")
    cap = F.col("expected_pages") if max_pages is None else F.least(F.col("expected_pages"), F.lit(max_pages))
    pages_in = parsed.join(counts, ["crawl_id", "feed"]).filter(F.col("page_no").between(1, cap))
    empty = pages_in.filter(F.size("records") == 0).groupBy("crawl_id", "feed").agg(
        F.min("page_no").alias("_stop")
    )
    kept = pages_in.join(empty, ["crawl_id", "feed"], "left").filter(
        F.col("_stop").isNull() | (F.col("page_no") < F.col("_stop"))
    )
    rows = kept.select("crawl_id", "feed", "page_no", F.posexplode("records").alias("_pos", "fields"))
    return rows.select(
        "crawl_id", "feed", "page_no", (F.col("_pos") + 1).cast("int").alias("row_no"), "fields"
    )
