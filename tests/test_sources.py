import datetime as dt

from deedline.sources import csv_drop, listings, sinks
from deedline.sources.headers import resolve_aliases, snake

PAGE = """<html><body><p>{summary}</p><table><tr><th>Sl. No.</th><th>Project Registration No</th><th>Promoter Name</th></tr>
{rows}</table><table class="pager"><tr><td>Next</td></tr></table></body></html>"""


def page(n_rows, start=1, summary="Showing 1-20 of 90 records"):
    rows = "".join(f"<tr><td>{i}</td><td><a href='#'>PR/{i}</a></td><td><span>Sri</span> <br>Sai &amp; Co</td></tr>"
                   for i in range(start, start + n_rows))
    return PAGE.format(summary=summary, rows=rows)


def test_record_totals():
    assert listings.advertised_total(["Showing 1-20 of 6,241"]) == 6241
    assert listings.advertised_total(["Total Records: 15"]) is None
    assert listings.advertised_total(["nothing here"]) is None


def test_listing_pages_skip_failures_and_stop_at_empty(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "projects", 1, t, 200, page(2, 1)),
        (1, "projects", 2, t, 500, None),
        (1, "projects", 3, t, 200, page(1, 3)),
        (1, "projects", 4, t, 200, page(0)),
        (1, "projects", 5, t, 200, page(2, 4)),
    ]
    pages = spark.createDataFrame(rows, "crawl_id bigint, feed string, page_no int, fetched_at timestamp, http_status int, html string")
    out = listings.listing_feed_rows(pages).orderBy("page_no", "row_no").collect()
    assert [(r.page_no, r.row_no) for r in out] == [(1, 1), (1, 2), (3, 1)]
    assert out[0].fields == {"sl._no.": "1", "project_registration_no": "PR/1", "promoter_name": "SriSai & Co"}
    count = listings.listing_page_count(pages).collect()[0]
    assert (count.advertised_total, count.expected_pages, count.stored_pages, count.fetched_pages, count.missing_pages) == (90, 5, 5, 4, 1)


def test_headers_and_aliases():
    assert snake("Extent (Sqft)") == "extent_sqft" and snake("Sl. No.") == "sl._no."
    assert resolve_aliases(["reg_no", "rera_no"], "projects") == ["project_id", "rera_no"]
    body = 'Reg No,Promoter,Reg No,Units\n"PR/1","A, B",PR/1,\n'
    recs = csv_drop.parse_body(body, "projects")
    assert recs == [{"project_id": "PR/1", "builder_name": "A, B", "reg_no.1": "PR/1", "approved_units": None}]


def test_replace_table_keeps_old_table_when_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    assert sinks.replace_table(spark.range(3), path).rows == 3
    assert sinks.replace_table(spark.range(0), path).rows == 0
    assert sinks.read_table(spark, path).count() == 3


def test_first_existing_csv(spark, tmp_path):
    from deedline.sources.csv_files import read_first_csv

    (tmp_path / "projects.csv").write_text('Reg No,Units\n"PR/1","1,200"\n')
    df = read_first_csv(spark, str(tmp_path), ["rera_projects.csv", "projects.csv"])
    assert df.collect()[0].asDict() == {"Reg No": "PR/1", "Units": "1,200"}
    assert read_first_csv(spark, str(tmp_path), ["none.csv"]).count() == 0


def test_loading_twice_equals_loading_once(spark, data_dir, tmp_path):
    import os

    from deedline.plans import loads
    from deedline.sources import sinks

    folder = os.path.join(data_dir, "sf0.001")
    wh = str(tmp_path / "wh")
    first = loads.ingest_feeds(spark, folder, wh).collect()
    a = {t: sorted(map(repr, sinks.read_table(spark, f"{wh}/{t}").drop("_loaded_at").collect())) for t in loads.RAW_TABLES.values()}
    second = loads.ingest_feeds(spark, folder, wh).collect()
    b = {t: sorted(map(repr, sinks.read_table(spark, f"{wh}/{t}").drop("_loaded_at").collect())) for t in loads.RAW_TABLES.values()}
    assert first == second and a == b
    stamps = {t: sinks.read_table(spark, f"{wh}/{t}").select("_loaded_at").distinct().count() for t in loads.RAW_TABLES.values()}
    assert set(stamps.values()) == {1}


def test_union_batches_fills_missing_columns(spark):
    from deedline.operators.union import union_batches

    a = spark.createDataFrame([("1", "x")], "id string, name string")
    b = spark.createDataFrame([("2", "7")], "id string, units string")
    rows = sorted(union_batches([a, b]).collect(), key=lambda r: r.id)
    assert [r.asDict() for r in rows] == [{"id": "1", "name": "x", "units": None}, {"id": "2", "name": None, "units": "7"}]


def test_refresh_beside_another_load(spark, data_dir, tmp_path):
    import os
    from concurrent.futures import ThreadPoolExecutor

    from deedline.plans import loads

    folder, wh = os.path.join(data_dir, "sf0.001"), str(tmp_path / "wh")
    with ThreadPoolExecutor(2) as pool:
        other = pool.submit(lambda: [loads.ingest_feeds(spark, folder, wh) for _ in range(3)])
        report = loads.nightly_refresh(spark, folder, wh).collect()
        other.result()
    assert len(report) == 30 and all(r.passed == (r.failures == 0) for r in report)


def test_pages_are_parsed_a_few_at_a_time():
    import pandas as pd

    n = 2 * listings.PAGES_AT_ONCE + 1
    stored = pd.DataFrame({"crawl_id": 1, "feed": "projects", "page_no": range(1, n + 1), "html": [page(i % 3, i) for i in range(n)]})
    parsed = list(listings._parse_batches([stored]))
    assert [len(p) for p in parsed] == [listings.PAGES_AT_ONCE] * 2 + [1]
    whole = pd.concat(parsed)
    assert list(whole["page_no"]) == list(range(1, n + 1))
    assert [len(r) for r in whole["records"]] == [i % 3 for i in range(n)]
