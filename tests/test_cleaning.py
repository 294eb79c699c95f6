from decimal import Decimal

from deedline.plans import cleaning
from tests.helpers import DEED_FIELDS, PROJECT_FIELDS, COMPLAINT_FIELDS, deed, landed, project


def test_projects_keep_first_row_per_stripped_id(spark):
    rows = [
        project(" P1 ", "  sri sai homes\u00a0", units="1,200", status="Under Construction"),
        project("P1", "Other", units="5"),          # later correction: first row stays
        project(None, "x"), project("nan", "x"), project("   ", "x"),
        project("P2", "b", units="12.7", reg="2020-04-03", status="Registration Revoked"),
    ]
    got = {r.project_id: r for r in cleaning.clean_projects(landed(spark, PROJECT_FIELDS, rows)).collect()}
    assert set(got) == {"P1", "P2"}
    assert got["P1"].builder_name == "Sri Sai Homes"
    assert got["P1"].approved_units == 1200 and got["P1"].project_status == "ongoing"
    assert got["P2"].approved_units == 12 and got["P2"].project_status == "lapsed"


def test_cleaning_is_idempotent_on_exact_copies(spark):
    rows = [project("P1", "a"), project("P2", "b")]
    df = landed(spark, PROJECT_FIELDS, rows)
    twice = df.unionByName(df)
    a = cleaning.clean_projects(df).collect()
    b = cleaning.clean_projects(twice).collect()
    assert sorted(a) == sorted(b)


def test_transactions_filter_before_dedupe(spark):
    rows = [
        deed("T1", "alpha", "01/02/2020", "0", "5000000"),         # zero area, dropped
        deed("T1", "alpha", "01/02/2020", "1000", "50,00,000"),     # later valid copy stays
        deed("T2", "beta", "01/02/2020", "1000", "₹ 4.9999 L"),     # 499.99 per sq ft, dropped
        deed("T3", "beta", "01/02/2020", "1000", "5 L"),            # exactly 500, kept
        deed("T4", "beta", "01/02/2020", "10", "10,00,000"),        # exactly 100000, kept
        deed("T5", "beta", "01/02/2020", "10", "1000000.10"),       # 100000.01, dropped
        deed("T6", "beta", "01/02/2020", "1000", "1.2 Cr"),         # crore text is not parsed
    ]
    got = {r.transaction_id: r for r in cleaning.clean_transactions(landed(spark, DEED_FIELDS, rows)).collect()}
    assert set(got) == {"T1", "T3", "T4"}
    assert got["T1"].price_per_sqft == Decimal("5000.00") and got["T1"].locality == "Alpha"
    assert got["T3"].price_per_sqft == Decimal("500.00")


def test_complaints_keep_landed_status(spark):
    rows = [{"complaint_id": " C1 ", "builder_name": "m/s abc", "resolution_status": " Pending",
             "days_to_resolution": "659.0", "complaint_date": "3/4/2020"},
            {"complaint_id": "", "builder_name": "x"}]
    got = cleaning.clean_complaints(landed(spark, COMPLAINT_FIELDS, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.complaint_id, r.builder_name, r.resolution_status, r.days_to_resolution) == ("C1", "M/S Abc", " Pending", 659)
