"""Builders of small landed tables for tests (all values made up for the tests)."""

import datetime as dt

PROJECT_FIELDS = [
    "sl_no", "project_id", "project_name", "builder_name", "district", "locality", "project_type",
    "approved_units", "registration_date", "expected_completion_date", "actual_completion_date",
    "project_status", "launch_price_psf",
]
COMPLAINT_FIELDS = [
    "sl_no", "complaint_id", "builder_name", "project_name", "complaint_category", "complaint_date",
    "resolution_status", "days_to_resolution",
]
DEED_FIELDS = [
    "transaction_id", "registration_doc_no", "locality", "district", "registration_date", "area_sqft",
    "total_price_inr", "price_per_sqft", "property_type",
]


def landed(spark, fields, rows, file_prefix="f"):
    """Rows of dicts → a landing table with file, line and arrival columns in list order."""
    out = []
    for i, r in enumerate(rows):
        out.append((f"{file_prefix}_{i // 100:03d}.csv", i + 2, dt.datetime(2020, 1, 1) + dt.timedelta(days=i))
                   + tuple(r.get(f) for f in fields))
    schema = "source_file string, line_no int, landed_at timestamp, " + ", ".join(f"{f} string" for f in fields)
    return spark.createDataFrame(out, schema)


def project(pid, builder, locality="Alpha", district="Hyd", units="100", reg="01/01/2020",
            exp="01/01/2022", act=None, status="Ongoing", price=None):
    return {"project_id": pid, "builder_name": builder, "locality": locality, "district": district,
            "approved_units": units, "registration_date": reg, "expected_completion_date": exp,
            "actual_completion_date": act, "project_status": status, "project_name": f"P {pid}",
            "project_type": "Residential", "launch_price_psf": price}


def deed(tid, locality, date, area, price):
    return {"transaction_id": tid, "locality": locality, "district": "Hyd", "registration_date": date,
            "area_sqft": area, "total_price_inr": price, "property_type": "Flat"}
