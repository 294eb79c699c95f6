"""Header normalisation and alias resolution for landed feeds."""

from __future__ import annotations

import re

# Positional column names of listing tables that carry no header row.
LISTING_COLUMNS = {
    "projects": (
        "sl_no", "project_id", "project_name", "builder_name", "district", "locality", "project_type",
        "approved_units", "registration_date", "expected_completion_date", "actual_completion_date",
        "project_status",
    ),
    "complaints": (
        "sl_no", "complaint_id", "builder_name", "project_name", "complaint_category", "complaint_date",
        "resolution_status", "days_to_resolution",
    ),
}

# Header aliases per feed, in priority order; used only when the canonical name is absent.
ALIASES = {
    "projects": {
        "project_id": ["project_registration_no", "reg_no", "rera_no", "project_registration_number", "registration_no"],
        "project_name": ["name_of_project", "project", "scheme_name"],
        "builder_name": ["promoter_name", "developer_name", "builder", "applicant_name", "promoter"],
        "locality": ["mandal", "area", "location", "village", "mandal_name"],
        "district": ["dist"],
        "project_type": ["type_of_project", "category"],
        "approved_units": ["total_no_of_units", "no_of_units", "units", "total_units", "number_of_units"],
        "registration_date": ["date_of_registration", "reg_date", "approved_date"],
        "expected_completion_date": ["proposed_date_of_completion", "completion_date", "proposed_completion",
                                     "expected_completion"],
        "actual_completion_date": ["actual_date_of_completion", "actual_completion", "completion_actual"],
        "project_status": ["status", "current_status"],
    },
    "complaints": {
        "complaint_id": ["complaint_no", "case_no", "complaint_number", "id"],
        "builder_name": ["respondent_name", "opposite_party", "promoter_name", "builder"],
        "project_name": ["project", "subject"],
        "complaint_category": ["category", "nature_of_complaint"],
        "complaint_date": ["filing_date", "date_of_filing", "date"],
        "resolution_status": ["disposal_status", "status", "case_status", "outcome"],
        "days_to_resolution": ["days_taken", "resolution_days", "time_taken"],
    },
    "transactions": {
        "transaction_id": ["document_no", "doc_no", "registration_doc_no", "document_number", "reg_doc_no"],
        "locality": ["village_locality", "village", "area", "mandal", "sub_registrar_office"],
        "district": ["district_name", "dist"],
        "registration_date": ["date_of_registration", "reg_date", "doc_date"],
        "area_sqft": ["extent_sqft", "property_area", "area_in_sqft", "built_up_area", "extent"],
        "total_price_inr": ["consideration_amount", "market_value", "consideration_value", "amount"],
        "property_type": ["property_nature", "nature", "schedule_type"],
    },
}

_SEPARATORS = re.compile(r"[\s\-/()_]+")


def snake(name: str) -> str:
    """Strip, lower-case, turn runs of white space, -, /, (, ) and _ into one _, trim outer _."""
    return _SEPARATORS.sub("_", name.strip().lower()).strip("_")


def mangle_duplicates(names: list[str]) -> list[str]:
    """Later copies of a repeated header get '.1', '.2', … appended."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        if n in seen:
            seen[n] += 1
            out.append(f"{n}.{seen[n]}")
        else:
            seen[n] = 0
            out.append(n)
    return out


def resolve_aliases(names: list[str], feed: str) -> list[str]:
    """Rename, for each absent canonical column, the first present alias (each column at most once)."""
    names = list(names)
    renamed: set[int] = set()
    for target, aliases in ALIASES.get(feed, {}).items():
        if target in names:
            continue
        for alias in aliases:
            idx = next((i for i, n in enumerate(names) if n == alias and i not in renamed), None)
            if idx is not None:
                names[idx] = target
                renamed.add(idx)
                break
    return names
