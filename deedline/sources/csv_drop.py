"""Dropped CSV files: pick each feed's first candidate file per folder and parse it.

Files are picked with a grouped aggregate; bodies are split into records on
the executors with the standard ``csv`` module (``mapInPandas``), one output
row per record.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.shipping import ship_by_value

from deedline.sources.headers import mangle_duplicates, resolve_aliases, snake

# File names that can carry each feed, in order of preference.
CANDIDATES = {
    "projects": ("rera_projects.csv", "projects.csv"),
    "complaints": ("rera_complaints.csv", "complaints.csv"),
    "transactions": ("property_registrations.csv", "transactions.csv", "registrations.csv"),
}

RECORD_SCHEMA = "drop_id bigint, feed string, file_name string, landed_at timestamp, record_no int, fields map<string,string>"


def pick_files(files: DataFrame) -> DataFrame:
    """Per drop folder and feed, the first candidate file present."""
    choices = F.create_map(*[
        x for feed, names in CANDIDATES.items() for i, n in enumerate(names) for x in (F.lit(n), F.struct(F.lit(feed).alias("feed"), F.lit(i).alias("pref")))
    ])
    tagged = files.withColumn("_c", choices[F.col("file_name")]).filter(F.col("_c").isNotNull()).select(
        "drop_id", F.col("_c.feed").alias("feed"), F.col("_c.pref").alias("pref"),
        "file_id", "file_name", "landed_at", "body",
    )
    first = tagged.groupBy("drop_id", "feed").agg(
        F.min_by(F.struct("file_id", "file_name", "landed_at", "body"), F.struct("pref", "file_id")).alias("f")
    )
    return first.select("drop_id", "feed", "f.file_id", "f.file_name", "f.landed_at", "f.body")


def parse_body(body: str, feed: str) -> list[dict[str, str | None]]:
    """Records of one CSV body as name → value maps; empty fields are null."""
    reader = csv.reader(io.StringIO(body), delimiter=",", quotechar='"')
    header = next(reader, None)
    if header is None:
        return []
    names = resolve_aliases([snake(n) for n in mangle_duplicates(header)], feed)
    out = []
    for rec in reader:
        if not rec:
            continue
        fields: dict[str, str | None] = {}
        for i, v in enumerate(rec):
            fields[names[i] if i < len(names) else str(i)] = v if v != "" else None
        for n in names[len(rec):]:
            fields.setdefault(n, None)
        out.append(fields)
    return out


def _parse_batches(batches):
    for pdf in batches:
        cols = {k: [] for k in ("drop_id", "feed", "file_name", "landed_at", "record_no", "fields")}
        for drop_id, feed, name, landed, body in zip(pdf["drop_id"], pdf["feed"], pdf["file_name"], pdf["landed_at"], pdf["body"]):
            for i, pairs in enumerate(parse_body(body, feed), start=1):
                cols["drop_id"].append(drop_id)
                cols["feed"].append(feed)
                cols["file_name"].append(name)
                cols["landed_at"].append(landed)
                cols["record_no"].append(i)
                cols["fields"].append(pairs)
        yield pd.DataFrame(cols)


def landed_records(files: DataFrame) -> DataFrame:
    """Parsed records of the picked files, with the file's arrival time kept for ordering."""
    ship_by_value()
    return pick_files(files).mapInPandas(_parse_batches, RECORD_SCHEMA)


def landed_feed_rows(files: DataFrame) -> DataFrame:
    """Per drop folder and feed: records of the first candidate CSV with canonical names."""
    return landed_records(files).select("drop_id", "feed", "file_name", "record_no", "fields")
