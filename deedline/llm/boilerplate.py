"""Remove lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.llm.lineage import settled

LINE_BREAK = "\n"


def boilerplate_lines(docs: DataFrame, most_share: float = 0.08, least_pages: int = 3, host: str = "source", text: str = "text") -> DataFrame:
    """Per host, ``lines``: hashes of the lines on more than ``most_share`` of its pages, and on ``least_pages`` or more.

    The share decides on small hosts too; ``least_pages`` only keeps two pages
    that happen to agree from losing what they share. Copies of a text are one
    page: a document that a host holds many times isn't boilerplate, and one
    copy should outlast later deduplication. A line counts once a page. Blank
    lines never count. A host's list is short however many pages it has: it
    holds at most 1 / ``most_share`` times as many lines as its average page.
    Only hashes are shuffled, never the texts.
    """
    copies = docs.select(F.col(host).alias("host"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    pages = copies.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    filled = F.filter(F.split("text", LINE_BREAK), lambda line: F.trim(line) != "")
    hashes = F.array_distinct(F.transform(filled, lambda line: F.xxhash64(line)))
    lines = copies.select("host", "page", hashes.alias("lines")).groupBy("host", "page").agg(F.first("lines").alias("lines"))
    often = (
        lines.select(F.col("host").alias("of"), F.explode("lines").alias("line"))
        .groupBy("of", "line")
        .agg(F.count("*").alias("on"))
        .where(F.col("on") >= least_pages)
    )
    common = often.join(pages, F.col("of").eqNullSafe(F.col("host"))).where(F.col("on") > most_share * F.col("pages"))
    return common.groupBy("host").agg(F.collect_set("line").alias("lines"))


def without_boilerplate(docs: DataFrame, most_share: float = 0.08, least_pages: int = 3, host: str = "source", text: str = "text") -> DataFrame:
    """Drop the boilerplate lines of each document's host from its text; other lines keep their order.

    Adds ``dropped_lines``. Null texts stay null and a null host is a host of
    its own. A text whose every line is boilerplate becomes empty; the row stays.
    """
    lists = settled(boilerplate_lines(docs, most_share, least_pages, host, text))
    lists = lists.select(F.col("host").alias("_host"), F.col("lines").alias("_lines"))
    old = F.split(text, LINE_BREAK)
    new = F.filter(old, lambda line: ~F.array_contains("_lines", F.xxhash64(line)))
    joined = docs.join(lists, F.col(host).eqNullSafe(F.col("_host")), "left").withColumn("_kept", F.when(F.col("_lines").isNotNull(), new))
    return joined.withColumns({
        "dropped_lines": F.when(F.col("_kept").isNull(), 0).otherwise(F.size(old) - F.size("_kept")),
        text: F.when(F.col("_kept").isNull(), F.col(text)).otherwise(F.array_join("_kept", LINE_BREAK)),
    }).select(*[c for c in docs.columns if c != "dropped_lines"], "dropped_lines")
