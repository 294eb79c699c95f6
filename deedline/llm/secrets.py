"""Find credentials in texts: known formats, and strings too random to be prose."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of spans in the order in which equal starts are listed, with the pattern of each.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "entropy": r"[A-Za-z0-9+/_=-]{20,}",
}
LEAST_ASSIGNED = 8
WINDOW = 20
#: Least bits a character in some window, by the characters that a string is made of: nine in ten random strings of 24 have more.
LEAST_BITS = {"hex": 3.0, "capitals and digits": 3.5, "lower case and digits": 3.6, "letters of one case": 3.5, "letters": 3.7, "mixed": 3.7}
#: What looks random but is public: placeholders, alphabets, a sample key of many manuals, and the grouped form of universally unique ids.
ALLOWED = r"example|sample|dummy|placeholder|changeme|xxxx|0123456789|abcdefgh|wJalrXUtnFEMI/K7MDENG/bPxRfiCY|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
#: An allowed string with the letters and digits that it is joined to, up to 64 on each side.
ALLOWED_RUN = rf"[A-Za-z0-9]{{0,64}}?(?i:{ALLOWED})[A-Za-z0-9]{{0,64}}"
#: Characters that the window begins at in one go. Longer strings are scanned piece by piece, so work grows with their length.
PIECE = 500


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def most_window_bits(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters of a string.

    The window slides by one character; only the counts of the character that
    enters and the one that leaves change, and with them the entropy's sum.
    """
    def moved(counts: Column, at: Column, by: int) -> Column:
        return F.transform(counts, lambda n, i: F.when(i + 1 == at, n + by).otherwise(n))

    def step(chars: Column, alphabet: Column, state: Column, i: Column) -> Column:
        enters = F.array_position(alphabet, F.element_at(chars, i)).cast("int")
        leaves = F.when(i > window, F.array_position(alphabet, F.element_at(chars, F.greatest(i - window, F.lit(1)))).cast("int"))
        more = F.element_at(state.counts, enters)
        counts = moved(state.counts, enters, 1)
        total = state.total + _weight(more + 1) - _weight(more)
        less = F.element_at(counts, leaves)
        total = F.when(leaves.isNull(), total).otherwise(total - _weight(less) + _weight(less - 1))
        counts = F.when(leaves.isNull(), counts).otherwise(moved(counts, leaves, -1))
        bits = F.lit(math.log2(window)) - total / window
        return F.struct(counts.alias("counts"), total.alias("total"), F.when(i >= window, F.greatest(state.most, bits)).otherwise(state.most).alias("most"))

    def most(chars: Column) -> Column:
        return F.transform(F.array(F.array_distinct(chars)), lambda alphabet: F.aggregate(
            F.sequence(F.lit(1), F.size(chars)),
            F.struct(F.transform(alphabet, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("most")),
            lambda state, i: step(chars, alphabet, state, i),
            lambda state: state.most,
        ))[0]

    return F.transform(F.array(F.split(value, "")), most)[0]  # as a lambda's variable, the characters are split once and not at each step


def _some_window_has(value: Column, least: Column, window: int = WINDOW) -> Column:
    """Whether some ``window`` characters reach ``least`` bits a character. Pieces overlap by a window; the first that reaches it ends the search."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(value) - window + 1, F.lit(1)), F.lit(PIECE))
    return F.exists(starts, lambda at: most_window_bits(F.substring(value, at, F.lit(PIECE + window - 1)), window) >= least)


def _least_bits(value: Column) -> Column:
    """The threshold for a string's character class; null without letters."""
    digits, lower, upper = value.rlike("[0-9]"), value.rlike("[a-z]"), value.rlike("[A-Z]")
    hexadecimal = digits & (lower | upper) & value.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    return (
        F.when(hexadecimal, LEAST_BITS["hex"])
        .when(digits & lower & upper, LEAST_BITS["mixed"])
        .when(digits & lower, LEAST_BITS["lower case and digits"])
        .when(digits & upper, LEAST_BITS["capitals and digits"])
        .when(lower & upper, LEAST_BITS["letters"])
        .when(lower | upper, LEAST_BITS["letters of one case"])
    )


def _is_random(value: Column) -> Column:
    """Whether some part of a candidate is random enough for its character class.

    Allowed strings hide only the letters and digits next to them.
    Signs belong to keys that mix all classes; elsewhere they join words or set
    a name apart from its key, so the runs between them count one by one.
    """
    rest = F.when(value.rlike(f"(?i:{ALLOWED})"), F.regexp_replace(value, ALLOWED_RUN, " ")).otherwise(value)
    mixed = F.filter(F.split(rest, " "), lambda part: part.rlike("[0-9]") & part.rlike("[a-z]") & part.rlike("[A-Z]"))
    parts = F.array_distinct(F.concat(mixed, F.split(rest, "[^A-Za-z0-9]+")))
    return F.exists(parts, lambda part: F.when(F.length(part) >= WINDOW, F.coalesce(_some_window_has(part, _least_bits(part)), F.lit(False))).otherwise(False))


def secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` to every row: an array of (start, rank, kind, end), sorted, in code points, end exclusive.

    ``rank`` is the kind's place in ``PATTERNS``. Matches of a kind are leftmost
    and don't overlap; random strings count only where no known format matched.
    A null or empty text has no spans. Each row counts for itself, also where
    ids repeat. Only the matches are shuffled, never the texts.
    """
    own = [c for c in docs.columns if c not in (text, "spans")]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*own).alias("own"), F.col(text).alias("text"))
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        hits = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        gaps = F.transform(F.split("text", pattern, -1), F.char_length)
        found.append(F.when(F.col("text").rlike(pattern), F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), F.arrays_zip(gaps.alias("gap"), hits.alias("hit")).alias("parts"))))
    kinds = rows.select("row", "own", F.explode_outer(F.array_compact(F.array(*found))).alias("of"))
    parts = kinds.select("row", "own", "of.rank", "of.kind", F.posexplode_outer("of.parts").alias("place", "part"))
    end = F.sum(F.col("part.gap") + F.coalesce(F.char_length("part.hit"), F.lit(0))).over(Window.partitionBy("row", "rank").orderBy("place"))
    placed = parts.repartition("row").select("row", "own", "rank", "kind", F.col("part.hit").alias("hit"), end.alias("end"))
    value = F.regexp_extract("hit", PATTERNS["assign"], 2)
    holds = F.when(F.col("kind") == "assign", F.length(value) >= LEAST_ASSIGNED).when(F.col("kind") == "entropy", _is_random(F.col("hit"))).otherwise(F.col("hit").isNotNull())
    span = F.when(holds, F.struct((F.col("end") - F.char_length("hit")).alias("start"), "rank", "kind", "end"))
    rows = placed.groupBy("row").agg(F.first("own").alias("own"), F.array_sort(F.collect_list(span)).alias("all"))
    known = F.filter("all", lambda s: s.kind != "entropy")
    random = F.filter("all", lambda s: (s.kind == "entropy") & ~F.exists("known", lambda k: (k.start < s.end) & (s.start < k.end)))
    return rows.withColumn("known", known).select("own.*", F.array_sort(F.concat("known", random)).alias("spans"))
