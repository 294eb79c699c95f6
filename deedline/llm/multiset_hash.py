"""Fingerprints of texts as sums of paragraph hashes: order doesn't matter, and edits update them.

Every passage is hashed to a wide vector of 0s and 1s; a text's fingerprint is
the sum of its passages' vectors with their number, each lane modulo a power
of two. Texts with the same passages, in any order, have equal fingerprints.
Adding or removing a passage adds or subtracts its vector alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Passages end at line breaks, and long paragraphs also at sentence ends; what separates them stays with them.
PASSAGE_END = r"(?<=[.!?\n])(?!\z)"
#: Two 64-bit hashes give a passage's 128 lanes, summed two to a long.
_SEEDS = (0, 1)
_TWO_LANES = 0x0000000100000001
_LOW_HALVES = 0x0000FFFF0000FFFF


def passage_sums(rows: DataFrame, keys: list[str], texts: list[str]) -> DataFrame:
    """Per group of ``keys``, one array column for each text column: the number of passages and the packed lane sums.

    Rows with equal keys count as one collection of passages. A null text
    counts as empty, which is one empty passage.
    """
    which = F.posexplode(F.array(*[F.coalesce(F.col(t), F.lit("")) for t in texts])).alias("which", "text")
    passages = rows.select(*keys, which).select(*keys, "which", F.explode(F.split("text", PASSAGE_END)).alias("passage"))
    hashed = passages.select(*keys, "which", *[F.xxhash64(F.lit(s), "passage").alias(f"h{s}") for s in _SEEDS])
    lanes = [F.sum(F.shiftrightunsigned(f"h{s}", i).bitwiseAND(F.lit(_TWO_LANES))).alias(f"s{s}_{i}") for s in _SEEDS for i in range(32)]
    summed = hashed.groupBy(*keys, "which").agg(F.count("*").alias("n"), *lanes)
    sums = F.array("n", *[f"s{s}_{i}" for s in _SEEDS for i in range(32)])
    gathered = summed.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("which", sums))).alias("sums"))
    return gathered.select(*keys, *[F.col("sums")[i].alias(t) for i, t in enumerate(texts)])


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """The sums of two texts together, or with ``sign`` -1 those of the first without the second's passages."""
    return F.zip_with(a, b, lambda x, y: x + sign * y)


def digest(sums: Column) -> Column:
    """The fingerprint as hexadecimal text: the number of passages modulo 2³² and 128 lanes modulo 2¹⁶."""
    part = lambda i: sums[i].bitwiseAND(F.lit(_LOW_HALVES))
    four = [part(i).bitwiseOR(F.shiftleft(part(i + 1), 16)) for i in range(1, 64, 2)]
    return F.concat(F.lpad(F.hex(sums[0] % (1 << 32)), 8, "0"), *[F.lpad(F.hex(x), 16, "0") for x in four])


def likeness(a: Column, b: Column) -> Column:
    """Share of passages that two texts have in common, 0 to 1, estimated from their sums; 1 for equal sums.

    A lane's sum of signs is twice its sum less the number of passages. The
    mean product of two texts' signs estimates how many passages they share.
    """

    def product(x: Column, y: Column) -> Column:
        signs = lambda s, i: (2 * s[i].bitwiseAND(F.lit(0xFFFFFFFF)) - s[0], 2 * F.shiftrightunsigned(s[i], 32) - s[0])
        both = lambda i: sum((p * q).cast("double") for p, q in zip(signs(x, i), signs(y, i), strict=True))
        return F.aggregate(F.sequence(F.lit(1), F.lit(64)), F.lit(0.0), lambda total, i: total + both(i))

    cosine = product(a, b) / F.sqrt(product(a, a) * product(b, b))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))
