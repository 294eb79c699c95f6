"""One query for each operator, over a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedline.llm import quality, toxicity
from deedline.llm.boilerplate import without_boilerplate
from deedline.llm.byte_bpe import decoded, encoded, read_ranks
from deedline.llm.decontamination import contaminated
from deedline.llm.multiset_hash import digest, likeness, passage_sums
from deedline.llm.packing import packed_documents
from deedline.llm.repeats import without_repeats
from deedline.llm.secrets import secret_spans
from deedline.llm.sharding import interleaved_shards
from deedline.llm.simhash import near_duplicates

SHARDS = 40
#: Framing bytes that a stored document needs besides its text.
RECORD_BYTES = 16
#: Documents that one sort of neighbours handles, and the most ranges of ids that are made for it.
NEIGHBOURS_AT_ONCE = 4000
MOST_ID_RANGES = 1024
#: Bounds of the sample that a classifier is fitted on: rows, and bytes of a text.
TOXICITY_ROWS = 8000
QUALITY_ROWS = 2000
MOST_FITTED_BYTES = 200_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document in 16 hexadecimal digits, and the smallest id of its near-duplicate group."""
    groups = near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, shards equal in rows and alike in sources."""
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    dealt = interleaved_shards(docs, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, that of the next higher ``doc_id`` (after the last: the first); nulls as empty.

    Ids are cut into ranges that begin at existing ids. The first document of
    each range also visits the range before it, so that every document finds
    its neighbour within its own range. ``id_range`` stays as a column: rows
    are already dealt by it.
    """
    ranges = min(MOST_ID_RANGES, docs.count() // NEIGHBOURS_AT_ONCE + 1)
    shares = [i / ranges for i in range(1, ranges)]
    least, cuts = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares or [0.5], 100 * ranges)).first()
    starts = sorted({least, *(cuts if shares and cuts else [])} - {None})
    bounds = F.array(*[F.lit(x).cast("long") for x in starts])
    at = F.size(F.filter(bounds, lambda x: x <= F.col("doc_id"))) - 1
    before = (F.col("at") + len(starts) - 1) % max(1, len(starts))
    visits = F.when(F.array_contains(bounds, F.col("doc_id")), F.array(F.col("at"), before)).otherwise(F.array("at"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), at.alias("at")).select("doc_id", "text", F.posexplode(visits).alias("visits", "id_range"))
    order = Window.partitionBy("id_range").orderBy("visits", "doc_id")
    return rows.withColumn("next_text", F.lead("text").over(order)).where("visits = 0").drop("visits")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and the same text with its second half replaced by its successor's beginning."""
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", (F.col("n_chars") - half).cast("int")), F.left("next_text", half))
    texts = with_next_text(_table(spark, folder, "documents")).withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
    keyed = texts.withColumn("edited_sha256", F.sha2("edited", 256))
    sums = passage_sums(keyed, ["id_range", "doc_id", "n_chars", "edited_sha256"], ["text", "edited", "next_text"])
    return sums.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        digest(F.col("text")).alias("fingerprint"),
        digest(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("next_text")).alias("near_next"),
    )


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more of what came earlier, and a digest of the rest."""
    cut = without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def site_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    return without_boilerplate(_table(spark, folder, "documents")).select("doc_id", "source", "dropped_lines", "text")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by known format, a digest of those spans, and all spans."""
    rows = secret_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s.kind != "entropy")
    return rows.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of them, by the checksum of the id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, drawn by a hash of the id and none of them held out."""
    known = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.where(F.octet_length("text") <= MOST_FITTED_BYTES).select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")


def _judged(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled documents that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn(labelled_sample(docs, _table(spark, folder, "labels"), "toxic", TOXICITY_ROWS))
    return _judged(toxicity.scored(docs, model), 0.5)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.AttentionModel:
    return quality.learn(labelled_sample(docs, labels, "quality", QUALITY_ROWS))


#: Documents scored below this are rejected. It is low, since a good document lost can't be had back.
LEAST_QUALITY = 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled documents that aren't held out."""
    docs = _table(spark, folder, "documents")
    return _judged(quality.scored(docs.select("doc_id", "text"), quality_model(docs, _table(spark, folder, "labels"))), LEAST_QUALITY)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and how closely."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token pieces of every document with their place in sequences of 1024 ids."""
    return packed_documents(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, a digest of its ids, and one of the bytes that they decode to."""
    ranks = read_ranks()
    back = decoded(encoded(_table(spark, folder, "documents"), ranks).select("doc_id", "ids"), ranks)
    return back.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
