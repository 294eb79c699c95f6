"""Pack tokenized documents into as few fixed-length sequences as possible.

Pieces are dealt to partitions that are packed side by side by best-fit
decreasing. Dual feasible functions give a lower bound on the sequences that
any packing needs. Where the partitions together need more, the pieces of
their sequences that aren't full change partitions and are packed again, until
the bound is met or an exchange no longer helps.
"""

from __future__ import annotations

import os
import zlib
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.llm.lineage import settled
from deedline.llm.tokens import Encoder
from deedline.shipping import ship_by_value

PIECES_AT_ONCE = 20_000


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int, end_id: int) -> DataFrame:
    """Cut every document's ids, and ``end_id`` after them, into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes what is left over.
    A null text counts as empty. Returns ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids_crc32``, of the piece's ids as little-endian 32-bit integers.
    """
    ship_by_value()

    def cut(batches):
        encoder, end = Encoder(ranks), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                first = n % capacity or capacity
                bounds = [0, *range(first, n + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*rows, strict=True), strict=True)), schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Put each length, longest first, where it leaves the least room; return its bin and offset."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r of rooms: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, made = capacity, made, made + 1
        bins[i], offsets[i] = own, capacity - room
        room -= length
        by_room[room].append(own)
        rooms |= 1 << room
    return bins, offsets


def least_bins(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``counts`` pieces of each length can go below.

    A dual feasible function turns lengths that fit one bin into weights of at
    most 1 in sum, so the sum of all weights is a bound. Tried are the lengths'
    own shares; these with short pieces at 0 and their long counterparts at 1,
    for every limit; and shares rounded to k-ths, for small k.
    """
    total = lambda weights, unit: -(-int((weights * counts).sum()) // unit)
    best = total(lengths, capacity)
    for limit in range(1, capacity // 2 + 1):
        weights = np.where(lengths > capacity - limit, capacity, np.where(lengths < limit, 0, lengths))
        best = max(best, total(weights, capacity))
    for k in range(1, 21):
        whole = (k + 1) * lengths % capacity == 0
        weights = np.where(whole, k * lengths, (k + 1) * lengths // capacity * capacity)
        best = max(best, total(weights, k * capacity))
    return best


def _packed(pieces: DataFrame, capacity: int, turn: int) -> DataFrame:
    """Deal the pieces to partitions anew and pack each; sequence numbers differ between turns."""
    ship_by_value()
    parts = pieces.count() // PIECES_AT_ONCE + 1
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset", "filled")]

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, lengths).astype(np.int64)[bins]
        base = (turn << 56) + (table["part"][0].as_py() << 32)
        table = table.drop(["part"])
        for name, values in (("sequence_id", base + bins), ("offset", offsets), ("filled", filled)):
            table = table.append_column(name, pa.array(values))
        return table

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(own).schema)
    part = F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece"), F.lit(parts))
    rows = pieces.select(*own, part.alias("part"))
    return settled(rows.groupBy("part").applyInArrow(pack, f"{fields}, sequence_id long, offset long, filled long"))


def packed_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).

    Pieces of full length are sequences of their own. Every row is packed, also repeated ones.
    """
    counts = pieces.groupBy("length").agg(F.count("*").alias("n")).toPandas()  # at most one row for each length
    least = least_bins(counts["length"].to_numpy(np.int64), counts["n"].to_numpy(np.int64), capacity)
    bins = lambda rows: rows.where("offset = 0").count()
    done, loose = [], _packed(pieces, capacity, 0)
    used = bins(loose)
    for turn in count(1):
        if used <= least:
            break
        full, open_ = loose.where(F.col("filled") == capacity), loose.where(F.col("filled") < capacity)
        again = _packed(open_, capacity, turn)
        saved = bins(open_) - bins(again)
        if saved <= 0:
            break
        used -= saved
        done.append(full)
        loose = again
    for full in done:
        loose = loose.unionByName(full)
    return loose.drop("filled")


def packed_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, ranks_file: str | None = None) -> DataFrame:
    """Tokenize whole documents and pack them; one row for each piece with its sequence and place there.

    ``ranks_file`` is read by the Spark driver; by default it is ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return packed_sequences(settled(token_pieces(docs, ranks, capacity, end_id)), capacity)
