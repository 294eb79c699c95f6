"""Hard negatives of anchor vectors, found with a tree of split points.

Scores are inner products. One more coordinate lifts every row to the same
length, and then a window of scores is a ring of distances around the anchor.
Each node of the tree cuts its rows among split points by which is nearest, and
keeps the range of distances from every split point to the rows of every
subtree. A subtree is left out where a split point's range misses the distances
that the ring allows. Rows of the remaining leaves are compared one by one, so
results are exact whatever the tree looks like.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedline.llm.lineage import settled
from deedline.llm.schemas import widened
from deedline.shipping import ship_by_value

#: Rows that the split points are chosen from. All rows are then put into the tree.
SAMPLE_ROWS = 4096
SPLIT_POINTS = 8
LEVELS = 2
#: Rows and anchors that one task compares at a time.
ROWS_AT_ONCE = 50_000
ANCHORS_AT_ONCE = 20_000
#: Room for rounding in distances, as a share of the longest vector.
SLACK = 1e-6


@dataclass
class Tree:
    """Node 0 is the root; child j of node n is node n * SPLIT_POINTS + j + 1. Nodes without points are leaves."""

    points: dict[int, np.ndarray]  # by node: one lifted split point in each row
    length: float  # of the longest vector
    ranges: dict[int, np.ndarray] | None = None  # by child node: least and greatest distance from each split point of its parent

    def lift(self, rows: np.ndarray) -> np.ndarray:
        """Add the coordinate that makes all rows equally long."""
        rest = np.sqrt(np.maximum(0, self.length**2 - np.einsum("ij,ij->i", rows, rows)))
        return np.column_stack([rows, rest])

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The leaf of each row, and by child node the range of distances of these rows."""
        lifted, at, seen = self.lift(rows), np.zeros(len(rows), np.int64), {}
        for node, points in self.points.items():  # parents come first
            here = np.flatnonzero(at == node)
            far = distances(lifted[here], points)
            at[here] = node * SPLIT_POINTS + 1 + far.argmin(axis=1)
            for child in np.unique(at[here]):
                own = far[at[here] == child]
                seen[int(child)] = np.array([own.min(axis=0), own.max(axis=0)])
        return at, seen

    def reach(self, anchor: np.ndarray, least: np.ndarray, most: np.ndarray) -> list[int]:
        """The leaves that may hold rows whose score with ``anchor`` lies in one of the windows."""
        own = float(anchor @ anchor)
        ring = lambda score: np.sqrt(np.maximum(0, own + self.length**2 - 2 * score))
        near, far, slack = ring(most), ring(least), SLACK * max(self.length, own**0.5)
        query, leaves, open_ = np.append(anchor, 0.0)[None], [], [0]
        for node in open_:
            if node not in self.points:
                leaves.append(node)
                continue
            d = distances(query, self.points[node])[0]
            low = np.maximum(d - far[:, None], near[:, None] - d) - slack  # of each window, from each split point
            high = d + far[:, None] + slack
            for child in range(node * SPLIT_POINTS + 1, (node + 1) * SPLIT_POINTS + 1):
                if child in self.ranges:
                    meets = (self.ranges[child][0] <= high) & (self.ranges[child][1] >= low)
                    if meets.all(axis=1).any():
                        open_.append(child)
        return leaves


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    square = np.einsum("ij,ij->i", rows, rows)[:, None] + np.einsum("ij,ij->i", points, points) - 2 * rows @ points.T
    return np.sqrt(np.maximum(0, square))


def plant(sample: np.ndarray, length: float) -> Tree:
    """Choose split points that lie far apart, level by level, from a sample of the rows."""
    tree = Tree({}, length)
    parts = {0: tree.lift(sample)}
    for _ in range(LEVELS):
        below = {}
        for node, rows in parts.items():
            chosen = [0] if len(rows) else []
            far = distances(rows, rows[chosen]).min(axis=1) if chosen else np.zeros(0)
            while len(chosen) < SPLIT_POINTS and far.max(initial=0) > SLACK * length:
                chosen.append(int(far.argmax()))
                far = np.minimum(far, distances(rows, rows[chosen[-1:]])[:, 0])
            if len(chosen) > 1:
                tree.points[node] = rows[chosen]
                nearest = distances(rows, rows[chosen]).argmin(axis=1)
                below |= {node * SPLIT_POINTS + 1 + j: rows[nearest == j] for j in range(len(chosen))}
        parts = below
    return tree


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_pandas())


def _grown(points: DataFrame) -> tuple[DataFrame, Tree]:
    """Put every row into a leaf; the tree's ranges then hold for all rows."""
    length = points.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0] ** 0.5
    sample = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    tree = plant(np.array(sample.tolist(), np.float64), length)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                leaves, _ = tree.place(_matrix(batch["vector"]))
                yield batch.append_column("leaf", pa.array(leaves))

    def measure(batches):
        for batch in batches:
            if batch.num_rows:
                _, seen = tree.place(_matrix(batch["vector"]))
                rows = [(child, i, *seen[child][:, i].tolist()) for child in seen for i in range(seen[child].shape[1])]
                yield pa.RecordBatch.from_pylist([dict(zip(("child", "point", "least", "most"), r, strict=True)) for r in rows], pa.schema([("child", pa.int64()), ("point", pa.int64()), ("least", pa.float64()), ("most", pa.float64())]))

    placed = settled(points.mapInArrow(place, widened(points.schema, leaf="long")))
    if tree.points:
        found = placed.select("vector").mapInArrow(measure, "child long, point long, least double, most double")
        found = found.groupBy("child", "point").agg(F.min("least"), F.max("most")).orderBy("child", "point").collect()  # as many as the tree has
        by_child: dict[int, list] = {}
        for child, _, least, most in found:
            by_child.setdefault(child, []).append((least, most))
        tree.ranges = {child: np.array(r).T for child, r in by_child.items()}
    return placed, tree


def _best(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` partners of each anchor and window, with their ``place`` from 1."""
    order = Window.partitionBy("anchor", "of").orderBy(F.col("score").desc(), "partner")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def _search(asked: DataFrame, placed: DataFrame, tree: Tree, same_label: bool, count: int, home: bool = False) -> DataFrame:
    """The ``count`` best partners within each window of each anchor.

    ``asked`` has ``id``, ``label``, ``vector``, ``leaf`` and ``windows``, an
    array of ``of``, ``least`` and ``most``. ``home`` searches the anchor's own
    leaf only. Leaves and anchors are cut into blocks that fit a task.
    """
    blocks = {r["leaf"]: -(-r["n"] // ROWS_AT_ONCE) for r in placed.groupBy("leaf").agg(F.count("*").alias("n")).collect()}  # as many as the tree has leaves
    anchor_blocks = -(-asked.count() // ANCHORS_AT_ONCE)

    def visit(batches):
        schema = pa.schema([("visited", pa.int64()), ("block", pa.int64()), ("row", pa.int64())])
        for batch in batches:
            if not batch.num_rows:
                continue
            windows, leaves, vectors = batch["windows"].to_pylist(), batch["leaf"].to_pylist(), _matrix(batch["vector"])
            visits = []
            for i, own in enumerate(windows):
                bounds = np.array([(w["least"], w["most"]) for w in own], np.float64)
                reached = [leaves[i]] if home else tree.reach(vectors[i], bounds[:, 0], bounds[:, 1])
                visits += [(leaf, b, i) for leaf in reached for b in range(blocks.get(leaf, 0))]
            if visits:
                where = pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*visits, strict=True)], schema=schema)
                rows = batch.take(where["row"])
                yield pa.RecordBatch.from_arrays([*rows.columns, where["visited"], where["block"]], [*batch.schema.names, "visited", "block"])

    def compare(key, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and anchors.num_rows:
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, labels, vectors = ids[order], labels[order], _matrix(rows["vector"])[order]
            asked_vectors = _matrix(anchors["vector"])
            if np.abs(vectors).max() * np.abs(asked_vectors).max() * vectors.shape[1] >= 2**53:  # too large to be exact as doubles
                vectors, asked_vectors = vectors.astype(np.int64), asked_vectors.astype(np.int64)
            for anchor, label, windows, vector in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["windows"].to_pylist(), asked_vectors, strict=True):
                scores = vectors @ vector
                fit = ((labels == label) == same_label) & (ids != anchor)
                for w in windows:
                    within = np.flatnonzero(fit & (scores >= w["least"]) & (scores <= w["most"]))
                    if len(within) > count:  # keep all that tie with the last one
                        own = scores[within]
                        within = within[own >= np.partition(own, len(own) - count)[len(own) - count]]
                    first = within[np.argsort(-scores[within], kind="stable")[:count]]
                    out += [(anchor, w["of"], int(ids[i]), int(scores[i])) for i in first]
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*out, strict=True) if out else [[]] * 4)], ["anchor", "of", "partner", "score"])

    visits = asked.mapInArrow(visit, widened(asked.schema, visited="long", block="long"))
    visits = visits.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(max(1, anchor_blocks))))
    in_block = F.create_map(*[F.lit(x).cast("long") for pair in (blocks or {0: 1}).items() for x in pair])
    rows = placed.withColumns({
        "block": F.pmod(F.xxhash64("id"), in_block[F.col("leaf")]),
        "part": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, anchor_blocks) - 1).cast("long"))),
    })
    pairs = rows.groupBy("leaf", "block", "part").cogroup(visits.groupBy("visited", "block", "part"))
    return _best(pairs.applyInArrow(compare, "anchor long, of long, partner long, score long"), count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_share: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels that score close below.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on them. Components are multiplied by ``scale`` and rounded down.
    A negative scores at least ``least_share`` percent of the positive, and at
    most the same. Equal scores go by the smaller id. Rows without a label or
    vector, or with a component that is null or not finite, take no part;
    shorter vectors count as filled up with zeros. Rows that repeat an anchor's
    id are no partners of it. Anchors without positives, and positives without
    negatives, give no rows. Other columns are ignored.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    ship_by_value()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
    points = known.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), is_anchor.alias("asks"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )
    points = settled(points)
    size = points.agg(F.max(F.size("vector"))).first()[0]
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if size is None:
        return rows.sparkSession.createDataFrame([], schema)
    points = points.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))
    placed, tree = _grown(points)
    asked, placed = placed.where("asks").drop("asks"), placed.drop("asks")

    all_scores = float(2**62)
    window = lambda of, least, most: F.struct(of.cast("long").alias("of"), least.cast("double").alias("least"), most.cast("double").alias("most"))
    anywhere = asked.withColumn("windows", F.array(window(F.lit(0), F.lit(-all_scores), F.lit(all_scores))))
    # what the anchor's own leaf holds already tells how far away positives can be
    known_scores = _search(anywhere, placed, tree, True, positives, home=True).where(F.col("place") == positives).select(F.col("anchor").alias("id"), F.col("score").alias("floor"))
    nearer = asked.join(known_scores, "id", "left").withColumn("windows", F.array(window(F.lit(0), F.coalesce("floor", F.lit(-all_scores)), F.lit(all_scores)))).drop("floor")
    found = settled(_search(nearer, placed, tree, True, positives).select("anchor", F.col("partner").alias("positive_id"), F.col("score").alias("positive_score")))

    close = F.ceil(F.col("positive_score") * least_share / F.lit(100).cast("decimal(3,0)"))
    wanted = found.where(close <= F.col("positive_score")).groupBy("anchor").agg(F.collect_set(window(F.col("positive_id"), close, F.col("positive_score"))).alias("windows"))  # at most ``positives``
    below = _search(asked.join(wanted.withColumnRenamed("anchor", "id"), "id"), placed, tree, False, negatives)
    below = below.select("anchor", F.col("of").alias("positive_id"), F.col("place").alias("rank"), F.col("partner").alias("negative_id"), F.col("score").alias("negative_score"))
    return below.join(found, ["anchor", "positive_id"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
