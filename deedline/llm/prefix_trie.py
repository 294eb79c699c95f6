"""How conversations share their first turns: a trie with subtree sums by an Euler tour.

Every node of the trie has an arc that enters it and one that exits it. The
tour visits all arcs, each subtree's in one stretch, so a sum over a subtree is
the difference of two prefix sums. Ranking the tour takes a number of rounds
that grows with the logarithm of its length, whatever the shape of the trie:
neither deep nor broad subtrees come together in a task.

A node is named by its smallest conversation and its depth. Nodes of one
conversation form a chain, along which the tour runs down and up again. It
leaves a chain only for children that belong to other conversations, so arcs
between two such detours make up one run, and only runs are ranked.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.llm.lineage import settled
from deedline.shipping import ship_by_value

#: Above every depth: the arc that exits depth d has the place TURN - d in its chain.
TURN = 1 << 40
ROOT = {"depth": 0, "hi": 0, "lo": 0}
NODE = ["depth", "hi", "lo"]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its ``depth`` and a 128-bit hash of all turns so far: ``hi``, ``lo``; ``up_hi``, ``up_lo`` lack the turn itself."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"), F.octet_length(said[1]).cast("long").alias("size")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = hashed.withColumns({"depth": F.row_number().over(order).cast("long"), "last": F.lead("a").over(order).isNull()})
    placed = placed.withColumns({"a": F.xxhash64("depth", "a", "b"), "b": F.xxhash64("depth", "b", "a")})
    running = placed.withColumns({"hi": F.bit_xor("a").over(so_far), "lo": F.bit_xor("b").over(so_far)})
    return running.withColumns({"up_hi": F.col("hi").bitwiseXOR(F.col("a")), "up_lo": F.col("lo").bitwiseXOR(F.col("b"))}).drop("turn", "a", "b")


def _ends(last: DataFrame) -> DataFrame:
    """Digest, for each node, of the ids of conversations that end there. Ids are joined in blocks first, so a node has few rows to go through."""
    ship_by_value()
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    blocks = last.groupBy(*NODE, F.shiftright("conv_id", 12).alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches):
        node = so_far = None
        for batch in batches:
            out = []
            for *own, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")], strict=True):
                if own == node:
                    so_far.update(b",")
                else:
                    if node:
                        out.append((*node, so_far.hexdigest()))
                    node, so_far = own, hashlib.sha256()
                so_far.update(ids.encode())
            yield rows(out)
        if node:
            yield rows([(*node, so_far.hexdigest())])

    def rows(found):
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True)], [*NODE, "ends_sha256"])

    dealt = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return dealt.mapInArrow(digest, "depth long, hi long, lo long, ends_sha256 string")


def _detours(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chain tops with ``next``, the sibling after them; and nodes with ``detour``, the first of their children that top a chain.

    Siblings follow a hash of their ids. It deals them to 256 buckets, so that
    a node's children needn't come together.
    """
    parent = ["parent_conv_id", "depth"]
    tops = nodes.where("conv_id <> parent_conv_id").select("conv_id", *parent, F.shiftrightunsigned(F.xxhash64("conv_id"), 56).alias("bucket"))
    firsts = tops.groupBy(*parent, "bucket").agg(F.min("conv_id").alias("first"))
    later = firsts.withColumn("later", F.lead("first").over(Window.partitionBy(*parent).orderBy("bucket"))).drop("first")
    near = tops.withColumn("near", F.lead("conv_id").over(Window.partitionBy(*parent, "bucket").orderBy("conv_id")))
    linked = near.join(later, [*parent, "bucket"]).select("conv_id", *parent, F.coalesce("near", "later").alias("next"))
    begins = firsts.groupBy(*parent).agg(F.min_by("first", "bucket").alias("detour"))
    return linked, begins.select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "detour")


def _ranked(runs: DataFrame) -> DataFrame:
    """Sum ``arcs``, ``leaves`` and ``saved`` from each run to the end of the list, by pointer jumping.

    A run's successor is ``to_conv``, ``to_start``; at the end ``to_start`` is
    null. Each round follows four links at once, so links get four times as long.
    """
    sums = ["arcs", "leaves", "saved"]
    runs = settled(runs)
    count, reach = runs.count(), 1
    while reach < count:
        ahead = runs.select(F.col("conv_id").alias("at_conv"), F.col("start").alias("at_start"), F.col("to_conv").alias("on_conv"), F.col("to_start").alias("on_start"), *[F.col(c).alias(f"more_{c}") for c in sums])
        for _ in range(3):
            met = runs.join(ahead, (F.col("to_conv") == F.col("at_conv")) & (F.col("to_start") == F.col("at_start")), "left")
            runs = met.select(
                "conv_id", "start", F.coalesce("on_conv", "to_conv").alias("to_conv"), F.col("on_start").alias("to_start"),
                *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in sums],
            )
        runs, reach = settled(runs), reach * 4
    return runs


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow
    ``turn``, nulls first; equal ones follow a hash of what was said. A null
    role or text counts as empty, and rows without ``conv_id`` are left out.
    Repeated rows are turns of their own. ``conversations`` may name, by
    ``conv_id``, further conversations that have no turns. Without any
    conversation the result is empty. Other columns are ignored.

    Returns ``conv_id`` (the smallest that begins so) and ``depth``, which name
    the node; ``parent_conv_id``, null for the root; ``n_convs``, conversations
    that begin so; ``n_children``; ``n_leaves``, nodes without children in its
    subtree, itself included; ``saved_tokens``, the bytes of text that its
    subtree needn't process again when every node is processed once;
    ``ends_sha256``, of the ids of conversations that end here; ``enter`` and
    ``exit``, places in the tour from 1: a subtree's nodes are entered between
    those of its top.
    """
    said = settled(_prefixes(turns))
    named = said.select("conv_id") if conversations is None else said.select("conv_id").unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    everyone = settled(named.distinct())
    at_root = [F.lit(v).cast("long").alias(k) for k, v in ROOT.items()]
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*at_root, "conv_id", "n_convs", F.lit(0).cast("long").alias("size"), F.lit(None).cast("long").alias("up_hi"), F.lit(None).cast("long").alias("up_lo"))
    below = said.groupBy(*NODE, "size", "up_hi", "up_lo").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    single = settled(below.unionByName(root))
    above = single.select((F.col("depth") + 1).alias("depth"), F.col("hi").alias("up_hi"), F.col("lo").alias("up_lo"), F.col("conv_id").alias("parent_conv_id"))
    nodes = settled(single.join(above, ["depth", "up_hi", "up_lo"], "left").drop("up_hi", "up_lo"))

    tops, detours = _detours(nodes)
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    whole = nodes.join(children, ["conv_id", "depth"], "left").join(detours, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))

    arc = lambda place, exits, leaf, saved, detour: F.struct(place.alias("place"), F.lit(exits).alias("exits"), leaf.cast("long").alias("leaf"), saved.cast("long").alias("save"), detour.cast("long").alias("detour"))
    enter = arc(F.col("depth"), False, F.col("n_children") == 0, (F.col("n_convs") - 1) * F.col("size"), F.lit(None))
    arcs = whole.select("conv_id", "depth", F.explode(F.array(enter, arc(TURN - F.col("depth"), True, F.lit(0), F.lit(0), F.col("detour")))).alias("arc")).select("conv_id", "depth", "arc.*")
    along = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    arcs = arcs.withColumn("start", F.coalesce(F.last(F.when(F.col("detour").isNotNull(), F.col("place")), ignorenulls=True).over(along), F.lit(0)))
    within = Window.partitionBy("conv_id", "start").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    arcs = settled(arcs.withColumns({"nth": F.count("*").over(within), "leaves_here": F.sum("leaf").over(within), "saved_here": F.sum("save").over(within)}))

    runs = arcs.groupBy("conv_id", "start").agg(F.count("*").alias("arcs"), F.sum("leaf").alias("leaves"), F.sum("save").alias("saved"), F.max("detour").alias("detour"))
    runs = runs.withColumn("off", F.lead("detour").over(Window.partitionBy("conv_id").orderBy("start"))).drop("detour")
    on = F.coalesce("off", "next")
    linked = runs.join(tops, "conv_id", "left").select(
        "conv_id", "start", F.coalesce(on, "parent_conv_id", "conv_id").alias("to_conv"),
        F.when(on.isNotNull(), F.lit(0)).otherwise(TURN + 1 - F.col("depth")).cast("long").alias("to_start"), "arcs", "leaves", "saved",
    )
    ranked = _ranked(linked).select("conv_id", "start", "arcs", "leaves", "saved")

    # sums up to each arc, less those over the whole tour; the latter cancel out
    entered, exited = ~F.col("exits"), F.col("exits")
    placed = arcs.join(ranked, ["conv_id", "start"])
    subtree = lambda here, rest, own: F.sum(F.when(exited, F.col(here) - F.col(rest)).otherwise(F.col(rest) - F.col(here) + F.col(own)))
    sums = placed.groupBy("conv_id", "depth").agg(
        subtree("leaves_here", "leaves", "leaf").alias("n_leaves"), subtree("saved_here", "saved", "save").alias("saved_tokens"),
        *[F.max(F.when(which, F.col("nth") - F.col("arcs"))).alias(name) for name, which in (("enter", entered), ("exit", exited))],
    )
    last = said.where("last").select(*NODE, "conv_id").unionByName(everyone.join(said.where("last"), "conv_id", "left_anti").select(*at_root, "conv_id"))
    length = 2 * nodes.count()
    return whole.join(sums, ["conv_id", "depth"]).join(_ends(last), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        *[(F.col(c) + length).alias(c) for c in ("enter", "exit")],
    )
