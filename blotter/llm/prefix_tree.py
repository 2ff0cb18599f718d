"""A tree of the openings that conversations share, and totals over its subtrees.

Every distinct sequence of first turns is a node below the sequence without its
last turn. A node is named by the combined hashes of its turns and their places,
so that all nodes come from one grouped aggregation.

Totals over subtrees are gathered by centroid decomposition, so that neither a
very long conversation nor an opening that many share makes one task or one round
for each level. A node weighs as much as it has members, and the weight of its
subtree follows from the lengths of its members' conversations. In every part of
the tree the centroid is the lowest node that holds more than half of the weight.
What lies below it in this part is aggregated, added to all nodes on the path from
the centroid to the part's top, and split off. So parts at least halve in weight
with every round. Parts that fit in a task are added up there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.skew import join_by_demand
from blotter.session import ensure_checkpoint_dir, releases_shuffles

#: Parts of the tree with no more nodes than this are added up in one task.
PART_NODES = 20_000
#: Turns are numbered and combined in runs of this length, so a long conversation takes many tasks.
RUN = 4096
#: Ids that end at one node are joined to text in pieces of at most this many.
PIECE_IDS = 1000

NODE, UP, TOP = ["node1", "node2"], ["up1", "up2"], ["top1", "top2"]


def _earlier_runs(rows: DataFrame, totals: dict[str, str]) -> DataFrame:
    """For each run of a conversation but the first, aggregates over the runs before it.

    ``totals`` maps columns to the SQL aggregate that makes ``all_`` and the column's
    name of them, with ``{}`` for what it aggregates.
    """
    runs = rows.groupBy("conv", "run").agg(*(F.expr(how.format(name)).alias(f"all_{name}") for name, how in totals.items()))
    earlier = Window.partitionBy("conv").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    return (runs.withColumns({f"all_{name}": F.expr(how.format(f"all_{name}")).over(earlier) for name, how in totals.items()})
            .where(" AND ".join(f"all_{name} IS NOT NULL" for name in totals)))


def numbered_turns(turns: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``: 1, 2, 3, ... within each ``conv`` by ``turn``, null first, and then by ``order``.

    ``turn`` is an integer. Rows are numbered within runs of turn numbers, so that
    a conversation of any length is spread over many tasks.
    """
    rows = turns.withColumns({"run": F.coalesce(F.expr(f"turn div {RUN}"), F.lit(-(1 << 52))), "one": F.lit(1)})
    within = F.row_number().over(Window.partitionBy("conv", "run").orderBy("turn", *order)).cast("long")
    return (rows.withColumn("place", within).join(_earlier_runs(rows, {"one": "sum({})"}), ["conv", "run"], "left")
            .withColumn("place", F.col("place") + F.coalesce("all_one", F.lit(0))).drop("run", "one", "all_one"))


def _openings(turns: DataFrame) -> DataFrame:
    """For each turn its conv, depth and words, the node it leads to and the node above."""
    hashes = {f"own{i}": F.xxhash64("place", f"text{i}") for i in (1, 2)}
    rows = turns.withColumns({"run": F.expr(f"place div {RUN}"), **hashes})
    so_far = Window.partitionBy("conv", "run").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({f"node{i}": F.bit_xor(f"own{i}").over(so_far) for i in (1, 2)})
    rows = rows.join(_earlier_runs(rows, {name: "bit_xor({})" for name in hashes}), ["conv", "run"], "left")
    rows = rows.withColumns({f"node{i}": F.expr(f"node{i} ^ coalesce(all_own{i}, 0)") for i in (1, 2)})
    return rows.select("conv", F.col("place").alias("depth"), "words", *NODE,
                       *(F.expr(f"node{i} ^ own{i}").alias(f"up{i}") for i in (1, 2)))


def _digests(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids of ``ends`` at it, in order and joined by commas.

    The ids are joined in pieces, and the pieces of a node are hashed one after the
    other, so no list of ids is ever held whole.
    """
    pieces = (ends.groupBy(*NODE, F.floor(F.col("conv") / F.lit(PIECE_IDS)).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done: list[tuple] = []
            for one, two, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (one, two) == node:
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (one, two), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], [*NODE, "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, running.hexdigest())], [*NODE, "ends_sha256"])

    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
            .mapInArrow(digest, "node1 long, node2 long, ends_sha256 string"))


def _add_up(values: list[str]):
    """Subtree totals of whole parts of the tree that lie in one task."""
    def add_up(table: pa.Table) -> pa.Table:
        rows = table.select([*NODE, *UP, *TOP, "depth"]).to_pandas()
        places = rows[NODE].assign(parent=np.arange(len(rows)))
        parent = rows[UP].merge(places, how="left", left_on=UP, right_on=NODE)["parent"].fillna(-1).to_numpy(np.int64)
        parent[(rows["node1"] == rows["top1"]) & (rows["node2"] == rows["top2"])] = -1
        order = np.argsort(-rows["depth"].to_numpy(), kind="stable")
        depths = rows["depth"].to_numpy()[order]
        levels = np.split(order, np.flatnonzero(np.diff(depths)) + 1)
        for name in values:
            total = table[name].to_numpy().copy()
            for level in levels:
                inner = level[parent[level] >= 0]
                np.add.at(total, parent[inner], total[inner])
            total += table[f"add_{name}"].to_numpy()
            table = table.set_column(table.schema.get_field_index(name), name, pa.array(total))
        return table
    return add_up


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """``nodes`` with the columns ``values`` summed over each node's subtree.

    ``nodes`` has for every node its name (``NODE``), that of the node above
    (``UP``), its ``depth``, the ``weight`` of its subtree, and ``conv``, whose
    path passes through it. ``paths`` has a row for each conv and depth with the
    node there and the one above. The root is the node 0, 0.
    """
    columns = nodes.columns
    rest = nodes.withColumns({c: F.lit(0).cast("long") for c in [*TOP, *(f"add_{v}" for v in values)]}).checkpoint()
    parts_done, settled = [], []
    while True:
        # At most one part for every PART_NODES nodes is large, so these tables are small beside the nodes.
        large = (rest.groupBy(*TOP).agg(F.count("*").alias("nodes"), F.max("weight").alias("total"))
                 .where(F.col("nodes") > PART_NODES).drop("nodes").checkpoint())
        if large.isEmpty():
            break
        parts_done.append(rest.join(F.broadcast(large), TOP, "left_anti"))
        rest = rest.join(F.broadcast(large), TOP).withColumn("upper", F.expr("2 * weight > total")).drop("total")
        # Nodes with more than half of a part's weight are the path from its top to the centroid.
        centroids = rest.where("upper").groupBy(*TOP).agg(F.min_by(F.struct(
            F.col("node1").alias("centre1"), F.col("node2").alias("centre2"), F.col("depth").alias("centre_depth"),
            F.col("weight").alias("centre_weight")), "weight").alias("centre")).select(*TOP, "centre.*")
        rest = rest.join(F.broadcast(centroids), TOP).checkpoint()
        # A node lies below the centroid if the path to it does; it then belongs to the child on this path.
        lower = rest.where("NOT upper AND depth > centre_depth")
        asked = (lower.groupBy("conv", "centre1", "centre2", (F.col("centre_depth") + 1).alias("depth"))
                 .agg(F.count("*").alias("rows")))
        children = (asked.join(paths, ["conv", "depth"]).where("up1 = centre1 AND up2 = centre2")
                    .select("conv", "centre1", "centre2", F.col("node1").alias("child1"), F.col("node2").alias("child2"), "rows"))
        lower = join_by_demand(lower, children, ["conv", "centre1", "centre2"], "rows", "left")
        others = rest.where("upper OR depth <= centre_depth").withColumns({c: F.lit(None).cast("long") for c in ("child1", "child2")})
        rest = others.unionByName(lower).withColumn("central", F.expr("node1 = centre1 AND node2 = centre2")).checkpoint()
        totals = (rest.where("central OR child1 IS NOT NULL").groupBy("centre1", "centre2")
                  .agg(*(F.sum(v).alias(f"below_{v}") for v in values)))
        rest = rest.join(F.broadcast(totals), ["centre1", "centre2"]).withColumns(
            {f"add_{v}": F.expr(f"add_{v} + if(upper, below_{v}, 0)") for v in values})
        settled.append(rest.where("central").select(*(F.col(f"add_{c}").alias(c) if c in values else c for c in columns)))
        rest = rest.where("NOT central").select(
            *(c for c in columns if c != "weight"), F.expr("weight - if(upper, centre_weight, 0)").alias("weight"),
            *(f"add_{v}" for v in values), *(F.coalesce(f"child{i}", f"top{i}").alias(f"top{i}") for i in (1, 2))).checkpoint()
    for part in parts_done:
        rest = rest.unionByName(part)
    # Whole parts are dealt over tasks of about PART_NODES nodes.
    n_tasks = rest.count() // PART_NODES + 1
    out = (rest.withColumn("task", F.pmod(F.xxhash64(*TOP), F.lit(n_tasks))).groupBy("task")
           .applyInArrow(_add_up(values), T.StructType([*rest.schema.fields, T.StructField("task", T.LongType())]))
           .select(columns))
    for part in settled:
        out = out.unionByName(part.select(columns))
    return out


@releases_shuffles
def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    Members of a node are the conversations that start with its turns. Columns:
    conv_id, its smallest member; depth, its number of turns; parent_conv_id, the
    smallest member of the sequence without the last turn (null for the empty
    one); n_convs, its members; n_children; n_leaves, the nodes without children in
    its subtree; saved_tokens, the words in its subtree that need not be processed
    again if each node is processed once; and ends_sha256, the digest of the
    comma-joined ids of the members that end here, in ascending order.

    Turns are equal if role and text are; null is empty. Turns go by ``turn_col``,
    null first; those with equal numbers are put in an order that depends on their
    role and text only, and repeated rows are repeated turns. Ids and turn numbers
    are integers; rows with a null id are left out. ``conversations`` may list
    more ids under ``conv_col``, for conversations without turns. Without any
    conversation there is no node.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    hashed = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        *(F.xxhash64(F.lit(i), role, text).alias(f"text{i}") for i in (1, 2)),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).checkpoint()
    openings = _openings(numbered_turns(hashed, ["text1", "text2"])).checkpoint()
    ids = hashed.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")).where("conv IS NOT NULL"))
    lengths = (ids.distinct().join(openings.groupBy("conv").agg(F.max("depth").alias("length")), "conv", "left")
               .withColumn("length", F.coalesce("length", F.lit(0))))
    none = F.lit(0).cast("long")
    roots = lengths.select("conv", none.alias("depth"), none.alias("words"), *(none.alias(c) for c in NODE),
                           *(F.lit(None).cast("long").alias(c) for c in UP), "length")
    members = join_by_demand(openings, lengths.withColumn("rows", F.col("length")), ["conv"], "rows").unionByName(roots)

    nodes = members.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"), *(F.max(c).alias(c) for c in UP)).checkpoint()
    families = nodes.where("depth > 0").groupBy(*(F.col(u).alias(n) for u, n in zip(UP, NODE))).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(families, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()
    parents = nodes.where("n_children > 0").select(
        *(F.col(n).alias(u) for u, n in zip(UP, NODE)), F.col("conv").alias("parent_conv_id"), F.col("n_children").alias("rows"))
    nodes = (join_by_demand(nodes, parents, UP, "rows", "left")
             .withColumns({"n_leaves": F.expr("if(n_children = 0, 1L, 0L)"), "saved_tokens": F.expr("(n_convs - 1) * words")})
             .join(_digests(members.where("depth = length").select(*NODE, "conv")), NODE, "left"))
    totals = subtree_totals(nodes.drop("words"), openings, ["n_leaves", "saved_tokens"])
    return totals.select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
