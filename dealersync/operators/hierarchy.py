"""Manager chains over a "reports to" relation that may hold self-references,
dangling managers and loops.

Each node has at most one manager, so following managers from any node either
ends (at a node without a manager, or one whose manager is unknown) or runs
into a loop. Both results are computed with pointer jumping: every round
joins the pointer table with itself and doubles the distance each pointer
covers, so the number of rounds grows with the logarithm of the longest
chain, never with the number of nodes, and no path is ever materialised.
Each round's table is written to the shared folder once and read from there,
which keeps plans short and tells Spark how large the table really is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir

TOP = "top"
MISSING = "missing"
LOOP = "loop"


def _cut(df: DataFrame) -> DataFrame:
    """The same rows, read from files, so that iterative plans stay short."""
    path = run_dir(df.sparkSession, "hierarchy")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def manager_edges(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """One row per distinct non-null node: ``node``, ``parent`` (its manager, or null) and
    ``stop`` ('top' or 'missing' when the chain ends at this node, else null).

    A node's manager is the smallest non-null parent among its rows; a
    manager that is not itself a node ends the chain as 'missing'.
    """
    per_node = (nodes.where(F.col(node_col).isNotNull())
                .groupBy(F.col(node_col).alias("node"))
                .agg(F.min(parent_col).alias("manager")))
    known = per_node.select(F.col("node").alias("manager"), F.lit(True).alias("_known"))
    edges = per_node.join(known, ["manager"], "left")
    parent = F.when(F.col("_known"), F.col("manager"))
    stop = (F.when(F.col("manager").isNull(), F.lit(TOP))
            .when(F.col("_known").isNull(), F.lit(MISSING)))
    return edges.select("node", parent.alias("parent"), stop.alias("stop"))


def _jump_to_ends(edges: DataFrame, ends: DataFrame) -> DataFrame:
    """Follow parents until a node in ``ends`` (column ``node``) is reached.

    Returns ``node``, ``ptr`` (the end reached, or the node 2^k steps ahead if
    none is reached), ``dist`` (steps to ``ptr``), ``done`` (ptr is an end)
    and ``mn`` (smallest node among the ``dist`` nodes from ``node`` on).
    A round only joins the nodes that are not done, so the many nodes that
    ended at a few top managers never meet on those keys again. Every pointer
    is a node itself, so an inner join loses none, and Spark can broadcast the
    open nodes once they are few instead of shuffling the finished ones.
    Stops when a round resolves no node, changes no ``mn`` and leaves as many
    different pointers as before. Twice the steps then lead to the same nodes,
    so following parents only permutes these: they are the loops' nodes, and
    ``mn`` of each covers its whole loop.
    """
    end_set = ends.select("node").distinct().withColumn("_end", F.lit(True))
    state = (edges.join(end_set, ["node"], "left")
             .select("node",
                     F.when(F.col("_end"), F.col("node")).otherwise(F.col("parent")).alias("ptr"),
                     F.when(F.col("_end"), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
                     F.coalesce(F.col("_end"), F.lit(False)).alias("done"),
                     F.col("node").alias("mn")))
    state = _cut(state)
    finished, pending = state.where("done"), state.where("NOT done")
    before = None
    while True:
        other = finished.unionByName(pending).select(
            F.col("node").alias("ptr"), F.col("ptr").alias("p2"), F.col("dist").alias("d2"),
            F.col("done").alias("done2"), F.col("mn").alias("mn2"))
        moved = _cut(pending.join(other, "ptr").select(
            "node",
            F.col("p2").alias("ptr"),
            (F.col("dist") + F.col("d2")).alias("dist"),
            F.col("done2").alias("done"),
            F.least("mn", "mn2").alias("mn"),
            (F.col("mn2") < F.col("mn")).alias("lower")))
        finished = finished.unionByName(moved.where("done").drop("lower"))
        pending = moved.where("NOT done").drop("lower")
        unresolved, pointers, lowered = moved.where("NOT done").agg(
            F.count(F.lit(1)), F.count_distinct("ptr"), F.count_if("lower")).first()
        if unresolved == 0 or (lowered == 0 and (unresolved, pointers) == before):
            return finished.unionByName(pending)
        before = unresolved, pointers


def _pred_on_loop(edges: DataFrame, loop_nodes: DataFrame) -> DataFrame:
    """For each loop node, the loop node whose parent it is (its predecessor on the loop)."""
    on_loop = loop_nodes.select("node")
    return (edges.join(on_loop, ["node"], "left_semi")
            .select(F.col("parent").alias("node"), F.col("node").alias("pred")))


def reporting_chains(edges: DataFrame) -> DataFrame:
    """Per node: ``top`` (last node on its chain), ``depth`` (steps taken) and
    ``stop_reason``: 'top' (no manager), 'missing' (manager unknown) or 'loop'
    (the next manager is already on the chain)."""
    edges = _cut(edges)
    terminals = edges.where(F.col("stop").isNotNull()).select("node")
    first = _jump_to_ends(edges, terminals)
    stops = edges.select(F.col("node").alias("ptr"), F.col("stop"))
    resolved = (first.where(F.col("done")).join(stops, ["ptr"], "left")
                .select("node", F.col("ptr").alias("top"), F.col("dist").alias("depth"),
                        F.col("stop").alias("stop_reason")))

    # Unresolved pointers sit on loops; a loop is named by its smallest node.
    loop_nodes = (first.where(~F.col("done")).select(F.col("ptr").alias("node")).distinct()
                  .join(first.select("node", F.col("mn").alias("loop_id")), ["node"], "inner"))
    loop_len = loop_nodes.groupBy("loop_id").agg(F.count(F.lit(1)).alias("loop_len"))
    loops = (loop_nodes.join(loop_len, ["loop_id"], "inner")
             .join(_pred_on_loop(edges, loop_nodes), ["node"], "inner"))

    # Nodes leading into a loop: distance to the loop node where they enter it.
    pending = first.where(~F.col("done")).select("node")
    tail_edges = edges.join(pending, ["node"], "left_semi")
    second = _jump_to_ends(tail_edges, loop_nodes.select("node"))
    entry = loops.select(F.col("node").alias("ptr"), "loop_len", "pred")
    looped = (second.join(entry, ["ptr"], "inner")
              .select("node", F.col("pred").alias("top"),
                      (F.col("dist") + F.col("loop_len") - 1).alias("depth"),
                      F.lit(LOOP).alias("stop_reason")))
    return resolved.unionByName(looped).withColumn("depth", F.col("depth").cast("int"))


def cut_loops(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut every loop open at its nodes, turning the relation into a forest.

    Returns (``node``, ``fparent``) rows, where loop nodes and chain ends are
    forest roots, and (``node``, ``loop_id``) for loop nodes.
    """
    first = _jump_to_ends(edges, edges.where(F.col("stop").isNotNull()))
    loops = _cut(first.where(~F.col("done")).select(F.col("ptr").alias("node")).distinct()
                 .join(first.select("node", F.col("mn").alias("loop_id")), "node"))
    forest = edges.join(loops, "node", "left").select(
        "node", F.when(F.col("loop_id").isNull(), F.col("parent")).alias("fparent"))
    return forest, loops


def descendant_counts(forest: DataFrame) -> DataFrame:
    """Number of proper descendants of every node of a forest (``node``, ``below``).

    After k rounds a node knows its ancestor 2^k steps up (``anc``) and how many
    nodes lie less than 2^k steps below it, itself included (``size``). Each round
    adds a node's size to that of this ancestor and doubles both distances. So the
    work is one join and one sum a round, without listing ancestor pairs.
    """
    state = _cut(forest.select("node", F.col("fparent").alias("anc"), F.lit(1).cast("bigint").alias("size")))
    while not (climbing := state.where(F.col("anc").isNotNull())).isEmpty():
        further = climbing.select("node", "anc").join(
            climbing.select(F.col("node").alias("anc"), F.col("anc").alias("next")), "anc")
        none, zero = F.lit(None).cast(state.schema["anc"].dataType), F.lit(0).cast("bigint")
        state = _cut(
            state.select("node", none.alias("anc"), "size")
            .unionAll(climbing.select("anc", none, "size"))
            .unionAll(further.select("node", "next", zero))
            .groupBy("node").agg(F.max("anc").alias("anc"), F.sum("size").alias("size")))
    return state.select("node", (F.col("size") - 1).alias("below"))


def span_of_control(edges: DataFrame) -> DataFrame:
    """Per node: direct reports and all reports below it in the chain structure.

    A node on a loop is passed by every other node that ends up in that loop;
    any other node is passed by its descendants in the forest left once
    loops are cut open.
    """
    edges = _cut(edges)
    direct = (edges.where(F.col("parent").isNotNull() & (F.col("parent") != F.col("node")))
              .groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("direct_reports")))
    forest, loops = cut_loops(edges)
    below = descendant_counts(forest)
    on_loop = loops.join(below, "node")
    basin = (on_loop.groupBy("loop_id").agg(F.sum(F.col("below") + 1).alias("basin"))
             .join(loops, "loop_id").select("node", "basin"))
    out = below.join(direct, "node", "left").join(basin, "node", "left")
    return out.select("node", F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
                      F.coalesce(F.col("basin") - 1, "below").cast("bigint").alias("total_reports"))
