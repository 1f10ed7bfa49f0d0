"""A tamper-evident manifest of documents: a Merkle tree per source and one over all sources.

Every document is a leaf. Runs of FANOUT consecutive nodes are hashed into
their parent until one node remains. A document's proof holds its siblings on
every level, so that whoever has the root can check one document without
reading any other.

The tree is built by grouping. A node's rank, written to the base FANOUT, names
its ancestors, so grouping by all digits but the last puts siblings together,
grouping by one digit less puts their parents together, and so on. Each group
nests its nodes as structs. A block of FANOUT ** DIGITS leaves is nested whole
in one row; from there proofs are read off downwards without a join. The roots
of the blocks are the leaves of the next, much smaller tree, whose proofs
reach the documents by one join of a row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored, table

FANOUT = 3
#: Levels that are nested in one row: 729 leaves.
DIGITS = 6
BLOCK = FANOUT ** DIGITS
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_NO_STEPS = "CAST(array() AS array<struct<left: string, right: string>>)"


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 over the values, each as its length in UTF-8 bytes, a colon and the value; ``-`` if null."""
    spelled = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")),
                          F.lit("-")) for c in columns]
    return F.sha2(F.concat(*spelled), 256)


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``rank``, from 0 within each ``tree`` in the given order, and ``total``, the tree's nodes.

    Rows are sorted over all partitions; only one row for each tree in each
    partition is summed up, so no window holds the rows of a whole tree.
    """
    placed = stored(
        nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("_place", F.monotonically_increasing_id()), "manifest-order"
    ).withColumn("_part", F.shiftright("_place", 33))
    parts = placed.groupBy("tree", "_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    sums = parts.selectExpr(
        "tree AS _tree", "_part AS _of", "_first",
        "coalesce(sum(_rows) OVER (PARTITION BY tree ORDER BY _part"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _before",
        "sum(_rows) OVER (PARTITION BY tree) AS total")
    return (placed.join(sums, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_of")))
            .withColumn("rank", F.col("_place") - F.col("_first") + F.col("_before"))
            .drop("_tree", "_of", "_part", "_place", "_first", "_before"))


def _nested_blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of each tree: ``rank`` and ``total`` count blocks, ``node`` nests what lies below.

    A level on which a tree has a single node left is passed through unhashed.
    """
    digits = [f"_d{i}" for i in range(DIGITS)]
    level = nodes.select(
        "tree", F.expr(f"rank div {BLOCK}").alias("rank"), "total",
        *[F.expr(f"rank div {FANOUT ** i} % {FANOUT}").alias(d) for i, d in enumerate(digits)],
        F.struct("digest", "item").alias("node"),
    ).repartition("tree", "rank")
    for i, digit in enumerate(digits):
        runs = level.groupBy("tree", "rank", "total", *digits[i + 1:]).agg(
            F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("_run"))
        kids = F.transform("_run", lambda kid: kid["node"])
        several = F.ceil(F.col("total") / FANOUT ** i) > 1
        digest = F.when(several, F.sha2(F.array_join(F.transform(kids, lambda kid: kid["digest"]), ""), 256))
        level = runs.select("tree", "rank", "total", *digits[i + 1:], F.struct(
            F.coalesce(digest, kids[0]["digest"]).alias("digest"), several.alias("hashed"), kids.alias("kids"),
        ).alias("node"))
    return level.withColumn("total", F.expr(f"(total + {BLOCK - 1}) div {BLOCK}"))


def _proofs_below(node: Column, steps: Column) -> Column:
    """All items under a nested node, each with its siblings from the lowest level up to ``steps``."""

    def below(parent: Column) -> Column:
        digests = F.transform(parent["node"]["kids"], lambda kid: kid["digest"])

        def step(kid: Column, place: Column) -> Column:
            siblings = F.struct(F.array_join(F.slice(digests, F.lit(1), place), "").alias("left"),
                                F.array_join(F.slice(digests, place + 2, F.lit(FANOUT)), "").alias("right"))
            own = F.when(parent["node"]["hashed"], F.array(siblings)).otherwise(F.expr(_NO_STEPS))
            return F.struct(kid.alias("node"), F.concat(own, parent["steps"]).alias("steps"))

        return F.transform(parent["node"]["kids"], step)

    level = F.array(F.struct(node.alias("node"), steps.alias("steps")))
    for _ in range(DIGITS):
        level = F.flatten(F.transform(level, below))
    return level


def _proofs(nodes: DataFrame, largest: int) -> DataFrame:
    """tree, rank, item, digest, steps and top (the digest that remains) for every node.

    ``largest`` is the node count of the largest tree.
    """
    blocks = stored(_nested_blocks(nodes), "manifest-blocks")
    if largest > BLOCK:
        upper = blocks.select("tree", "rank", "total", F.col("node.digest").alias("digest"), F.lit(0).alias("item"))
        above = _proofs(upper, -(-largest // BLOCK)).select(
            F.col("tree").alias("_tree"), F.col("rank").alias("_rank"), "steps", "top")
        blocks = blocks.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("rank") == F.col("_rank")))
    else:
        blocks = blocks.withColumns({"steps": F.expr(_NO_STEPS), "top": F.col("node.digest")})
    found = blocks.select("tree", F.col("rank").alias("_block"), "top",
                          F.posexplode(_proofs_below(F.col("node"), F.col("steps"))).alias("_at", "_leaf"))
    return found.select("tree", (F.col("_block") * BLOCK + F.col("_at")).alias("rank"),
                        "_leaf.node.item", "_leaf.steps", "top")


def merkle_proofs(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """The siblings of every row of ``leaves`` in the tree of its group.

    ``leaves`` has the column ``digest``; ``tree`` names the column of groups,
    null being one of them, and ``order`` the columns that order a group. All
    columns of ``leaves`` return in the struct ``item``, beside ``steps`` (an
    array of the digests to the left and to the right, lowest level first) and
    ``top``, the root of the group's tree. No rows give no rows.
    """
    ranked = _ranked(leaves.select(F.col(tree).alias("tree"), "digest", F.struct(*leaves.columns).alias("item"),
                                   *[F.col(c).alias(f"_by{i}") for i, c in enumerate(order)]),
                     [f"_by{i}" for i in range(len(order))]).select("tree", "rank", "total", "digest", "item")
    largest = ranked.agg(F.max("total")).first()[0] or 0
    return _proofs(ranked, largest).select("item", "steps", "top")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def document_proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """The manifest of ``docs``: doc_id, leaf, subroot, root, steps and received_leaf.

    ``received`` is the text of a row as it arrived elsewhere, by default the
    text itself; its leaf must lead to the root by the row's siblings. Leaves
    ascend by doc_id within a source, repeated ids by digest; sources ascend by
    their UTF-8 bytes, null first. Columns beyond LEAF_COLUMNS take no part.
    """
    columns = [F.col(c) for c in LEAF_COLUMNS]
    text = F.col("text") if received is None else received
    leaves = docs.select("doc_id", "source", leaf_digest(columns).alias("digest"),
                         leaf_digest([*columns[:-1], text]).alias("received"))
    by_source = stored(merkle_proofs(leaves, "source", ["doc_id", "digest"]), "manifest-sources")
    subroots = (by_source.groupBy(F.col("item.source").alias("source")).agg(F.first("top").alias("digest"))
                .withColumn("all", F.lit(0)))
    above = merkle_proofs(subroots, "all", ["source"]).select(
        F.col("item.source").alias("_source"), F.col("steps").alias("_upper"), F.col("top").alias("root"))
    return by_source.join(above, F.col("item.source").eqNullSafe(F.col("_source"))).select(
        "item.doc_id", F.col("item.digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("steps", "_upper").alias("steps"), F.col("item.received").alias("received_leaf"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, checked against copies of which about half lost their line breaks."""
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    proofs = document_proofs(table(spark, folder, "documents"),
                             F.coalesce(altered, F.col("text")))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.col("received_leaf"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
