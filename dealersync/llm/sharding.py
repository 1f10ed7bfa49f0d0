"""Shards of equal size that keep similar documents together, by a k-d tree.

Documents are points in the space of their metadata. The tree starts with all
of them and splits every node at the weighted median along its widest
dimension, until a leaf holds the target number of bytes. Medians come from
sums over bins, so no task sees more than its part of the data, and only
DataFrame operations run.

Equal texts are one point and so stay in one shard. A text whose copies take
more than a part of a shard becomes several points; otherwise it alone would
make the sizes uneven.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import overall_rank
from .common import running_totals, stored, table

N_SHARDS = 16
LEVELS = 4096
#: Copies of one text stay together up to this share of a shard. More of them would leave
#: the shards uneven, so they are spread in parts of LARGEST_POINT.
LARGEST_GROUP = 1 / 4
LARGEST_POINT = 1 / 64
_SLOT_BUCKET_ROWS = 20_000


def _ranked(groups: DataFrame, dimension: str) -> DataFrame:
    """``groups`` with the strings of one dimension replaced by their rank among its distinct values."""
    ranks = overall_rank(groups.select(dimension).where(F.col(dimension).isNotNull()).distinct(),
                         [F.col(dimension)], "_rank")
    return groups.join(ranks, dimension, "left").withColumn(dimension, F.col("_rank").cast("double")).drop("_rank")


def kd_shards(points: DataFrame, dimensions: list[str], n_shards: int = N_SHARDS) -> DataFrame:
    """Adds ``shard`` to points with a ``weight``, a ``tie`` in [0, 1) and the
    dimensions, numbers from 0 to 1. Points level along the widest dimension are
    split by ``tie``."""
    placed = points.withColumns({"shard": F.lit(0), "leaves": F.lit(n_shards)})
    for _ in range(math.ceil(math.log2(max(n_shards, 1)))):
        spreads = F.array(*[F.max(d) - F.min(d) for d in dimensions])
        nodes = stored(placed.groupBy("shard", "leaves").agg(
            F.sum("weight").alias("total"), spreads.alias("spreads")).withColumn(
            "widest", F.array_position("spreads", F.array_max("spreads")) - 1), "kd-nodes")
        share = F.floor(F.col("leaves") / 2) / F.col("leaves")
        at = F.get(F.array(*dimensions), F.col("widest").cast("int"))
        inside = (placed.join(nodes.select("shard", "total", "widest"), "shard")
                  .withColumn("level", F.least(F.floor(at * LEVELS), F.lit(LEVELS - 1)))
                  .withColumn("bin", F.floor(F.col("tie") * LEVELS)))

        def median(sums: DataFrame, by: str, before: Column) -> DataFrame:
            """The first ``by`` of each node at which half of its weight, or its
            share of leaves, is reached, and the weight below."""
            order = Window.partitionBy("shard").orderBy(by)
            upto = before + F.sum("part").over(order)
            first = Window.partitionBy("shard").orderBy("upto")
            return (sums.withColumn("upto", upto).where(F.col("upto") >= share * F.col("total"))
                    .withColumn("_first", F.row_number().over(first)).where("_first = 1")
                    .withColumn("below", F.col("upto") - F.col("part")))

        sums = inside.groupBy("shard", "leaves", "total", "level").agg(F.sum("weight").alias("part"))
        cut = stored(median(sums, "level", F.lit(0)).select(
            "shard", F.col("level").alias("cut_level"), "below"), "kd-cuts")
        within = (inside.join(cut, "shard").where("level = cut_level")
                  .groupBy("shard", "leaves", "total", "below", "bin").agg(F.sum("weight").alias("part")))
        nearer = F.col("upto") + F.col("below") < 2 * share * F.col("total")
        fine = median(within, "bin", F.col("below")).select(
            "shard", (F.col("bin") + nearer.cast("int")).alias("cut_bin"))
        cuts = stored(cut.select("shard", "cut_level").join(fine, "shard"), "kd-cuts")
        left = (F.col("level") < F.col("cut_level")) | (
            (F.col("level") == F.col("cut_level")) & (F.col("bin") < F.col("cut_bin")))
        half = F.floor(F.col("leaves") / 2).cast("int")
        placed = stored(inside.join(cuts, "shard").select(
            *points.columns,
            F.when(left | (half == 0), F.col("shard")).otherwise(F.col("shard") + half).alias("shard"),
            F.when(half == 0, F.col("leaves")).when(left, half).otherwise(F.col("leaves") - half).alias("leaves")),
            "kd-level")
    return placed.drop("leaves")


def shard_documents(docs: DataFrame, dimensions: list[str], n_shards: int = N_SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    ``size`` is the text's bytes plus one; a null text has none. Metadata may be
    numbers or strings, which count by their rank; a null counts as the smallest
    value. Slots of a shard run from 0 without gaps.
    """
    kinds = {f.name: f.dataType for f in docs.schema}
    sized = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_id"),
        *[(F.col(d) if isinstance(kinds[d], T.StringType) else F.col(d).cast("double")).alias(f"_d{i}")
          for i, d in enumerate(dimensions)])
    rows = stored(sized, "shard-rows")
    names = [f"_d{i}" for i in range(len(dimensions))]
    facts = rows.agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).first()
    whole = (facts["size"] or 0) / n_shards
    most = max(1, math.floor(whole * LARGEST_POINT))
    groups = stored(rows.groupBy("text_id").agg(
        F.sum("size").alias("weight"), F.count(F.lit(1)).alias("copies"), *[F.min(d).alias(d) for d in names]),
        "shard-groups")
    for name, dimension in zip(names, dimensions, strict=True):
        if isinstance(kinds[dimension], T.StringType):
            groups = _ranked(groups, name)
    groups = stored(groups, "shard-places")
    ends = groups.agg(F.lit(0), *[f(d).alias(f"{d}{f.__name__}") for d in names for f in (F.min, F.max)]).first()
    parted = groups.withColumn("parts", F.when(F.col("weight") > whole * LARGEST_GROUP, F.least(
        F.ceil(F.col("weight") / most), "copies")).otherwise(F.lit(1)).cast("long"))

    def scaled(d: str) -> Column:
        low, high = ends[f"{d}min"] or 0.0, ends[f"{d}max"] or 0.0
        return F.coalesce((F.col(d) - low) / ((high - low) or 1.0), F.lit(0.0))

    points = parted.select(
        "text_id", "parts", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        (F.col("weight") / F.col("parts")).alias("weight"), *[scaled(d).alias(d) for d in names]).withColumn(
        "tie", F.pmod(F.xxhash64("text_id", "part"), F.lit(1 << 30)) / (1 << 30))
    shards = kd_shards(points, names, n_shards).select("text_id", "part", "parts", "shard")
    spread = shards.where("part = 0").select("text_id", "parts")
    placed = (rows.join(spread, "text_id").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
              .join(shards.drop("parts"), ["text_id", "part"]))
    buckets = max(1, math.ceil(facts["n"] / n_shards / _SLOT_BUCKET_ROWS))
    numbered = running_totals(
        placed.withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets))),
        ["shard"], "_bucket", [F.col("doc_id"), F.col("text_id")], F.lit(1).cast("long"), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, split by source, language and id."""
    docs = table(spark, folder, "documents")
    return shard_documents(docs, ["source", "lang", "doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
