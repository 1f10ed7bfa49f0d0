"""Mixes documents of several sources so that each fills its target share.

The documents of a source are put in a pseudo-random order and seen as one
stream of words, counted in blocks. A source's target is a number of blocks; a
target above the source's size continues into a second pass over the stream.
A splitting tree deals these exact quotas out: at every node a multivariate
hypergeometric draw decides how many blocks of each source go to the left half
of the output shards. Each shard then takes the next blocks of every source,
which no other shard takes, and is shuffled by itself.

Documents stay whole. One belongs to the shard in which its first word falls,
and the last one of a source is taken if that comes nearer to the target. One
without words fills no target and is kept once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import running_totals, set_aside, table

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
N_SHARDS = 16
BLOCK_WORDS = 128
#: The hypergeometric draw takes fewer than a billion blocks; beyond that, blocks grow.
_MOST_BLOCKS = 500_000_000
_BUCKET_ROWS = 50_000


def word_count(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, bear the weights in turn. A target
    stops at ``most`` times its source's size and the excess goes to the others
    by weight, again and again until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left = total_share * sum(sizes.values())
    open_, targets = list(names), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return targets


def deal_blocks(quotas: Iterable[int], n_shards: int, seed: int = 0) -> np.ndarray:
    """Blocks of each source (column) for each shard (row); columns add up to the quotas."""
    rng = np.random.default_rng(seed)
    out = np.zeros((n_shards, len(quotas := np.array(list(quotas), np.int64))), np.int64)
    nodes = [(0, n_shards, quotas)]
    while nodes:
        first, n, blocks = nodes.pop()
        if n == 1:
            out[first] = blocks
            continue
        half = n // 2
        left = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * half // n, method="marginals")
        nodes += [(first, half, left), (first + half, n - half, blocks - left)]
    return out


def plan_mix(docs: DataFrame, n_shards: int = N_SHARDS, seed: int = 0) -> DataFrame:
    """Every document with its part of the mix.

    Adds size, source_size, target, taken (words, repeats counted) and copies,
    an array of (shard, pass). A null text has no words and one copy; a
    null source counts as a source. Only one row per source reaches the Spark
    driver. Reruns agree: the order of a source's documents follows from a hash
    of seed, doc_id and text.
    """
    sized = docs.withColumns({"size": word_count(), "_key": F.xxhash64(F.lit(seed), "doc_id", "text")})
    summary = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sizes = {r.source: r["size"] for r in summary}
    targets = source_targets(sizes)
    block = max(BLOCK_WORDS, math.ceil(sum(targets.values()) / _MOST_BLOCKS))
    ends = np.cumsum(deal_blocks([math.ceil(t / block) for t in targets.values()], n_shards, seed), axis=0) * block
    bounds = [(s, sizes[s], float(t), e.tolist()) for (s, t), e in zip(targets.items(), ends.T, strict=True)]
    plan = docs.sparkSession.createDataFrame(
        bounds, "_source string, source_size long, target double, _ends array<long>")

    bits = max(1, math.ceil(math.log2(max([r.n for r in summary], default=1) / _BUCKET_ROWS + 1)))
    placed = running_totals(sized.withColumn("_bucket", F.shiftrightunsigned("_key", 64 - bits)),
                            ["source"], "_bucket", [F.col("_key")], F.col("size"), "_before")

    def copy(pass_: int) -> Column:
        start = F.col("_before") + pass_ * F.col("source_size")
        empty = F.col("size") == 0
        taken = F.when(empty, F.lit(pass_ == 0)).otherwise(start + F.col("size") / 2 < F.col("target"))
        shard = F.when(empty, F.pmod("_key", F.lit(n_shards)).cast("int")).otherwise(
            F.size(F.filter("_ends", lambda end: end <= start)))
        return F.when(taken, F.struct(shard.alias("shard"), F.lit(pass_).alias("pass")))

    return (placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", F.array_compact(F.array(*[copy(p) for p in range(MOST_REPEATS)])))
            .withColumn("taken", F.col("size") * F.size("copies"))
            .drop("_key", "_bucket", "_before", "_source", "_ends"))


def mix(docs: DataFrame, n_shards: int = N_SHARDS, seed: int = 0) -> DataFrame:
    """The mixed rows, one shard after another, each shuffled by itself.

    Documents are whole. A document taken twice gives two rows, one without
    words always one; repeated rows are taken like different documents. Adds
    ``shard`` and ``shard_order``, the place of a row in its shard, unless
    ``docs`` has such columns, which then stay.
    """
    added = [c for c in ("shard", "shard_order") if c not in docs.columns]
    docs, own = set_aside(docs, ("size", "source_size", "target", "taken", "copies", "shard", "shard_order"))
    rows = plan_mix(docs, n_shards, seed).select(*docs.columns, F.explode("copies").alias("_copy")).withColumns({
        "shard": F.col("_copy.shard"), "shard_order": F.xxhash64(F.lit(seed + 1), "doc_id", "text", "_copy")})
    order = ["shard", "shard_order"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select(*own, *added)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix by source weights takes."""
    return plan_mix(table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken", F.transform("copies", lambda c: c["shard"]).alias("shards"))
