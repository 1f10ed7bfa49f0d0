"""Exact top-k search by inner product with a table of pivot distances.

Distances of every vector to a few pivots are computed once and stored. By the
triangle inequality they give a lower bound for the distance of any two
vectors, the largest over all pivots, and so an upper bound for their inner
product. Candidates are evaluated in the order of that bound; the search ends
where the bound falls below the k-th best score, which makes it exact.

Queries and candidates meet in blocks of bounded size. A first look at a small
sample gives every query a score that its k-th best cannot fall below, so most
blocks are passed over quickly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import stored, table

TOP = 10
SCALE = 1024
N_PIVOTS = 24
SAMPLE_ROWS = 1024
ROW_BLOCK = 8192
QUERY_BLOCK = 1024
_STEP = 128


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and the vector as integers, floor(scale * x).

    Vectors that are null, empty or hold null or non-finite components take no
    part, nor do rows without vec_id or of another length than most vectors. Of
    rows that share a vec_id the smallest vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    sound = vectors.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0))
    usual = (sound.groupBy(F.size("embedding").alias("n")).count()
             .orderBy(F.col("count").desc(), F.col("n").desc()).first())
    if usual is not None:
        sound = sound.where(F.size("embedding") == usual.n)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return sound.select("vec_id", whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(flat), -1)


def _products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products as integers. Doubles are exact and faster while sums stay below 2^53."""
    most = float(np.abs(rows).max(initial=0)) * float(np.abs(query).max(initial=0)) * rows.shape[1]
    if most < 2**53:
        return (rows.astype(float) @ query.astype(float)).astype(np.int64)
    return rows @ query


def choose_pivots(sample: np.ndarray, n: int = N_PIVOTS) -> np.ndarray:
    """The origin and sample vectors, each as far as possible from those before."""
    pivots = [np.zeros(sample.shape[1])]
    nearest = np.full(len(sample), np.inf)
    for _ in range(min(n, len(sample))):
        nearest = np.minimum(nearest, np.linalg.norm(sample - pivots[-1], axis=1))
        pivots.append(sample[nearest.argmax()].astype(float))
    return np.array(pivots)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search_block(query: np.ndarray, query_id: int, to_pivots: np.ndarray, floor: int, ids: np.ndarray,
                 rows: np.ndarray, distances: np.ndarray, norms: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best k rows of a block, as far as they reach ``floor``."""
    apart = np.abs(distances - to_pivots).max(axis=1)
    own = float(query.astype(float) @ query.astype(float))
    bounds = (own + norms - np.maximum(apart - 1e-6 * (1 + apart), 0) ** 2) / 2
    bounds += 1e-9 * (own + norms) + 1e-6
    open_ = np.flatnonzero((bounds >= floor) & (ids != query_id))
    open_ = open_[np.argsort(-bounds[open_], kind="stable")]
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    for i in range(0, len(open_), _STEP):
        if len(best) == k and bounds[open_[i]] < best[-1]:
            break
        chunk = open_[i:i + _STEP]
        best_ids = np.concatenate([best_ids, ids[chunk]])
        best = np.concatenate([best, _products(rows[chunk], query)])
        kept = _best(best, best_ids, k)
        best_ids, best = best_ids[kept], best[kept]
    return best_ids, best


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """query_id, rank, vec_id and score of the k best rows for each query row.

    ``vectors`` holds vec_id and vector (integers of one length). Ties go to the
    smaller vec_id. A query with fewer than k other rows returns them all,
    an empty table no rows.
    """
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    if not picked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    ids = np.array([r.vec_id for r in picked], np.int64)
    sample = np.array([r.vector for r in picked], np.int64).reshape(len(picked), -1)
    pivots = choose_pivots(sample)
    lowest = -(2**63)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 2048):
                batch = whole.slice(i, 2048)
                rows = _matrix(batch.column("vector"), np.int64)
                apart = np.stack([np.linalg.norm(rows - p, axis=1) for p in pivots], axis=1)
                floors = [lowest] * len(rows)
                for q in np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False)):
                    scores = np.sort(_products(sample[ids != batch.column("vec_id")[q].as_py()], rows[q]))
                    floors[q] = int(scores[-k]) if len(scores) >= k else lowest
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(apart), pa.list_(pa.float64())), pa.array(floors, pa.int64())],
                    names=[*batch.schema.names, "distances", "floor"])

    pivot_table = stored(
        vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False))).mapInArrow(
            measure, "vec_id long, vector array<long>, is_query boolean, distances array<double>, floor long"),
        "pivot-table")
    n_rows, n_queries = pivot_table.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    row_blocks, query_blocks = -(-n_rows // ROW_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = pivot_table.where("is_query").withColumn("query_block", block(query_blocks)).withColumn(
        "row_block", every(row_blocks))
    rows = pivot_table.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list = [[], [], []]
        if asked.num_rows and held.num_rows:
            row_ids = held.column("vec_id").to_numpy()
            matrix, apart = _matrix(held.column("vector"), np.int64), _matrix(held.column("distances"), float)
            norms = (matrix.astype(float) ** 2).sum(axis=1)
            wanted = zip(asked.column("vec_id").to_pylist(), _matrix(asked.column("vector"), np.int64),
                         _matrix(asked.column("distances"), float), asked.column("floor").to_pylist(), strict=True)
            for query_id, query, to_pivots, floor in wanted:
                found, scores = search_block(query, query_id, to_pivots, floor, row_ids, matrix, apart, norms, k)
                for column, values in zip(out, ([query_id] * len(found), found, scores), strict=True):
                    column.extend(values)
        return pa.table({n: pa.array(c, pa.int64())
                         for n, c in zip(("query_id", "vec_id", "score"), out, strict=True)})

    blocks = ["query_block", "row_block"]
    found = queries.groupBy(*blocks).cogroup(rows.groupBy(*blocks)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = stored(whole_vectors(table(spark, folder, "embeddings")), "whole-vectors")
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)
