"""Exact ranked search: the documents that match the terms of each query best.

A document is a vector with one impact per query term it holds, and its score
for a query is the sum of the impacts of the query's terms. So by the
Cauchy-Schwarz inequality no score exceeds the vector's length times the square
root of the query's term count.

Vectors are stored in order of their length. The longest ones are scored first
and give each query a score to beat. The reader then skips all files and row
groups whose vectors are too short to beat any. What is left is scored in
buckets of similar length: a bucket is skipped for a query when its longest
vector can't reach the score to beat, then when the largest impacts per term
can't. Only the documents that pass a bound on part of their terms are summed
in full. All bounds hold for every document, so the result is that of scoring
everything.

Queries are the small side. They are worked through in blocks of bounded text,
whose terms are sent to all tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import stored, table, text_slices

TOP = 50
#: Bytes of query text whose terms are searched for in one pass over the documents.
QUERY_BLOCK_BYTES = 1 << 20
#: Share of the longest vectors that set the first scores to beat.
LEADING_SHARE = 0.02
BUCKET_ROWS = 4096

_TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()

_MATCHES = "query int, item_id long, doc_id long, score long"


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms and the places in the vocabulary and frequencies of the terms that a document holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sizes, held, places, counts = [], [0], [], []
            for text in batch.column("text").to_pylist():
                found = terms_of(text)
                known = Counter(filter(None, map(vocabulary.get, found)))
                sizes.append(len(found))
                places += known.keys()
                counts += known.values()
                held.append(len(places))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(places, pa.int32())),
                pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(counts, pa.int64())),
            ], names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<bigint>").where("n_terms > 0")


def _flat(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False)


def _impacts(counts: DataFrame, weights: np.ndarray, n_docs: int, all_terms: int) -> DataFrame:
    """doc_id, terms, impacts and the length of the impact vector; documents without an impact are left out."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_terms").to_numpy()
            held = batch.column("terms").value_lengths().to_numpy()
            length_norm = 50 + 50 * sizes * n_docs // all_terms
            tf = _flat(batch, "counts")
            impacts = weights[_flat(batch, "terms")] * (
                1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(length_norm, held)))
            starts = np.concatenate([[0], np.cumsum(held)])
            squares = np.add.reduceat(impacts.astype(float) ** 2, starts[:-1]) if len(held) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("terms"),
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(impacts)),
                pa.array(np.sqrt(squares) * (1 + 1e-6)),
            ], names=["doc_id", "terms", "impacts", "length"])

    return counts.where("size(terms) > 0").mapInArrow(
        weigh, "doc_id long, terms array<int>, impacts array<bigint>, length double").where("length > 0")


class _Query:
    """The best documents of one task for one query and the score that others have to reach."""

    def __init__(self, number: int, item_id: int, terms: np.ndarray, floor: int):
        self.number, self.item_id, self.terms, self.floor = number, item_id, terms, floor
        self.reach = math.sqrt(len(terms))
        self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray, top: int) -> None:
        good = scores >= self.floor
        self.ids = np.concatenate([self.ids, ids[good]])
        self.scores = np.concatenate([self.scores, scores[good]])
        if len(self.ids) > top:
            best = np.lexsort((self.ids, -self.scores))[:top]
            self.ids, self.scores = self.ids[best], self.scores[best]
        if len(self.ids) == top:
            self.floor = max(self.floor, int(self.scores.min()))


class _Bucket:
    """Impact vectors of similar length, also sorted by term."""

    def __init__(self, batch: pa.RecordBatch, n_vocabulary: int):
        self.ids = batch.column("doc_id").to_numpy()
        self.longest = float(batch.column("length").to_numpy().max())
        held = batch.column("terms").value_lengths().to_numpy()
        self.starts = np.concatenate([[0], np.cumsum(held)])
        self.terms, self.impacts = _flat(batch, "terms"), _flat(batch, "impacts")
        by_term = np.argsort(self.terms, kind="stable")
        self.rows = np.repeat(np.arange(len(held)), held)[by_term]
        self.row_impacts = self.impacts[by_term]
        self.bounds = np.searchsorted(self.terms[by_term], np.arange(n_vocabulary + 1))
        self.largest = np.zeros(n_vocabulary, np.int64)
        present = np.flatnonzero(np.diff(self.bounds))
        self.largest[present] = np.maximum.reduceat(self.row_impacts, self.bounds[present])

    def candidates(self, terms: np.ndarray, floor: int) -> np.ndarray:
        """Rows that can reach ``floor`` by what is known of their strongest terms.

        The terms are split so that those left over can't reach the floor
        together. A row must then hold one of the others.
        """
        strongest = terms[np.argsort(-self.largest[terms], kind="stable")]
        rest = np.cumsum(self.largest[strongest][::-1])[::-1]
        focus = strongest[:int((rest >= floor).sum())]
        if not len(focus):
            return np.zeros(0, np.int64)
        left = int(rest[len(focus)]) if len(focus) < len(rest) else 0
        places = np.concatenate([np.arange(self.bounds[t], self.bounds[t + 1]) for t in focus])
        known = np.bincount(self.rows[places], self.row_impacts[places], len(self.ids))
        return np.flatnonzero((known > 0) & (known * (1 + 1e-9) + left >= floor))

    def scores(self, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Whole sums over the terms marked in ``wanted``, in integers."""
        held = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(held)
        places = np.arange(ends[-1]) + np.repeat(self.starts[rows] - ends + held, held)
        return np.add.reduceat(self.impacts[places] * wanted[self.terms[places]], ends - held)


def _matches(vectors: DataFrame, queries: list[tuple[int, int, np.ndarray]], floors: dict[int, int],
             n_vocabulary: int, top: int) -> DataFrame:
    """Each task's best documents for every query; rows should come by falling length."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = [_Query(*q, floors.get(q[0], 1)) for q in queries]
        wanted = np.zeros(n_vocabulary, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET_ROWS):
                bucket = _Bucket(batch.slice(start, BUCKET_ROWS), n_vocabulary)
                for query in states:
                    if bucket.longest * query.reach < query.floor:
                        continue
                    rows = bucket.candidates(query.terms, query.floor)
                    if len(rows):
                        wanted[query.terms] = 1
                        query.add(bucket.ids[rows], bucket.scores(rows, wanted), top)
                        wanted[query.terms] = 0
        for query in states:
            n = len(query.ids)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, query.number, np.int32)), pa.array(np.full(n, query.item_id, np.int64)),
                pa.array(query.ids), pa.array(query.scores)], names=["query", "item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, _MATCHES)


def _best(matches: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, items: list[tuple[int, str]], top: int) -> DataFrame | None:
    wanted = [sorted(set(terms_of(text))) for _, text in items]
    vocabulary = {term: place for place, term in enumerate(sorted({t for terms in wanted for t in terms}), 1)}
    queries = [(number, item_id, np.array([vocabulary[t] for t in terms], np.int64))
               for number, ((item_id, _), terms) in enumerate(zip(items, wanted, strict=True)) if terms]
    counts = stored(_counts(docs, vocabulary), "search-counts")
    n_docs, all_terms = counts.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    if not queries or not n_docs:
        return None
    held_by = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([0] + [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by.get(place, 0) + 1)))
                              for place in vocabulary.values()], np.int64)

    by_length = [F.desc("length"), F.col("doc_id")]
    vectors = stored(_impacts(counts.where("doc_id IS NOT NULL"), weights, n_docs, all_terms)
                     .repartitionByRange(*by_length).sortWithinPartitions(*by_length), "search-vectors")
    leading = vectors.agg(F.percentile_approx("length", 1 - LEADING_SHARE)).first()[0]
    if leading is None:
        return None
    size = len(vocabulary) + 1
    first = stored(_best(_matches(vectors.where(F.col("length") >= leading), queries, {}, size, top), top)
                   .drop("rank"), "search-leaders")
    floors = dict(first.groupBy("query").agg(F.min("score"), F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") == top).drop("n").collect())
    shortest = min(floors.get(number, 1) / math.sqrt(len(terms)) for number, _, terms in queries)
    others = vectors.where((F.col("length") < leading) & (F.col("length") >= shortest))
    return _best(first.union(_matches(others, queries, floors, size, top)), top)


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of every item by score: item_id, rank, doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text. Only scores above
    0 count; equal ones rank by doc_id. Documents without text or terms match
    nothing; repeated ones each take a rank. Documents without doc_id count in
    the statistics but are not returned. Repeated items count once, different
    texts under one item_id are ranked apart.
    """
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = n_bytes // QUERY_BLOCK_BYTES + 1
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        best = _search_block(docs, [tuple(r) for r in part], top)
        if best is not None:
            found = found.union(best.select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
