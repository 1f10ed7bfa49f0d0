"""Toxicity categories predicted by a chain of linear models.

Categories are predicted one after another, and each model also sees the
probabilities of the categories before it. In training those probabilities
come from models that did not see the row (out-of-fold predictions), so a
later model learns how far it can trust them.

The text features are words and runs of four to six characters within words,
each either present or not, so that a single toxic word counts the same in a
short note and in a long document. Only features that are far more common in
labelled toxic texts than in others take part; a clean text usually has none.

A long clean text still holds a few weak features by chance. So a text is scored
in consecutive blocks of bounded length, and its highest block decides: all of
the text counts, but weak evidence does not add up over a long document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import set_aside, stored, table, text_slices

SAMPLE_ROWS = 20_000
FOLDS = 3
MIN_TOXIC_DOCS = 4
MIN_RATIO = 20.0
MIN_LANGUAGE_DOCS = 20
BLOCK_CHARS = 2_000
_GRAMS = (4, 5, 6)
_EDGES = ".,;:!?\"'()[]{}<>*_-"
_KEPT_TOKENS = 150_000
_WHOLE_WORDS = re.compile(rf"(?s:.){{1,{BLOCK_CHARS}}}(?!\S)")


def text_blocks(text: str | None) -> Iterator[str]:
    """Consecutive parts of at most BLOCK_CHARS characters, at least one, cut between words.

    Only a word longer than that is cut itself; its parts overlap, so that every
    run of characters lies whole in one of them.
    """
    text, start = text or "", 0
    while len(text) - start > BLOCK_CHARS:
        words = _WHOLE_WORDS.match(text, start)
        end = words.end() if words else start + BLOCK_CHARS
        yield text[start:end]
        start = end if words else end - max(_GRAMS) + 1
    yield text[start:]


def token_features(token: str) -> set[str]:
    """The word itself, marked as a whole, and its runs of four to six characters."""
    word = token.strip(_EDGES)
    if not word:
        return set()
    return {f"={word}"} | {word[i:i + n] for n in _GRAMS for i in range(len(word) - n + 1)}


class _Features:
    """Features of whole texts, restricted to a vocabulary if there is one."""

    def __init__(self, vocabulary: dict[str, int] | None = None):
        self.vocabulary = vocabulary
        self.known: dict[str, tuple] = {}

    def of(self, text: str | None) -> set:
        found: set = set()
        for token in set((text or "").lower().split()):
            features = self.known.get(token)
            if features is None:
                made = token_features(token)
                if self.vocabulary is not None:
                    made = {self.vocabulary[f] for f in made if f in self.vocabulary}
                features = tuple(made)
                if len(self.known) >= _KEPT_TOKENS:
                    self.known.clear()
                if len(token) < 64:
                    self.known[token] = features
            if features:
                found.update(features)
        return found


def _document_counts(rows: DataFrame, vocabulary: dict[str, int] | None) -> DataFrame:
    """How many texts hold each feature; features are summed per task before the shuffle."""
    names = list(vocabulary) if vocabulary is not None else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features(vocabulary)
        for batch in text_slices(batches, "text"):
            seen: Counter = Counter()
            for text in batch.column("text").to_pylist():
                seen.update(features.of(text))
            keys = list(seen) if names is None else [names[i] for i in seen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(seen.values(), pa.int64())], names=["feature", "n"])

    return rows.select("text").mapInArrow(count, "feature string, n long").groupBy("feature").agg(
        F.sum("n").alias("n"))


def _select_features(toxic: DataFrame, clean: DataFrame) -> list[str]:
    """All features of at least MIN_TOXIC_DOCS toxic texts that are MIN_RATIO times as common there.

    Only the size of the labelled sample bounds their number.
    """
    n_toxic, n_clean = toxic.count(), clean.count()
    if not n_toxic or not n_clean:
        return []
    common = (_document_counts(toxic, None).where(F.col("n") >= MIN_TOXIC_DOCS)
              .orderBy("feature").collect())
    counted = {r.feature: r.n for r in common}
    elsewhere = {r.feature: r.n for r in
                 _document_counts(clean, {f: i for i, f in enumerate(counted)}).collect()}
    chosen = [(-n, f) for f, n in counted.items()
              if n / n_toxic >= MIN_RATIO * (elsewhere.get(f, 0) + 0.5) / n_clean]
    return [f for _, f in sorted(chosen)]


@dataclass
class LinearModel:
    """Logistic regression over present features and the log-odds of earlier categories."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def log_odds(self, rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        found = np.bincount(rows, self.weights[columns], len(earlier))
        return np.clip(found + earlier @ self.earlier + self.bias, -30, 30)


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def fit_linear(rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray, labels: np.ndarray,
               n_features: int, penalty: float = 1.0, steps: int = 300) -> LinearModel:
    """Minimises the penalised log loss by accelerated gradient steps with a safe step length."""
    n, chained = earlier.shape
    rate = np.clip((labels.sum() + 1e-3) / (n + 1), 1e-6, 1 - 1e-6)
    point = np.zeros(n_features + chained + 1)
    point[-1] = np.log(rate / (1 - rate))
    if labels.min(initial=1) == labels.max(initial=0):
        return LinearModel(point[:n_features], point[n_features:-1], float(point[-1]))
    scale = np.maximum(np.abs(earlier).max(axis=0, initial=1), 1)
    dense = earlier / scale
    per_row = np.bincount(rows, minlength=n) + np.abs(dense).sum(axis=1) + 1
    by_column = np.bincount(columns, per_row[rows], n_features)
    steep = np.concatenate([by_column, np.abs(dense).T @ per_row, [per_row.sum()]]) / 4
    ridge = np.full(len(point), penalty)
    ridge[-1] = 0
    ahead, momentum = point.copy(), 1.0
    for _ in range(steps):
        odds = np.bincount(rows, ahead[:n_features][columns], n) + dense @ ahead[n_features:-1] + ahead[-1]
        error = _probability(np.clip(odds, -30, 30)) - labels
        slope = np.concatenate([np.bincount(columns, error[rows], n_features), dense.T @ error, [error.sum()]])
        moved = ahead - (slope + ridge * ahead) / (steep + ridge + 1e-9)
        grown = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = moved + (momentum - 1) / grown * (moved - point)
        point, momentum = moved, grown
    return LinearModel(point[:n_features], point[n_features:-1] / scale, float(point[-1]))


@dataclass
class ToxicityChain:
    """Models in the order of their categories; the last category is the verdict."""

    categories: list[str]
    vocabulary: dict[str, int]
    models: list[LinearModel] = field(default_factory=list)

    def probabilities(self, rows: np.ndarray, columns: np.ndarray, n: int) -> np.ndarray:
        """One row per text, one column per category."""
        odds = np.zeros((n, 0))
        for model in self.models:
            odds = np.column_stack([odds, model.log_odds(rows, columns, odds)])
        return _probability(odds)


def _entries(found: list) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the features present."""
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    return rows, np.fromiter((c for f in found for c in f), np.int64, len(rows))


def fit_chain(labelled: DataFrame, categories: dict[str, Column],
              sample_rows: int = SAMPLE_ROWS) -> ToxicityChain:
    """Trains on at most ``sample_rows`` labelled rows, chosen by a hash of doc_id.

    ``labelled`` holds doc_id and text; each category is a boolean column over
    it, the overall verdict last. A null category counts as false. Without
    labelled toxic rows every text gets a probability near zero.
    """
    names = list(categories)
    flags = labelled.select("doc_id", "text", *[
        F.coalesce(c, F.lit(False)).alias(f"c{i}") for i, c in enumerate(categories.values())])
    chosen = flags.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = stored(flags.join(chosen, "doc_id"), "toxicity-sample")
    verdict = f"c{len(names) - 1}"
    vocabulary = {f: i for i, f in enumerate(
        _select_features(sample.where(verdict), sample.where(f"NOT {verdict}")))}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features(vocabulary)
        for batch in text_slices(batches, "text"):
            found = [sorted(features.of(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(pa.int64())), batch.column("labels")],
                names=["doc_id", "found", "labels"])

    flagged = F.array(*[F.col(f"c{i}") for i in range(len(names))]).alias("labels")
    data = (sample.select("doc_id", "text", flagged)
            .mapInArrow(present, "doc_id long, found array<long>, labels array<boolean>")
            .orderBy("doc_id", "found", "labels").collect())
    chain = ToxicityChain(names, vocabulary)
    rows, columns = _entries([r.found for r in data])
    labels = np.array([r.labels for r in data], float).reshape(len(data), len(names))
    fold = np.arange(len(data)) % FOLDS
    unseen = np.zeros((len(data), 0))
    for k in range(len(names)):
        chain.models.append(fit_linear(rows, columns, unseen, labels[:, k], len(vocabulary)))
        held = np.zeros(len(data))
        for f in range(FOLDS):
            inside = fold != f
            place = np.cumsum(inside) - 1
            mine = inside[rows]
            model = fit_linear(place[rows[mine]], columns[mine], unseen[inside], labels[inside, k],
                               len(vocabulary))
            held[~inside] = model.log_odds(rows, columns, unseen)[~inside]
        unseen = np.column_stack([unseen, held])
    return chain


def score(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Adds ``toxic`` (the last category is likelier than not) and ``categories``,
    a map of each category's probability in the block of the text where it is
    highest. A null text counts as empty."""
    names = [f.name for f in docs.schema if f.name not in ("toxic", "categories")]
    schema = docs.select(*names).schema.add(
        "toxic", T.BooleanType()).add("categories", T.MapType(T.StringType(), T.DoubleType()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features(chain.vocabulary)
        for batch in text_slices(batches, "text"):
            found, starts = [], []
            for text in batch.column("text").to_pylist():
                starts.append(len(found))
                found.extend(features.of(block) for block in text_blocks(text))
            shares = np.maximum.reduceat(chain.probabilities(*_entries(found), len(found)), starts)
            maps = [list(zip(chain.categories, row, strict=True)) for row in shares.tolist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shares[:, -1] >= 0.5),
                 pa.array(maps, pa.map_(pa.string(), pa.float64()))],
                names=[*batch.schema.names, "toxic", "categories"])

    return docs.select(*names).mapInArrow(predict, schema)


def fit_from_labels(docs: DataFrame, labels: DataFrame,
                    sample_rows: int = SAMPLE_ROWS) -> ToxicityChain:
    """A chain with one category for toxic texts of each language, then all toxic texts.

    Languages with fewer than MIN_LANGUAGE_DOCS labelled toxic texts only count
    towards the last category.
    """
    flags = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("_toxic"))
    labelled = docs.select("doc_id", "text", "lang").join(flags, "doc_id")
    spoken = (labelled.where("_toxic AND lang IS NOT NULL").groupBy("lang").count()
              .where(F.col("count") >= MIN_LANGUAGE_DOCS)
              .orderBy(F.col("count").desc(), "lang").collect())
    categories = {f"toxic_{r.lang}": F.col("_toxic") & (F.col("lang") == r.lang) for r in spoken}
    return fit_chain(labelled, categories | {"toxic": F.col("_toxic")}, sample_rows)


def drop_toxic(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """The documents that the chain does not call toxic."""
    docs, own = set_aside(docs, ("toxic", "categories"))
    return score(docs, chain).where("NOT toxic").select(*own)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, toxic and the category probabilities of every document."""
    docs = table(spark, folder, "documents")
    chain = fit_from_labels(docs, table(spark, folder, "labels"))
    return score(docs.select("doc_id", "text"), chain).drop("text")
