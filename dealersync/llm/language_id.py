"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur somewhere in sample
text of a language. Text of the same language needs few long phrases, other
text many short ones. The language that needs the fewest phrases, weighed by
the logarithm of its sample's length, wins.

A suffix automaton of each sample finds the phrases in one pass: it follows a
phrase as long as it occurs in the sample and starts anew where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import table, text_slices

SAMPLE_ROWS = 60
SAMPLE_BYTES = 32 << 10
LONG_ROW_BYTES = 8 << 10
UNDETERMINED = "und"
#: Long texts are parsed in segments of so many bytes, all at once. Each parse starts
#: OVERLAP_BYTES earlier and counts nothing there. By then it has met the phrase borders of
#: the text's single parse, as phrases are far shorter.
SEGMENT_BYTES = 2048
OVERLAP_BYTES = 256
_LETTER = regex.compile(r"\p{L}")


def _symbols() -> np.ndarray:
    """Folds A-Z into a-z and everything in ASCII that is no letter into a space."""
    folded = np.arange(256, dtype=np.uint8)
    for b in range(128):
        folded[b] = ord(chr(b).lower()) if chr(b).isalpha() else 32
    return folded


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of each state; state 0 is the start. Every path spells a substring."""
    moves: list[dict[int, int]] = [{}]
    lengths, links, last = [0], [-1], 0
    for byte in data:
        state = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at != -1 and byte not in moves[at]:
            moves[at][byte] = state
            at = links[at]
        if at != -1:
            met = moves[at][byte]
            if lengths[met] == lengths[at] + 1:
                links[state] = met
            else:
                copy = len(moves)
                moves.append(dict(moves[met]))
                lengths.append(lengths[at] + 1)
                links.append(links[met])
                while at != -1 and moves[at].get(byte) == met:
                    moves[at][byte] = copy
                    at = links[at]
                links[met] = links[state] = copy
        last = state
    return moves


class CrossParser:
    """Counts the phrases that texts need in the samples of several languages."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        folded = _symbols()
        texts = [folded[np.frombuffer(sample, np.uint8)] for _, sample in samples]
        seen = np.unique(np.concatenate(texts))
        self._width = len(seen) + 1
        numbers = np.full(256, len(seen), np.uint8)
        numbers[seen] = np.arange(len(seen))
        self._number = numbers[folded]
        self.languages = [name for name, _ in samples]
        self._weights = np.array([np.log2(len(t) + 2) for t in texts])
        tables, self._starts, base = [], [], 0
        for text in texts:
            moves = suffix_automaton(numbers[text].tobytes())
            self._starts.append(base)
            tables.append(self._filled(moves, base))
            base += len(moves) * self._width
        self._table = np.concatenate(tables)

    def _filled(self, moves: list[dict[int, int]], base: int) -> np.ndarray:
        """Twice the offset of the next state's row, plus 1 where a phrase ends."""
        width = self._width
        start = np.full(width, 2 * base + 1, np.int32)
        for symbol, state in moves[0].items():
            start[symbol] = 2 * (base + state * width) + 1
        rows = np.tile(start, (len(moves), 1))
        for row, out in zip(rows, moves, strict=True):
            for symbol, state in out.items():
                row[symbol] = 2 * (base + state * width)
        return rows.ravel()

    def phrases(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Weighed phrases per text (row) and language, from all bytes and where texts start."""
        sizes = np.diff(starts)
        n_segments = -(-sizes // SEGMENT_BYTES)
        owner = np.repeat(np.arange(len(sizes)), n_segments)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(n_segments) - n_segments, n_segments)
        early = np.where(inside > 0, OVERLAP_BYTES, 0)
        begin = starts[owner] + inside * SEGMENT_BYTES - early
        length = np.minimum(sizes[owner] - inside * SEGMENT_BYTES, SEGMENT_BYTES) + early
        order = np.argsort(-length, kind="stable")
        begin, ordered, early = begin[order], length[order], early[order]
        symbols = self._number[data]
        state = np.repeat(np.array(self._starts, np.int32)[:, None], len(order), axis=1)
        # The phrase under way at a text's end counts as well, once per text.
        counts = np.tile((early == 0).astype(np.int64), (len(state), 1))
        active = np.searchsorted(-ordered, -np.arange(int(length.max(initial=0))), side="left")
        for step, n in enumerate(active.tolist()):
            found = self._table[state[:, :n] + symbols[begin[:n] + step]]
            ended = found & 1
            counts[:, :n] += ended if step >= OVERLAP_BYTES else ended * (early[:n] == 0)
            state[:, :n] = found >> 1
        totals = np.zeros((len(sizes), len(self.languages)))
        np.add.at(totals, owner[order], counts.T)
        return totals * self._weights


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, bytes], ...]) -> CrossParser:
    return CrossParser(samples)


def language_samples(labelled: DataFrame) -> tuple[tuple[str, bytes], ...]:
    """Up to SAMPLE_BYTES of text for each value of ``lang``, from at most SAMPLE_ROWS rows.

    Rows are chosen by a hash of their text, those over LONG_ROW_BYTES last. A
    language without any letter in its sample is left out.
    """
    size = F.octet_length("text")
    order = Window.partitionBy("lang").orderBy(size > LONG_ROW_BYTES, F.xxhash64("text"), "text")
    rows = (labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text != ''").select("lang", "text")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_ROWS)
            .select("lang", "place", F.substring(F.col("text").cast("binary"), 1, SAMPLE_BYTES).alias("part"))
            .orderBy("lang", "place").collect())
    texts: dict[str, bytes] = {}
    for row in rows:
        texts[row.lang] = (texts.get(row.lang, b"") + b" " + bytes(row.part))[:SAMPLE_BYTES]
    return tuple((lang, t) for lang, t in texts.items() if _LETTER.search(t.decode(errors="ignore")))


def identify(docs: DataFrame, samples: tuple[tuple[str, bytes], ...]) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    ``score`` is the share of phrases that the winner saves against the next
    best language, from 0 to 1; it is 1 with a single language. A text that is
    null or has no letter is ``und`` with score 0, and so is every text if no
    language has a sample. Equal counts go to the first language by name.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples) if samples else None
        for batch in text_slices(batches, "text"):
            texts = [t if t and parser and _LETTER.search(t) else "" for t in batch.column("text").to_pylist()]
            encoded = [t.encode() for t in texts]
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if any(encoded):
                costs = parser.phrases(np.frombuffer(b"".join(encoded), np.uint8),
                                       np.cumsum([0, *map(len, encoded)]))
                best = costs.argmin(axis=1)
                ranked = np.sort(costs, axis=1)
                if len(parser.languages) > 1:
                    scores = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1)
                else:
                    scores = np.ones(len(texts))
                langs = [parser.languages[b] if t else UNDETERMINED for b, t in zip(best, texts, strict=True)]
                scores = np.where([bool(t) for t in texts], scores, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = table(spark, folder, "documents")
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, samples).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
