"""Byte-level BPE encoding and decoding in numpy.

Each match of the split pattern starts as a row of single bytes. Rows of
similar length share a padded matrix. In every round each row merges its
leftmost pair of lowest rank, found in a hashed table of all mergeable pairs,
and closes the gap; rows without such a pair are done.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import table, text_slices
from .pieces import PieceEncoder

#: How texts are split for the rank files: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

_NONE = np.int32(2**31 - 1)
#: Rows longer than this merge all equal pairs of a round where the result is the same.
_LONG = 256
_DECODED_ROWS = 200


class PairTable:
    """Rank of the token that two neighbouring tokens form, by open addressing."""

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray):
        self._shift = np.uint64(64 - int(np.ceil(np.log2(4 * len(pairs) + 4))))
        size = 1 << (64 - int(self._shift))
        self._keys = np.full(size + 64, -1, np.int64)
        self._ranks = np.full(size + 64, _NONE, np.int32)
        self.steps = 0
        slots, left = self._slot(pairs), np.arange(len(pairs))
        while len(left):
            free = left[self._keys[slots[left]] == -1]
            self._keys[slots[free]] = pairs[free]
            placed = self._keys[slots[left]] == pairs[left]
            self._ranks[slots[left[placed]]] = ranks[left[placed]]
            left = left[~placed]
            slots[left] = (slots[left] + 1) % len(self._keys)
            self.steps += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, _NONE where two tokens do not merge."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        flat = keys.ravel()
        slots = self._slot(flat)
        out = np.where(self._keys[slots] == flat, self._ranks[slots], _NONE)
        open_ = np.flatnonzero((self._keys[slots] != flat) & (self._keys[slots] != -1))
        for _ in range(self.steps):
            if not len(open_):
                break
            slots[open_] = (slots[open_] + 1) % len(self._keys)
            held = self._keys[slots[open_]]
            hit = held == flat[open_]
            out[open_[hit]] = self._ranks[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return out.reshape(keys.shape)


class ByteBpe:
    """A vocabulary of byte strings and their ranks, which are also the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        spelled = sorted(ranks, key=ranks.__getitem__)
        self._single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs, merged = [], []
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(rank)
        self._pairs = PairTable(np.array(pairs, np.int64), np.array(merged, np.int32))
        top = max(ranks.values()) + 1
        self._lengths = np.zeros(top, np.int64)
        self._lengths[[ranks[t] for t in spelled]] = [len(t) for t in spelled]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(spelled), np.uint8)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids (int32) of each byte string, which the split pattern matched as a whole."""
        out = [b""] * len(words)
        sizes = np.array([len(w) for w in words], np.int64)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        for width in np.unique(widths).tolist():
            members = np.flatnonzero((widths == width) & (sizes > 0))
            step = max(1, (1 << 20) // width)
            for i in range(0, len(members), step):
                self._merge(members[i:i + step], words, width, out)
        return out

    def _merge(self, members: np.ndarray, words: list[bytes], width: int, out: list) -> None:
        lengths = np.array([len(words[i]) for i in members], np.int64)
        padded = b"".join(words[i].ljust(width, b"\0") for i in members)
        rows = self._single[np.frombuffer(padded, np.uint8)].reshape(-1, width)
        places = np.arange(width)
        while len(members):
            ranks = self._pairs.find(rows[:, :-1], rows[:, 1:])
            ranks[places[1:rows.shape[1]] >= lengths[:, None]] = _NONE
            if ranks.shape[1]:
                at = ranks.argmin(axis=1)
                lowest = ranks[np.arange(len(rows)), at]
            else:
                at, lowest = np.zeros(len(rows), np.int64), np.full(len(rows), _NONE)
            done = lowest == _NONE
            ended, step = rows[done].tobytes(), 4 * rows.shape[1]
            for i, (place, n) in enumerate(zip(members[done].tolist(), lengths[done].tolist(), strict=True)):
                out[place] = ended[i * step:i * step + 4 * n]
            members, rows, lengths = members[~done], rows[~done], lengths[~done]
            if not len(members):
                return
            at, lowest = at[~done], lowest[~done]
            if width > _LONG:
                rows, lengths = self._merge_equal(rows, lengths, ranks[~done], at, lowest)
                continue
            rows[np.arange(len(rows)), at] = lowest
            kept = places[:rows.shape[1]] != at[:, None] + 1
            rows = rows[kept].reshape(len(rows), -1)
            lengths = lengths - 1

    def _merge_equal(self, rows: np.ndarray, lengths: np.ndarray, ranks: np.ndarray, at: np.ndarray,
                     lowest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One round for long rows: merges every occurrence of the lowest pair.

        If a merge makes a pair of a still lower rank, that pair would have come
        next, so such a row merges only its leftmost occurrence.
        """
        merged = []
        for row, n, r, first, low in zip(rows, lengths, ranks, at, lowest, strict=True):
            found = np.flatnonzero(r == low)
            run = np.cumsum(np.r_[True, np.diff(found) > 1])
            place = np.arange(len(found)) - np.searchsorted(run, run)
            found = found[place % 2 == 0]
            new = self._joined(row[:n], found, low)
            if len(new) > 1 and self._pairs.find(new[:-1], new[1:]).min() < low:
                new = self._joined(row[:n], np.array([first]), low)
            merged.append(new)
        lengths = np.array([len(m) for m in merged], np.int64)
        out = np.zeros((len(merged), int(lengths.max())), np.int32)
        for target, m in zip(out, merged, strict=True):
            target[:len(m)] = m
        return out, lengths

    @staticmethod
    def _joined(row: np.ndarray, found: np.ndarray, token: int) -> np.ndarray:
        row = row.copy()
        row[found] = token
        return np.delete(row, found + 1)

    def encode_strings(self, texts: list[str]) -> list[bytes]:
        """Ids (int32) of each text, every match of the split pattern merged by itself."""
        matches = [_pattern().findall(t) for t in texts]
        distinct = list({m for found in matches for m in found})
        ids = dict(zip(distinct, self.encode_words([m.encode() for m in distinct]), strict=True))
        return [b"".join([ids[m] for m in found]) for found in matches]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """The bytes of each text from all ids and where each text's ids start, with the end."""
        sizes = self._lengths[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(self._starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])
        joined = self._bytes[source].tobytes()
        cuts = ends[starts].tolist()
        return [joined[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=1)
def _pattern() -> regex.Pattern:
    return regex.compile(PATTERN)


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """A rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})


def _ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The documents with ``ids`` (array of int) of their whole text; null counts as empty.

    ``ranks_path`` names the rank file on every executor, by default
    RANKS_FILE in the folder TOKENIZER_DIR.
    """
    names = [f.name for f in docs.schema if f.name != "ids"]
    schema = docs.select(*names).schema.add("ids", T.ArrayType(T.IntegerType(), False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(load(_ranks_path(ranks_path)).encode_strings)
        for batch in text_slices(batches, "text"):
            ids, starts = encoder.ids(batch.column("text").to_pylist())
            column = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, "ids"])

    return docs.select(*names).mapInArrow(run, schema)


def decode(rows: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The rows with ``decoded`` (binary): the bytes that ``ids`` stand for; null ids give none."""
    names = [f.name for f in rows.schema if f.name != "decoded"]
    schema = rows.select(*names).schema.add("decoded", T.BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(_ranks_path(ranks_path))
        for whole in batches:
            for i in range(0, whole.num_rows, _DECODED_ROWS):
                batch = whole.slice(i, _DECODED_ROWS)
                column = batch.column("ids")
                sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
                texts = bpe.decode(column.flatten().to_numpy(zero_copy_only=False), starts)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                                 names=[*batch.schema.names, "decoded"])

    return rows.select(*names).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    rows = decode(encode(table(spark, folder, "documents").select("doc_id", "text")).drop("text"))
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
