"""Token ids of documents in Parquet files that can be read in part.

One row holds one document: doc_id, its place in the order of all documents,
its token count and the ids as a list. Rows are sorted by doc_id across files.
Ids are dictionary-encoded, the ascending columns delta-encoded. Row groups and
pages are small, and their statistics let a reader that asks for a few doc_ids
or only for the counts skip the rest.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import run_dir
from .common import running_totals, table, text_slices
from .pieces import PieceEncoder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 64 << 10
#: Text that is encoded together.
SLICE_BYTES = 4 << 20

#: ASCII without white space except single line feeds, and the matches of the split pattern in it
#: as a byte-level vocabulary writes them: \u0120 is a space, \u010a a line feed. Apostrophes are
#: left out, as some start a match of their own.
_PLAIN = r"^[!-&(-~]+(\n[!-&(-~]+)*\z"
_MATCH = "(\u0120?(?:[A-Za-z]+|[0-9]+|[!-&(-/:-@\\[-`{-~]+)|\u010a)"
_KEPT_MATCHES = 1 << 18

_WRITER = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#place": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


class _JoinedEncoder:
    """Encodes many short pieces as a few long texts, which is much faster.

    A piece that starts with its only white space starts a new match, so the
    ids of a joined text are those of its pieces. Tokens of a byte-level
    vocabulary are written with one character per byte; their lengths tell
    where each piece ends.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.int32) for e in found]

    def __call__(self, pieces: list[str]) -> list[bytes]:
        out = [b""] * len(pieces)
        joined = [i for i, p in enumerate(pieces) if p[:1] == " " and len(p.split()) == 1 and p[1:] == p.split()[0]]
        alone = sorted(set(range(len(pieces))) - set(joined))
        for i, ids in zip(alone, self._ids([pieces[i] for i in alone]), strict=True):
            out[i] = ids.tobytes()
        groups = [joined[i:i + 500] for i in range(0, len(joined), 500)]
        for group, ids in zip(groups, self._ids(["".join([pieces[i] for i in g]) for g in groups]), strict=True):
            ends = np.cumsum([len(pieces[i].encode()) for i in group])
            cuts = (4 * (np.searchsorted(np.cumsum(self._lengths[ids]), ends) + 1)).tolist()
            data = ids.tobytes()
            for i, a, b in zip(group, [0, *cuts], cuts, strict=False):
                out[i] = data[a:b]
        return out


class _MatchEncoder(PieceEncoder):
    """Cuts plain pieces further, into matches of the split pattern, as many pieces share one.

    The tokenizer's model encodes each match.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(_JoinedEncoder(tokenizer))
        self._model = tokenizer.model
        self._match_ids = lru_cache(_KEPT_MATCHES)(self._encode_match)

    def _encode_match(self, match: str) -> bytes:
        return array("i", [t.id for t in self._model.tokenize(match)]).tobytes()

    def piece_ids(self, pieces: pa.Array) -> pa.Array:
        plain = pc.match_substring_regex(pieces, _PLAIN)
        written = pc.binary_join_element_wise("\u0120", pc.replace_substring(pieces.filter(plain), "\n", "\u010a"), "")
        matches = pc.split_pattern(pc.replace_substring_regex(written, _MATCH, "\\1\0"), "\0")
        coded = matches.flatten().dictionary_encode()
        ids = pa.array(map(self._match_ids, coded.dictionary.to_pylist()), pa.binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1)[matches.offsets.to_numpy()]
        joined = pa.Array.from_buffers(pa.binary(), len(matches), [None, pa.py_buffer(ends), ids.buffers()[2]])
        order = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        return pa.concat_arrays([joined, super().piece_ids(pieces.filter(pc.invert(plain)))]).take(pa.array(order))


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that each starts with the pieces known by then."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return _MatchEncoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None,
                      end_id: int = END_ID) -> None:
    """Encodes every whole text and writes the files in ascending doc_id order.

    A null text counts as empty; ``end_id`` follows each document. Rows without
    doc_id come first, rows that share one in the order of a hash of their text.
    ``tokenizer_path`` names the tokenizer file on every executor, by default
    TOKENIZER_FILE in the folder TOKENIZER_DIR.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        for batch in text_slices(batches, "text", SLICE_BYTES):
            ids, starts = encoder.ids(batch.column("text").to_pylist())
            with_ends = np.insert(ids, starts[1:], end_id).astype(np.int32)
            starts = starts + np.arange(len(starts))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(starts), pa.int64()),
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(with_ends)),
            ], names=["doc_id", "n_tokens", "tokens"])

    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, "doc_id long, n_tokens long, tokens array<int>")
     .withColumn("place", F.monotonically_increasing_id())
     .write.options(**_WRITER).parquet(path))


def token_starts(rows: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Adds ``start``: the number of ids of all documents before each one.

    ``counts`` has place and n_tokens of the same documents, if these are read faster than ``rows``.
    """
    in_files, counts = (df.withColumn("_file", F.shiftright("place", 33)) for df in (rows, rows if counts is None else counts))
    return running_totals(in_files, [], "_file", [F.col("place")], F.col("n_tokens"), "start", counts).drop("_file")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("tokens")
        ids = memoryview(np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False), "<u4")).cast("B")
        ends = np.cumsum([0, *lists.value_lengths().to_pylist()]) * 4
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("doc_id", "place", "n_tokens")], pa.array(sums, pa.int64())],
            names=["doc_id", "place", "n_tokens", "ids_crc32"])


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents, then returns place, count and checksum of
    each document's ids as read back from the files."""
    path = run_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path)
    files = spark.read.parquet(path)
    read = files.select("doc_id", "place", "n_tokens", "tokens").mapInArrow(
        _checksums, "doc_id long, place long, n_tokens long, ids_crc32 long")
    return token_starts(read, files.select("place", "n_tokens")).select("doc_id", "start", "n_tokens", "ids_crc32")
