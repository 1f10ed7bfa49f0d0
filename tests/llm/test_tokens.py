"""Token ids against the public tokenizer libraries, and files read back."""

import base64
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from dealersync.llm import byte_bpe, token_files
from dealersync.llm.pieces import PieceEncoder
from tokenizers import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    """Made-up strings with odd white space, signs, several scripts and long runs."""
    rng = random.Random(1)
    signs = list("aab bc eEst\n\t  'sllvé中文字😀0123.,!—\x1c\xa0")
    made = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(1500)]
    return [None, "", " ", "  a", "a  ", "a   b", "<|endoftext|> x", "a" * 3000, "中" * 900, *made,
            "word " * 5000, *made[:50]]


def test_byte_bpe_equals_tiktoken_and_decodes(spark, texts):
    path = os.path.join(FOLDER, byte_bpe.RANKS_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clashing = docs.selectExpr("*", "1 AS ids", "2 AS decoded")
    for row in byte_bpe.decode(byte_bpe.encode(clashing)).collect():
        assert row.ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0))).count() == 0


def test_token_files_hold_the_library_ids_in_order(spark, texts, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, token_files.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([(i * 7 % 5003, t) for i, t in enumerate(texts)], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    rows = token_files.token_starts(spark.read.parquet(str(tmp_path / "ids"))).orderBy("place").collect()
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    by_id, start = {r.doc_id: r.text for r in docs.collect()}, 0
    for row in rows:
        assert row.tokens == tokenizer.encode(by_id[row.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens) == (start, len(row.tokens))
        start += row.n_tokens


def test_checksums_are_those_of_little_endian_ids(spark, tmp_path):
    spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = token_files.document_token_files(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert rows[1].ids_crc32 == zlib.crc32(np.zeros(1, "<u4").tobytes()) and rows[1].start == rows[0].n_tokens


def test_pieces_are_remembered_only_if_short():
    asked = []
    encoder = PieceEncoder(lambda pieces: asked.append(pieces) or [np.int32(len(p)).tobytes() for p in pieces])
    encoder.ids(["a b b", "x" * 100])
    ids, starts = encoder.ids(["a b", "x" * 100])
    assert asked[1] == ["x" * 100] and ids.tolist() == [1, 2, 100] and starts.tolist() == [0, 2, 3]


def test_a_word_is_encoded_once_whatever_signs_follow():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, token_files.TOKENIZER_FILE))
    encoder, asked = token_files._MatchEncoder(tokenizer), []
    encoder._match_ids = lambda match: asked.append(match) or encoder._encode_match(match)
    text = "the valve, the valve. the (valve)\nvalve valve; a valve's cost"
    assert encoder.ids([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert asked.count("Ġvalve") == 1
