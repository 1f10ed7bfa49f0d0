"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import pytest
from dealersync.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return TERM.findall(lower)


def brute_force(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, length = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Common and rare words, an everywhere word, many equal documents and odd rows."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "日本", "A1", "a1", "x_y", "b-c"]
    docs = [(i, " ".join(["all", *rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.randrange(90))]))
            for i in range(3000)]
    docs += [(i, docs[7][1]) for i in range(3000, 3400)] + [(4000, None), (4001, ""), (4002, " -- "), (4003, "w1 " * 9000)]
    items = [(i, " ".join(rng.sample(words, rng.randrange(1, 25)))) for i in range(30)]
    return docs, [*items, (30, docs[7][1]), (31, None), (32, "absent"), (33, "all"), (5, "w3 w4")]


def test_ranking_equals_brute_force(spark, rows):
    docs, items = rows
    found = lexical_search.ranked_documents(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int"),
        spark.createDataFrame([*items, items[0]], "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == brute_force(docs, items, lexical_search.TOP)


def test_blocks_of_queries(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 800)
    docs, items = rows[0][:300], rows[1][:12]
    found = lexical_search.ranked_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"), 3).collect()
    assert sorted(map(tuple, found)) == brute_force(docs, items, 3)


def test_empty_tables(spark, tmp_path):
    some, none = [(1, "one two")], []
    for docs, items in ((none, some), (some, none), ([(None, "one")], some), ([(1, "")], some)):
        spark.createDataFrame(docs, "doc_id long, text string").write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(items, "item_id long, text string").write.mode("overwrite").parquet(f"{tmp_path}/benchmark.parquet")
        assert lexical_search.benchmark_documents(spark, str(tmp_path)).count() == 0
