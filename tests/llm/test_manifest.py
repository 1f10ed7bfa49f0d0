"""The manifest against trees that are folded by hand in Python."""

import hashlib
import zlib

import pytest
from dealersync.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The top of a tree and the siblings of every leaf as (left, right) by level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % 3
            run = nodes[start:start + 3]
            steps[i].append(("".join(run[:place - start]), "".join(run[place - start + 1:])))
            at[i] = place // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], steps


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    tops = {}
    for source in sources:
        own = sorted([r for r in rows if r[1] == source], key=lambda r: (r[0], leaf(r)))
        top, steps = tree([leaf(r) for r in own])
        tops[source] = top, list(zip(own, steps, strict=True))
    root, upper = tree([tops[s][0] for s in sources])
    for source, above in zip(sources, upper, strict=True):
        for row, steps in tops[source][1]:
            yield row, tops[source][0], root, steps + above


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1700, "b": 730, "é": 27, "": 5, "c": 1, None: 2}])
def test_proofs_equal_a_tree_built_by_hand(spark, tmp_path, sizes):
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            i = len(rows)
            rows.append((i * 7 % 5000, source, None if i % 5 == 0 else "en", None if i % 7 == 0 else i,
                         None if i % 11 == 0 else f"é {i}\n" * (i % 3), "extra"))
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars long, text string, digest string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for row, subroot, root, steps in expected([r[:5] for r in rows]):
        r = got[row[0]]
        assert (r.leaf, r.subroot, r.root) == (leaf(row), subroot, root)
        assert r.proof_sha256 == digest(*[left + right for left, right in steps])
        arrived = row
        if zlib.crc32(str(row[0]).encode()) % 2 == 0 and row[4] is not None:
            arrived = (*row[:4], row[4].replace("\n", ""))
        node = leaf(arrived)
        for left, right in steps:
            node = digest(left, node, right)
        assert r.folded_root == node and r.verified == (arrived == row)


def test_repeated_rows_and_empty_tables(spark):
    row = (1, "a", "en", 3, "one")
    docs = spark.createDataFrame([row, row, (1, "a", "en", 3, "two")],
                                 "doc_id long, source string, lang string, n_chars long, text string")
    proofs = manifest.document_proofs(docs).collect()
    root = tree(sorted([leaf(row), leaf(row), leaf((1, "a", "en", 3, "two"))]))[0]
    assert len(proofs) == 3 and {r.root for r in proofs} == {root}
    assert manifest.document_proofs(docs.limit(0)).count() == 0
