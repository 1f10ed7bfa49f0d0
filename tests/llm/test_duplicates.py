"""Exact and near duplicates against brute force on small made-up texts."""

import hashlib
import random
from itertools import combinations

from dealersync.llm import components as graph
from dealersync.llm import near_dedup
from dealersync.llm.components import components
from dealersync.llm.exact_dedup import SALTS, content_runs, deduplicate, duplicate_groups
from dealersync.llm.near_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, kept int"


def _texts() -> list[tuple]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([7, 40, 120]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += [None, "", " \t", "one two", "ONE  two", "one two three", "x " * 3000]
    rng.shuffle(rows)
    return [(i * 3, t, 0) for i, t in enumerate(rows)]


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rows = _texts()
    sets = {i: _shingles(t) for i, t, _ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    docs = spark.createDataFrame([*rows, (None, "one two", 0)], SCHEMA)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items() if i is not None} == {i: find(i) for i in sets}
    assert all(got[i].n_shingles == len(s) and got[i].kept == (find(i) == i) for i, s in sets.items())
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i in sets if find(i) == i} | {None}


def test_short_texts_at_the_threshold_are_linked(spark):
    """A text of 7 words and the same with one word more share 3 of 4 shingles."""
    rng = random.Random(8)
    rows = []
    for i in range(0, 4000, 2):
        words = [f"w{rng.randrange(10 ** 9)}" for _ in range(8)]
        rows += [(i, " ".join(words[:7]), 0), (i + 1, " ".join(words), 0)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_large_group_of_texts_that_are_alike_but_not_linked(spark):
    """Copies of one text with few words changed are linked, those with more are just below the threshold."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(700):
        words = list(base)
        for place in rng.sample(range(0, 150, 6), (1, 2, 4, 5, 6)[i % 5]):
            words[place] = f"own{i}x{place}"
        rows.append((i, " ".join(words), 0))
    sets = {i: _shingles(t) for i, t, _ in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: expected.get(i, i) for i in sets}
    assert 200 < len(expected) < 650


def test_large_group_in_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_WORDS", 5000)
    test_large_group_of_texts_that_are_alike_but_not_linked(spark)


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)}


def test_components_that_are_stars_take_no_round(spark, monkeypatch):
    steps, stored = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda *a: steps.append(a) or stored(*a))
    edges = spark.createDataFrame([(1, 5), (7, 1), (2, 3), (3, 2)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {5: 1, 7: 1, 3: 2}
    assert len(steps) == 1


def test_exact_duplicates(spark):
    rows = [(1, "a", 0), (5, "a", 0), (5, "a", 0), (2, None, 0), (3, "", 0), (None, "b", 0), (4, "A", 0),
            (None, "a", 0), *[(i, "hot", 0) for i in range(10, 300)]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = duplicate_groups(docs).collect()
    groups = {r.text_sha256: (r.keep_id, r.group_size) for r in got}
    assert len(got) == len(rows)
    assert groups == {hashlib.sha256(t.encode()).hexdigest(): v for t, v in {
        "a": (5, 4), "": (3, 2), "b": (None, 1), "A": (4, 1), "hot": (299, 290)}.items()}
    assert sorted(str(r.keep_id) for r in got if r.kept) == ["299", "3", "4", "5", "None"]
    hot = content_runs(docs.where("text = 'hot'")).where("run_place = 1").collect()
    assert 1 < len(hot) <= SALTS and sum(r.run_size for r in hot) == 290
    left = deduplicate(docs)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["299", "3", "4", "5", "None"]
    assert deduplicate(docs.limit(0)).count() == 0


def test_only_texts_of_candidates_are_compared(spark, monkeypatch):
    compared, links = [], near_dedup._links
    monkeypatch.setattr(near_dedup, "_links", lambda pairs, docs: compared.extend(
        r.doc_id for r in docs.collect()) or links(pairs, docs))
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text), (2, f"{text} more"), (3, text.replace("w", "v")), (4, None)],
                                 "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    assert sorted(compared) == [1, 2]
