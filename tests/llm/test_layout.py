"""Mixing, sharding and vector search against their stated laws and brute force."""

import numpy as np
from dealersync.llm import mixing, sharding, vector_search
from pyspark.sql import functions as F


def test_targets_stop_at_twice_a_source():
    targets = mixing.source_targets({"a": 10, "b": 1000, None: 100, "c": 0})
    assert targets == {"a": 20.0, "c": 0.0, None: 200.0, "b": 1445.0}


def test_blocks_add_up_to_quotas():
    dealt = mixing.deal_blocks([100, 0, 37], 5)
    assert dealt.sum(axis=0).tolist() == [100, 0, 37] and np.ptp(dealt.sum(axis=1)) <= 2


def test_mix_takes_whole_words_near_the_targets(spark):
    rows = [(i, None if i == 3 else f" w{i} " * (i % 40), None if i % 11 == 0 else f"s{i % 3}", 9) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    plan = mixing.plan_mix(docs)
    assert plan.where("taken > 2 * size").count() == 0 and plan.count() == 900
    for r in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("t")).collect():
        assert abs(r.taken - r.t) <= mixing.BLOCK_WORDS
    mixed = mixing.mix(docs.drop("shard"))
    words = mixed.groupBy("doc_id").agg(F.sum(mixing.word_count()).alias("n"))
    assert words.join(plan, "doc_id").where("n != taken").count() == 0
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_mix_keeps_documents_whole(spark):
    """Source b is smaller than a block; in source a some documents are longer than a shard's part."""
    rows = [(i, f" w{i}  x" * (3000 if i % 50 == 0 else 20), "a") for i in range(400)] + [(400, "one two three", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs).toPandas()
    texts = {i: t for i, t, _ in rows}
    assert all(texts[r.doc_id] == r.text for r in mixed.itertuples())
    assert mixed.doc_id.value_counts().max() == 2 and (mixed.doc_id == 400).sum() == 2
    assert mixed.shard.between(0, mixing.N_SHARDS - 1).all()
    for r in mixing.plan_mix(docs).groupBy("source").agg(
            F.sum("taken").alias("taken"), F.first("target").alias("t"), F.max("size").alias("longest")).collect():
        assert abs(r.taken - r.t) <= r.longest / 2


def test_mix_keeps_documents_without_words_once(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \t\n", "b"), (4, "", None), (5, "one two", "a"), (6, "x " * 900, "c")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id, r.text) for r in mixed if r.doc_id in (2, 3, 4)) == [(2, ""), (3, " \t\n"), (4, "")]
    assert [r.text for r in mixed if r.doc_id == 1] == [None]
    assert all(0 <= r.shard < mixing.N_SHARDS for r in mixed)


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "hot text" if i % 3 == 0 else f"text {i} " * (i % 9), "src" + str(i % 2), None) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = sharding.shard_documents(docs, ["source", "lang", "doc_id"], 5).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 6000 and len(sizes) == 5 and sizes.max() < 1.03 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    assert sharding.shard_documents(docs.limit(0), ["source"]).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    made = np.round(rng.normal(size=(700, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [
        (5, made[5].tolist()), (900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6),
        (903, [float("inf")] * 6), (904, [1.0]), (None, [1.0] * 6)]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = vector_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0).toPandas()
    whole = np.floor(made * 1024).astype(int)
    for query in range(0, 700, 100):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:10]
        mine = got[got.query_id == query].sort_values("rank")
        assert mine.vec_id.tolist() == best and mine.score.tolist() == scores[best].tolist()
    few = vector_search.top_inner_products(vectors.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2


def test_sources_with_a_common_beginning_lie_apart(spark):
    """Two sources of equal size that differ only late in their names fill a shard each."""
    rows = [(i, f"text {i:04d}", f"https://host-{i % 2}.example/") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = sharding.shard_documents(docs, ["source"], 2).join(docs, "doc_id")
    assert placed.select("source", "shard").distinct().count() == 2
