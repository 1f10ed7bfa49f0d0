"""Tables that already have an operator's column names, odd letters, empty tables and the order of mixed rows."""

import pytest
from dealersync.llm import exact_dedup, language_id, mixing, sharding, toxicity, vector_search
from pyspark.sql import functions as F

OWN = ["text_sha256", "run_place", "run_size", "toxic", "categories", "size", "source_size", "target", "taken",
       "copies", "shard", "shard_order", "row"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text {i} " * (i % 5 + 1), "en", f"s{i % 4}") for i in range(400)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return made.withColumns({c: F.concat(F.lit(f"own {c} "), "doc_id") for c in OWN})


def own_values_stay(found, docs):
    rows = found.collect()
    return found.columns == docs.columns and rows and all(r[c] == f"own {c} {r.doc_id}" for r in rows for c in OWN)


def test_callers_keep_their_columns(spark, docs):
    assert own_values_stay(exact_dedup.deduplicate(docs), docs)
    assert own_values_stay(mixing.mix(docs), docs)
    labels = spark.createDataFrame([(i, int(i % 9 == 0)) for i in range(200)], "doc_id long, toxic int")
    assert own_values_stay(toxicity.drop_toxic(docs, toxicity.fit_from_labels(docs, labels)), docs)


def test_mixed_rows_come_from_changing_sources(docs, tmp_path):
    longer = docs.drop("shard", "shard_order").withColumn("text", F.repeat("text", 80))
    mixing.mix(longer).write.parquet(f"{tmp_path}/mixed")
    rows = docs.sparkSession.read.parquet(f"{tmp_path}/mixed").select(
        "source", "shard", "shard_order", F.input_file_name().alias("file")).collect()
    by_file = [(r.file, r.shard, r.shard_order) for r in rows]
    assert all(a[1:] <= b[1:] for a, b in zip(by_file, by_file[1:], strict=False) if a[0] == b[0])
    changes = sum(a.source != b.source for a, b in zip(rows, rows[1:], strict=False))
    shares = [sum(r.source == s for r in rows) / len(rows) for s in {r.source for r in rows}]
    assert changes > 0.8 * len(rows) * (1 - sum(p * p for p in shares))


def test_number_signs_are_no_letters(spark, tmp_path):
    rows = [(i, "the one and the other", "en") for i in range(8)] + [(i, "le un et les autres", "fr") for i in range(8, 16)]
    odd = [(20, "½ ²", "en"), (21, "①", None), (22, "_ 12", None), (23, None, None), (24, "ñ", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    docs.withColumn("source", F.lit("s")).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.lang_pred for r in language_id.document_languages(spark, str(tmp_path)).collect()}
    assert [got[i] for i in (20, 21, 22, 23)] == ["und"] * 4 and got[24] != "und"


def test_no_vectors_match_nothing(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.top_inner_products(none, F.col("vec_id") == 0).count() == 0


def test_equal_texts_share_a_shard(spark):
    """The group of text 0 takes a fifth of all bytes, more than one of eight shards."""
    rows = [(i, f"text number {0 if i % 5 == 0 else i % 700} " * 20, f"s{i % 3}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = sharding.shard_documents(docs, ["source", "doc_id"], 8).groupBy("text_crc32").agg(
        F.count_distinct("shard").alias("shards"), F.count(F.lit(1)).alias("n")).collect()
    assert sorted(r.shards for r in got)[-2] == 1 and max(got, key=lambda r: r.n).shards > 1
