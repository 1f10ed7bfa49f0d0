"""The whole pipeline over a small part of the tables: what each stage must have done to the result."""

import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_pipeline_over_a_small_folder(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    added = docs.limit(1).select(F.lit(-1).cast("long").alias("doc_id"), F.lit("").alias("text"), "lang", "source", "n_chars")
    docs.unionByName(added).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert out and all(r.decodes and r.n_tokens == len(r.ids) for r in out)
    texts = dict(docs.select("doc_id", "text").collect()) | {-1: ""}
    kept = {r.doc_id for r in out}
    assert -1 in kept and len({texts[i] for i in kept}) == len(kept) < len(texts)
