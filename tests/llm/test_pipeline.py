"""All stages on a small corpus with odd rows and extra columns made up for this test."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from taskpulse.llm import quality
from taskpulse.llm.text import documents, stored


def test_every_stage_keeps_columns_and_survives_odd_rows(spark, data_root):
    docs = documents(spark, f"{data_root}/sf0.001")
    names = docs.columns
    odd = docs.limit(4).withColumns({
        "doc_id": F.lit(None).cast("long"), "text": F.element_at(F.array(F.lit(None), F.lit(""), F.lit(" \n"), F.lit(
            "word " * 30_000)), (F.pmod("doc_id", F.lit(4)) + 1).cast("int")), "lang": F.lit(None).cast("string")})
    docs = docs.union(odd).withColumns({c: F.lit("own") for c in ("kept", "quality", "score", "row", "spans")})
    for name, stage in STAGES:
        before, docs = docs, stored(stage(spark, docs, data_root), name)
        if name != "packing":
            assert docs.columns == before.columns and docs.where("kept = 'own'").count() == docs.count() > 100
            assert docs.select(names).schema.simpleString() == before.select(names).schema.simpleString()
    assert docs.agg(F.max("offset")).first()[0] < 4096


def test_quality_ignores_clashing_columns(spark, data_root, scratch):
    source = f"{data_root}/sf0.01"
    documents(spark, source).withColumn("quality", F.lit("own")).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    found = quality.document_quality(spark, scratch).join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id")
    right = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    assert found.where("held_out").agg(right).first()[0] > 0.95
