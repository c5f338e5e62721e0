"""The cleaning pipeline, stage after stage, on the small tables."""

import os

import corpus_pipeline
from riskweave.llm.stored import stored


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    documents = docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), "pipeline-test")
        counts.append(docs.count())
        if name != "pieces":
            assert docs.columns == documents.columns and docs.dtypes == documents.dtypes
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0] and counts[2] < counts[1]
    assert docs.where("size(ids) <> n_tokens").count() == 0
