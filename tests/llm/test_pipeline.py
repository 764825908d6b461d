"""Made-up documents with one made-up credential pass through all stages."""

import numpy as np
from corpus import documents, prose

import corpus_pipeline as cp
from tickerlake.llm import queries


def test_stages_keep_columns_and_clean_documents(spark):
    docs = documents(spark, [prose(i, 60) for i in range(12)])
    for _, stage in cp.STAGES[:3]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(docs.collect())
    for _, stage in cp.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
