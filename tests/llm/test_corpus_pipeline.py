"""The corpus pipeline's stages on small made-up documents with odd rows."""

from __future__ import annotations

import corpus_pipeline
from canopy.llm.jobs import table
from helpers import data_dir


def test_stages_keep_clean_documents_and_the_columns(spark):
    folder = data_dir("sf0.001")
    odd = [(90_001, None, None, None, None), (90_002, "", "en", None, 0), (90_003, "clean and short", "en", "s", 15), (90_003, "clean and short", "en", "s", 15), (None, "no id", "en", "s", 5), (90_004, "you stupid idiot , you worthless moron", "en", "s", 9)]
    docs = table(spark, folder)
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).cache()
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder).cache()
        if name == "pack":
            assert result.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
            return
        assert result.columns == docs.columns and result.count() > 0
        ids = [r[0] for r in result.where("doc_id > 90000 or doc_id is null").select("doc_id").collect()]
        if name == "toxicity":
            assert 90_004 not in ids and ids.count(90_003) == 2 and len(ids) == 5
        elif name != "mix_sources":
            assert ids.count(90_003) == 1 and None in ids and 90_002 not in ids  # the null text before it equals the empty one
        assert stage(spark, docs.limit(0), folder).count() == 0
        docs = result
