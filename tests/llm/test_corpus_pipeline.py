"""The whole corpus pipeline over a small folder of made-up tables."""

from __future__ import annotations

import corpus_pipeline
from llm.texts import odd_documents, word_list


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    item = " ".join(word_list(70, 40))
    more = [(50, item + " " + " ".join(word_list(71, 30)), "s", "b", "r"), (51, "short text", "s", "b", "r")]
    docs = odd_documents(spark)
    docs.unionByName(spark.createDataFrame(more, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    current = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        current = stage(spark, current, str(tmp_path))
        kept.append({r.doc_id for r in current.collect()})
        if name != "tokens":
            assert current.columns == docs.columns
            current = spark.createDataFrame(current.collect(), docs.schema)
    assert kept[0] == {1, 2, 3, 4, 5, 6, 50}
    assert kept[1] == kept[2] == {1, 4, 5, 6, 50}
    assert kept[3] == kept[4] == {1, 4, 5, 6}
