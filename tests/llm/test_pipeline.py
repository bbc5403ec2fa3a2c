"""The pipeline keeps clean documents once, and every stage takes odd tables."""

import os
import tempfile

from corpus_pipeline import STAGES

from .conftest import invented_text


def test_stages(spark, documents, no_documents):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    passage = invented_text(70, 40)
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    # The address is made up for the test.
    extra = [(90, passage, "en", "s", 1, ""), (91, invented_text(71, 50) + " me@mail.example.com", "en", "s", 1, "")]
    for start in (documents.union(spark.createDataFrame(extra, documents.schema)), no_documents):
        docs = start
        for number, (_, stage) in enumerate(STAGES):
            after = stage(spark, docs, folder)
            if number < len(STAGES) - 1:
                assert after.columns == docs.columns
            docs = spark.createDataFrame(after.collect(), after.schema)
        ids = [r.doc_id for r in docs.collect()]
        if start is no_documents:
            assert ids == []
        else:
            texts = {r.doc_id: r.text for r in docs.collect()}
            assert 90 not in ids and 20 not in ids and 27 not in ids and ids.count(3) == 1
            assert texts[91].endswith(" [email]") and set(range(12)) <= set(ids)
