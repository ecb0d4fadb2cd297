"""The language stage of the corpus pipeline on documents without any language label."""

import corpus_pipeline
from tests.llm.test_operators import prose, table


def test_documents_stay_if_none_is_labelled(spark):
    docs = table(spark, [prose(1, 20), "word", None, "12 !", ""], lang=None)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1}
