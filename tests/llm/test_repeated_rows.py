"""Similar documents in tables that hold the same rows more than once."""

from cropwatch.llm import similarity
from tests.llm.test_operators import DOCS, prose


def test_one_of_repeated_rows_stays(spark):
    a, b = prose(1, 60), prose(2, 60)
    rows = [(i, t, "en", "s", 0, 0) for i, t in [(1, a), (1, a), (2, a), (None, b), (None, b), (None, b), (3, "!"), (3, "!"), (4, None)]]
    docs = spark.createDataFrame(rows, DOCS)
    kept = similarity.without_similar(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, b), (1, a), (3, "!"), (3, "!"), (4, "")]
