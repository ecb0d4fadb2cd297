"""Stages of the corpus pipeline keep columns whose names they use inside."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import prose, table

NAMES = ("_id", "_of", "lang_pred", "passages", "familiar")


def test_clashing_columns_stay_as_they_are(spark, tmp_path):
    spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [*[prose(i, 40) for i in range(30)], prose(5, 40)]
    docs = table(spark, texts).select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in NAMES])
    left = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    rows = left.collect()
    assert {r.doc_id for r in rows} == set(range(30)) - {1}
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in NAMES)
