"""The language stage of the corpus pipeline on texts in none of the learned languages."""

import base64
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_operators import prose, table


def test_texts_unlike_all_learned_ones_go(spark):
    # Made-up noise: encoded random bytes and random letters.
    draw = random.Random(3)
    noise = [base64.b64encode(draw.randbytes(300)).decode(), "".join(draw.choices("bcdfghjqwyzäß ", k=600)),
             "Все люди рождаются свободными и равными в своем достоинстве и правах."]
    docs = table(spark, [*[prose(i, 40) for i in range(100)], "kata", "love mixi", *noise])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 102, F.col("lang")))
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == set(range(102))
