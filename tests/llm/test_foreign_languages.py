"""Texts in no learned language get the nearest one, and say that they are not familiar."""

from pyspark.sql import functions as F

from cropwatch.llm import language
from tests.llm.test_operators import prose, table


def test_every_text_with_letters_has_a_learned_language(spark):
    foreign = "Все люди рождаются свободными и равными в своем достоинстве и правах."
    docs = table(spark, [*[prose(i, 40) for i in range(60)], foreign, "12 !", None])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 60, F.col("lang")))
    found = {r.doc_id: r for r in language.identify_languages(docs, language.train_language_model(docs)).collect()}
    assert [found[i].lang_pred for i in (0, 60, 61, 62)] == ["en", "en", "und", "und"]
    assert [found[i].lang_familiar for i in (0, 60, 61, 62)] == [True, False, False, False]
