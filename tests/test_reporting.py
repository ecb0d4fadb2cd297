"""Precision of reported numbers."""

from pyspark.sql import functions as F

from cropwatch.runtime import report_round


def test_numbers_round_like_their_decimal_text(spark):
    values = [0.0000005, 1.0000005, 2.0000015, -2.5e-6, -1e-9, 1e9 + 5e-7, 2.5e15, 1e305, float("inf"), float("nan"), None]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    found = rows.select(F.round("x", 6).cast("string"), report_round(F.col("x")).cast("string")).collect()
    assert [r[0] for r in found] == [r[1] for r in found]
