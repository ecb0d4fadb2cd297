"""Tree-ensemble invariants: ranges, importances, held-out folds and stored models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cropwatch.config import FEATURE_COLUMNS, BoostingConfig, ForestConfig
from cropwatch.plans import models

FOREST = ForestConfig(n_trees=40)
BOOST = BoostingConfig(n_stages=30)


@pytest.fixture(scope="module")
def features(spark):
    rng = np.random.default_rng(11)
    rows = []
    for session, days in (("long", 24), ("short", 4)):
        gas = 150 + np.cumsum(rng.normal(2, 3, days))
        for d in range(days):
            feats = [float(d)] + list(rng.normal(0, 1, len(FEATURE_COLUMNS) - 1))
            rows.append(("st", session, d, *feats[1:], float(gas[d])))
    cols = ["store", "session", "day_index", *FEATURE_COLUMNS[1:], "label"]
    return spark.createDataFrame(pd.DataFrame(rows, columns=cols)).persist()


def test_fit_summary_trains_once(spark, scratch):
    lines = [("a", "s", "f.csv", i, f"{1 + i // 4:02d}-03-2026 {10 + i % 4}:00", 30.0, 60.0, 100.0 + i) for i in range(24)]
    table = spark.createDataFrame(lines, "store string, session string, source_file string, seq long, ts_raw string, "
                                         "temp double, hum double, gas double")
    table.withColumn("received_at", F.lit("2026-03-09 00:00:00").cast("timestamp_ntz")).write.parquet(f"{scratch}/sensor_readings.parquet")
    fit = models.fit_gradient_boosting_job(spark, scratch, BoostingConfig(n_stages=5))
    plan = fit._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInPandas" not in plan and "FileScan" not in plan
    assert fit.first()["days"] == 6
