"""Several session stores read as one, for evaluating models across facilities."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwatch.config import EvaluationConfig
from cropwatch.runtime import path_exists
from cropwatch.sources.session_store import SessionStore


def folder_labels(roots: list[str]) -> dict[str, str]:
    """A short name for each folder: its base name, or the whole path where two share that."""
    base = {root: os.path.basename(root.rstrip("/")) for root in roots}
    return {root: name if list(base.values()).count(name) == 1 else root.rstrip("/") for root, name in base.items()}


def union_stores(spark: SparkSession, roots: list[str]) -> tuple[DataFrame, DataFrame]:
    """Current sessions and predictions of every store, named ``<folder>/<facility>``.

    Blank and missing roots, and stores without sessions, are skipped; duplicate
    sessions across stores are kept, each under its own folder's name.
    """
    labels = folder_labels([root for root in roots if root and root.strip()])
    sessions, predictions = None, None
    for root in roots:
        if not root or not root.strip() or not path_exists(spark, root):
            continue
        store = SessionStore(spark, root)
        name = F.concat(F.lit(labels[root] + "/"), F.col("store"))
        s = store.current_sessions().withColumn("store", name)
        p = store.current_predictions().withColumn("store", name)
        sessions = s if sessions is None else sessions.unionByName(s, allowMissingColumns=True)
        predictions = p if predictions is None else predictions.unionByName(p, allowMissingColumns=True)
    if sessions is None:
        empty = SessionStore(spark, "/nonexistent-store")
        return empty.current_sessions(), empty.current_predictions()
    return sessions, predictions


def evaluate_store_roots(spark: SparkSession, roots: list[str],
                         cfg: EvaluationConfig = EvaluationConfig()) -> DataFrame:
    """The cross-store leaderboard over the current sessions of several stores."""
    from cropwatch.plans.evaluation import evaluate

    sessions, predictions = union_stores(spark, roots)
    return evaluate(sessions, predictions, cfg)
