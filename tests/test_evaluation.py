"""Metrics, confusion matrices and the leaderboard on hand-built predictions."""

from datetime import datetime

from cropwatch.operators import metrics

SAVED = datetime(2026, 5, 1, 12, 0)
PRED_SCHEMA = ("store string, session string, saved_at timestamp_ntz, model string, eval_type string, "
               "day_index int, y double, y_hat double")


def _preds(spark, ys, yhats, model="Random Forest", eval_type="loo", session="s"):
    rows = [("st", session, SAVED, model, eval_type, i, float(y), None if h is None else float(h))
            for i, (y, h) in enumerate(zip(ys, yhats))]
    return spark.createDataFrame(rows, PRED_SCHEMA)


def test_metric_case(spark):
    df = _preds(spark, [0, 100, 220, 250, 260], [1, 106, 219, 260, 260])
    m = metrics.prediction_metrics(df).first()
    assert m["n"] == 5 and round(m["mae"], 6) == 3.6 and round(m["rmse"], 6) == 5.25357
    assert round(m["r2"], 6) == 0.997279 and m["reg_acc"] == 80.0 and round(m["mape"], 6) == 2.613636
    assert m["cls_acc"] == 60.0
    cells = {(r["true_class"], r["pred_class"]): r["n"] for r in metrics.confusion_matrix(df).collect()}
    assert [[cells[(t, p)] for p in range(3)] for t in range(3)] == [[2, 0, 0], [1, 0, 1], [0, 0, 1]]
    pct = {(r["true_class"], r["pred_class"]): r["pct"]
           for r in metrics.confusion_row_percent(metrics.confusion_matrix(df)).collect()}
    assert pct[(1, 0)] == 50.0 and pct[(0, 0)] == 100.0


def test_constant_and_zero_actuals(spark):
    exact = metrics.prediction_metrics(_preds(spark, [5, 5], [5, 5])).first()
    off = metrics.prediction_metrics(_preds(spark, [5, 5], [5, 6])).first()
    zeros = metrics.prediction_metrics(_preds(spark, [0, 0, 0], [1, 2, 3])).first()
    one = metrics.prediction_metrics(_preds(spark, [5], [4])).first()
    assert (exact["r2"], off["r2"]) == (1.0, 0.0)
    assert zeros["mape"] is None
    assert one["r2"] is None


def _saves(spark, rows):
    from cropwatch.sources.tables import SAVED_SESSIONS
    return spark.createDataFrame(rows, SAVED_SESSIONS)


def _save(session, saved_at, ml=True):
    return ("st", session, saved_at, None, 100, 90, 5, ml, 220.0, 260.0, None, None, datetime(2026, 4, 1).date())


def test_rank_breaks_ties_by_key(spark):
    rows = [("st", s, "Random Forest", "loo", 3, 1.0, 1.0, 0.5, 50.0, 2.0, 50.0) for s in ("z", "a", "m")]
    pref = spark.createDataFrame(rows, "store string, session string, model string, eval_type string, n long, "
                                       "mae double, rmse double, r2 double, reg_acc double, mape double, "
                                       "cls_acc double")
    ranked = [(r["session"], r["rank"]) for r in metrics.leaderboard(pref).orderBy("rank").collect()]
    assert ranked == [("a", 1), ("m", 2), ("z", 3)]
