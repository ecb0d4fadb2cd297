"""Risk classes, display labels and composite scores as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display names of the risk classes 0, 1 and 2.
RISK_LABELS = ("Safe", "Warning", "Critical")


def risk_class(c: Column, warning: float, critical: float) -> Column:
    """2 at or above ``critical``, 1 at or above ``warning``, else 0 (NULL stays NULL)."""
    return (F.when(c >= F.lit(critical), F.lit(2))
            .when(c >= F.lit(warning), F.lit(1))
            .when(c.isNotNull(), F.lit(0)))


def risk_label(cls: Column) -> Column:
    return (F.when(cls == 2, F.lit(RISK_LABELS[2]))
            .when(cls == 1, F.lit(RISK_LABELS[1]))
            .when(cls == 0, F.lit(RISK_LABELS[0])))


def composite_score(r2: Column, cls_acc: Column, reg_acc: Column, mae: Column) -> Column:
    """0.4 max(r2, 0) + 0.3 cls_acc/100 + 0.2 reg_acc/100 + 0.1/(1 + mae); NULL r2 counts 0."""
    return (F.lit(0.4) * F.greatest(F.coalesce(r2, F.lit(0.0)), F.lit(0.0))
            + F.lit(0.3) * cls_acc / F.lit(100.0)
            + F.lit(0.2) * reg_acc / F.lit(100.0)
            + F.lit(0.1) / (F.lit(1.0) + mae))


def day_status(day: Column) -> Column:
    """'Day N', or 'Not reached' when there is no crossing day."""
    return F.when(day.isNull(), F.lit("Not reached")).otherwise(F.concat(F.lit("Day "), day.cast("string")))


def two_places(v: Column) -> Column:
    """A number with exactly two decimals, or 'N/A' when missing."""
    return F.when(v.isNull() | F.isnan(v), F.lit("N/A")).otherwise(F.format_string("%.2f", v))


def fit_grade(r2: Column) -> Column:
    """Surrogate quality: Good above 0.85, Marginal above 0.70, else more runs are needed."""
    return (F.when(r2 > F.lit(0.85), F.lit("Good"))
            .when(r2 > F.lit(0.70), F.lit("Marginal"))
            .otherwise(F.lit("Needs more runs")))
