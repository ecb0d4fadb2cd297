"""Explicit schemas of the input tables and a reader that applies them.

Columns are selected by name and cast to the declared types, so extra columns in a
file are ignored and inferred types never leak into the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


SENSOR_READINGS = _schema(
    ("store", StringType()), ("session", StringType()), ("seq", LongType()),
    ("ts_raw", StringType()), ("temp", DoubleType()), ("hum", DoubleType()),
    ("gas", DoubleType()), ("source_file", StringType()), ("received_at", TimestampNTZType()),
)

STORE_PROFILES = _schema(
    ("store", StringType()), ("display_name", StringType()), ("crop", StringType()),
    ("warning_ppm", DoubleType()), ("critical_ppm", DoubleType()), ("opened", DateType()),
    ("capacity_t", DoubleType()),
)

SAVED_SESSIONS = _schema(
    ("store", StringType()), ("session", StringType()), ("saved_at", TimestampNTZType()),
    ("source_path", StringType()), ("raw_rows", LongType()), ("clean_rows", LongType()),
    ("days", IntegerType()), ("ml_available", BooleanType()), ("warning_ppm", DoubleType()),
    ("critical_ppm", DoubleType()), ("warning_day", IntegerType()),
    ("critical_day", IntegerType()), ("first_date", DateType()),
)

SESSION_PREDICTIONS = _schema(
    ("store", StringType()), ("session", StringType()), ("saved_at", TimestampNTZType()),
    ("model", StringType()), ("eval_type", StringType()), ("day_index", IntegerType()),
    ("y", DoubleType()), ("y_hat", DoubleType()),
)

DESIGN_RUNS = _schema(
    ("design_id", LongType()), ("study", StringType()),
    ("angle", DoubleType()), ("protrusion", DoubleType()), ("small_dia", DoubleType()),
    ("big_dia", DoubleType()), ("hole_dia", DoubleType()),
    ("max_vel", DoubleType()), ("avg_vel", DoubleType()), ("flow_uniformity", DoubleType()),
    ("pressure_drop", DoubleType()), ("volume_flow", DoubleType()),
    ("run_at", TimestampNTZType()), ("remarks", StringType()),
)

STUDY_SETTINGS = _schema(
    ("study", StringType()), ("variable", StringType()), ("role", StringType()),
    ("lo", DoubleType()), ("hi", DoubleType()), ("weight", DoubleType()),
    ("direction", StringType()), ("unit", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "sensor_readings": SENSOR_READINGS,
    "store_profiles": STORE_PROFILES,
    "saved_sessions": SAVED_SESSIONS,
    "session_predictions": SESSION_PREDICTIONS,
    "design_runs": DESIGN_RUNS,
    "study_settings": STUDY_SETTINGS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType, required: bool = True) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif required:
            raise ValueError(f"missing column {f.name!r}")
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<data_dir>/<name>.parquet`` with its fixed schema."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, schema)
