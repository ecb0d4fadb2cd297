"""Session order of readings, computed without gathering a session into one task.

Every cleaning window walks a session's readings in the order: time ascending with
unparsed times last, then source file, then line number.  ``pos`` is the 0-based
position in that order.

A plain ``row_number()`` over the session would put a whole session in one task,
and one session may hold a large share of all rows.  Instead each session is cut
into buckets, one per calendar day of the reading time (lines without a time form
one bucket per source file, placed last).  Bucket sizes are counted with a
map-side pre-aggregated ``groupBy``; a running sum over that small table gives each
bucket's first position; and positions inside a bucket come from a window over the
bucket alone.  Buckets are bounded by the sensor's reading rate, not by the session
length.

The bucket counts read the input a second time, but only its key and time columns;
the numbering itself needs one shuffle of the readings, by bucket.  Jobs that run
often should start from the typed readings table written by the ingest job, so the
time text is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_KEYS = ("store", "session")
NULL_DAY = 2_147_483_647  # bucket of unparsed times, after every real day


def _buckets(readings: DataFrame) -> DataFrame:
    ts = F.col("ts")
    return (readings
            .withColumn("_bday", F.coalesce(F.unix_date(F.to_date(ts)), F.lit(NULL_DAY)))
            # Both bucket keys are non-nullable, so the join below infers no
            # IS NOT NULL filter that would re-evaluate the time parse at the scan.
            .withColumn("_bfile", F.coalesce(F.when(ts.isNull(), F.col("source_file")), F.lit(""))))


def bucket_offsets(bucketed: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """First position of every (session, bucket) and the bucket's row count."""
    counts = bucketed.groupBy(*keys, "_bday", "_bfile").agg(F.count(F.lit(1)).alias("_bn"))
    w = (Window.partitionBy(*keys).orderBy("_bday", "_bfile")
         .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("_boff", F.coalesce(F.sum("_bn").over(w), F.lit(0)).cast("long"))


def order_readings(typed: DataFrame, keys=SESSION_KEYS) -> DataFrame:
    """Add ``pos``, the 0-based session position of every reading.

    The result does not depend on partitioning or input order: copies of a line are
    identical, so which copy takes which position does not change the rows.
    """
    # One shuffle by bucket serves both the bucket counts and the numbering window:
    # the two branches share the same exchange, so the scan and time parse run once.
    bucketed = _buckets(typed).repartition(*keys, "_bday", "_bfile")
    offsets = bucket_offsets(bucketed, keys).select(*keys, "_bday", "_bfile", "_boff")
    w = (Window.partitionBy(*keys, "_bday", "_bfile")
         .orderBy(F.col("ts").asc_nulls_last(), "source_file", "seq"))
    return (bucketed.join(offsets, [*keys, "_bday", "_bfile"])
            .withColumn("pos", (F.col("_boff") + F.row_number().over(w) - 1).cast("long"))
            .drop("_bday", "_bfile", "_boff"))


def ordered_columns(df: DataFrame) -> DataFrame:
    return df.select("store", "session", "pos", "source_file", "seq", "ts", "temp", "hum", "gas")
