"""Parsing of sensor reading times written in several day-first and month-first layouts.

The text is trimmed and '/' becomes '-'.  Then the first layout that names a real
date and time wins: day-month-year, month-day-year, then year-month-day, each as
``H:mm`` with an optional ``:ss``.  Anything else is NULL.  Two anchored patterns
check the layout, one split yields the numbers, and ``try_make_timestamp_ntz``
assembles them and rejects impossible dates such as 31 February, so the result
does not depend on the session time zone.

:func:`with_reading_time` computes the layout and the numbers once per row in
their own projection; Spark does not share subexpressions across the branches of a
``CASE``, so the single-expression form :func:`parse_reading_time` repeats them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Day and month of one or two digits, four-digit year, H:mm with optional :ss.
DMY_LAYOUT = r"^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{2}(:\d{2})?$"
DATE_ORDERS = ("day-first", "month-first", "year-first")
YMD_LAYOUT = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}(:\d{2})?$"


def normalised_time_text(raw: Column) -> Column:
    return F.replace(F.btrim(raw, F.lit(" \t\n\x0b\f\r")), F.lit("/"), F.lit("-"))


def _layout(text: Column) -> Column:
    return F.when(text.rlike(DMY_LAYOUT), F.lit(1)).when(text.rlike(YMD_LAYOUT), F.lit(2))


def _parts(text: Column) -> Column:
    """The numbers of a time as text; one plain separator spares a pattern match for each row."""
    return F.split(F.replace(F.replace(text, F.lit(" "), F.lit("-")), F.lit(":"), F.lit("-")), "-")


def _numbers(parts: Column) -> list[Column]:
    return [F.try_element_at(parts, F.lit(i + 1)).try_cast("int") for i in range(6)]


# The layout of each date order, and where its year, month and day stand.
PLACES = {"day-first": (1, 2, 1, 0), "month-first": (1, 2, 0, 1), "year-first": (2, 0, 1, 2)}


def _stamp(layout: Column, nums: list[Column], orders: Sequence[str] = DATE_ORDERS) -> Column:
    """The time that the numbers name in the first date order that fits, NULL where none does.

    An order fits if it finds a month.  Where that month has no such day, the other order finds no month
    either, so one date is tried for each row.
    """
    fits = [(layout == wanted) & (nums[month] <= 12) for wanted, _, month, _ in (PLACES[order] for order in orders)]
    date = [F.coalesce(*[F.when(fit, nums[PLACES[order][k]]) for fit, order in zip(fits, orders)]) for k in (1, 2, 3)]
    second = F.coalesce(nums[5], F.lit(0))
    valid_time = (nums[3] <= 23) & (nums[4] <= 59) & (second <= 59)
    return F.when(valid_time, F.try_make_timestamp_ntz(*date, nums[3], nums[4], second))


def parse_reading_time(raw: Column) -> Column:
    """TIMESTAMP_NTZ from reading-time text, or NULL when no layout fits."""
    text = normalised_time_text(raw)
    return _stamp(_layout(text), _numbers(_parts(text)))


STAGED = [f"_t{i}" for i in range(6)]


def _staged(df: DataFrame, raw: str) -> DataFrame:
    return (df.withColumn("_tt", normalised_time_text(F.col(raw)))
            .withColumn("_tl", _layout(F.col("_tt")))
            .withColumn("_tp", F.when(F.col("_tl").isNotNull(), _parts(F.col("_tt"))))
            .withColumns(dict(zip(STAGED, _numbers(F.col("_tp"))))))


def _with_times(df: DataFrame, raw: str, out: str, time: Column) -> DataFrame:
    return _staged(df, raw).withColumn(out, time).drop("_tt", "_tl", "_tp", *STAGED)


def with_reading_time(df: DataFrame, raw: str = "ts_raw", out: str = "ts",
                      orders: Sequence[str] = DATE_ORDERS) -> DataFrame:
    """Add ``out``, the parsed reading time of column ``raw``, computing each part once.

    ``orders`` names the date orders to try, the first that fits wins.
    """
    return _with_times(df, raw, out, _stamp(F.col("_tl"), [F.col(c) for c in STAGED], orders))


def with_times_by_order(df: DataFrame, raw: str = "ts_raw", out: str = "times") -> DataFrame:
    """Add the struct ``out`` with the time of column ``raw`` in each date order, NULL where it names none."""
    nums = [F.col(c) for c in STAGED]
    times = [_stamp(F.col("_tl"), nums, [order]).alias(order.replace("-", "_")) for order in DATE_ORDERS]
    return _with_times(df, raw, out, F.struct(*times))


def nan_to_null(c: Column) -> Column:
    """NULL for NaN, the value otherwise."""
    return F.when(~F.isnan(c), c)
