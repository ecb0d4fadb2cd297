"""Shard documents along a Hilbert curve over several metadata dimensions.

Each dimension is quantised to ``2**BITS`` steps, every document gets the index of its cell
on the curve, and the order by index is cut into runs of equal row counts.  Neighbouring
documents on the curve are alike in all dimensions, so each shard covers narrow ranges of
all of them and readers can skip files by any.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwatch.llm.common import stored
from cropwatch.runtime import ship_package

BITS = 5
CELL = ["source", "lang", "_size_step", "_part"]


def byte_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its separator; 1 for null."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def hilbert_index(steps: list[np.ndarray], bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of the cells with these coordinates.

    From the top bit down, a set bit inverts the lower bits of the first axis and a clear one
    swaps them with the first axis's; a Gray code turns the result into a distance.
    """
    x = [np.array(s, dtype=np.int64) for s in steps]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            up = (x[i] >> b) & 1 == 1
            swap = np.where(up, 0, (x[0] ^ x[i]) & low)
            x[0] = x[0] ^ np.where(up, low, swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | (((axis ^ turn) >> b) & 1)
    return index


def quantised(cells: DataFrame, column: str) -> DataFrame:
    """Add the step of a text dimension: its values in order, cut at equal shares of the rows.

    Null comes first.  The windows see one row for each distinct value.
    """
    counts = cells.groupBy(column).agg(F.sum("_n").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy(F.col(column).asc_nulls_first())) - F.col("_rows")
    share = before / F.sum("_rows").over(Window.partitionBy())
    steps = counts.select(F.col(column).alias("_value"), F.floor(share * (1 << BITS)).alias(f"_{column}_step"))
    return cells.join(steps, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")


def with_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shards differ by at most one row.  The dimensions are source, language and the logarithm
    of the text's size; nulls are values of their own.  Rows are numbered without a global
    sort: each cell is split into 16 parts by a hash, counts give every part its first
    number, and a window numbers the rows inside it, so a crowded cell is no single task.
    Rows equal in id and text take neighbouring numbers in any order.  All other columns are
    kept; inputs named shard or slot are replaced.
    """
    ship_package(docs.sparkSession)
    place = F.xxhash64("doc_id", "text")
    rows = docs.drop("shard", "slot").withColumns({
        "_size_step": F.least(F.floor(F.log2(byte_size(F.col("text")))), F.lit((1 << BITS) - 1)).cast("long"),
        "_place": place, "_part": F.shiftright(place, 60)})
    cells = stored(rows.groupBy(*CELL).agg(F.count("*").alias("_n")), "curve-cells")

    @F.pandas_udf("long")
    def curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index([a.to_numpy(), b.to_numpy(), c.to_numpy()], BITS))

    cells = stored(quantised(quantised(cells, "source"), "lang")
                   .withColumn("_curve", curve("_source_step", "_lang_step", "_size_step")), "curve-index")
    parts = cells.groupBy("_curve", "_part").agg(F.sum("_n").alias("_rows"))
    firsts = parts.select("_curve", "_part", (F.sum("_rows").over(Window.orderBy("_curve", "_part"))
                                              - F.col("_rows")).alias("_first"))
    places = cells.join(firsts, ["_curve", "_part"]).select(*[F.col(c).alias(f"_at_{c}") for c in CELL],
                                                            "_curve", "_first")
    total = cells.agg(F.sum("_n")).first()[0] or 0
    same = [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in CELL]
    number = F.col("_first") + F.row_number().over(Window.partitionBy("_curve", "_part").orderBy("_place", "doc_id")) - 1
    exact = F.expr(f"(_number * {shards}L) div {max(total, 1)}L")
    start = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return (rows.join(places, same).withColumn("_number", number)
            .withColumn("shard", exact.cast("int"))
            .withColumn("slot", F.col("_number") - start)
            .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot"))


def shard_report(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: its size and checksum, and where it lies in the shards."""
    facts = {"size": byte_size(F.col("text")), "text_crc32": F.crc32(F.coalesce("text", F.lit("")))}
    rows = docs.select("doc_id", "source", "lang", "text").withColumns(facts)
    return with_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
