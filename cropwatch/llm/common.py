"""Helpers shared by the corpus operators: tables, folds, word splitting, stored steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwatch.runtime import work_dir

# Maps every UTF-8 byte to itself if it belongs to a word (digits, letters, all of
# non-ASCII), A-Z to lower case, and anything else to a space.
WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back.

    Cuts the lineage: the files outlive any executor, so no later step repeats the work.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_test_fold(doc_id: Column) -> Column:
    """True for the fifth of documents that no model learns from (a null id counts as '')."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def text_bytes(name: str = "text") -> Column:
    """The text as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary")


def word_list(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


def chunks(sizes, limit: int):
    """Consecutive (start, end) ranges of items whose sizes add up to about ``limit``."""
    total = np.cumsum(np.asarray(sizes, dtype=np.int64))
    start = 0
    while start < len(total):
        base = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, base + limit, side="right")))
        yield start, end
        start = end
