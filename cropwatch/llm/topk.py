"""Exact top-k inner products over an impact-ordered index.

Vectors are stored in blocks.  A block holds its components as postings in segments of
falling impact: all components of 2**b to 2**(b+1) - 1 in size before any smaller ones.  A
batch of queries adds up segments from the top.  What the unread segments can still change
is at most the length of a vector's unread part times the query's length, so after each
segment the k-th highest proven score tells which vectors may still belong to the result.
Reading stops only when few of them are left; those are scored again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwatch.llm.common import stored
from cropwatch.runtime import ship_package

BLOCK = 8192          # vectors in an index block
QUERIES = 512         # queries scored together against a block
FEW = 1 / 64          # share of (query, vector) pairs that may be left when reading stops
PAYLOAD = "ids binary, cells binary, parts binary, ends binary, rest binary, dims int"


def whole_steps(vector: Column, steps: int) -> Column:
    """Components as floor(steps * x); null for vectors with null or non-finite components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def build_block(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """Postings (cell, value) by falling impact, where segments end, and unread lengths after each."""
    flat = vectors.ravel()
    level = np.frexp(np.abs(flat).astype(np.float64))[1]
    order = np.argsort(-level, kind="stable")[: int((flat != 0).sum())]
    ends = np.append(np.flatnonzero(np.diff(level[order])) + 1, len(order)) if len(order) else np.zeros(0, int)
    rest = [np.sqrt((np.where(level.reshape(vectors.shape) < level[order[e - 1]], vectors, 0).astype(float) ** 2)
                    .sum(axis=1)) for e in ends]
    return {"ids": ids.astype(np.int64).tobytes(), "cells": order.astype(np.int32).tobytes(),
            "parts": flat[order].astype(np.int64).tobytes(), "ends": ends.astype(np.int64).tobytes(),
            "rest": np.array(rest, dtype=np.float64).tobytes(), "dims": vectors.shape[1]}


def pack(size: int):
    """Turn rows of (vec_id, vector) into index blocks of up to ``size`` vectors."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), size):
                own = batch.iloc[a:a + size]
                dims = max(len(v) for v in own["vector"])
                vectors = np.zeros((len(own), dims), dtype=np.int64)
                for row, v in zip(vectors, own["vector"]):
                    row[:len(v)] = v
                yield pd.DataFrame([build_block(own["vec_id"].to_numpy(), vectors)])

    return blocks


def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids, ends = np.frombuffer(row.ids, dtype=np.int64), np.frombuffer(row.ends, dtype=np.int64)
    return (ids, np.frombuffer(row.cells, dtype=np.int32), np.frombuffer(row.parts, dtype=np.int64), ends,
            np.frombuffer(row.rest, dtype=np.float64).reshape(len(ends), len(ids)))


def dense(cells: np.ndarray, parts: np.ndarray, rows: int, dims: int, wide: int, kind=np.int64) -> np.ndarray:
    out = np.zeros((rows, dims), dtype=kind)
    out.ravel()[cells] = parts
    return np.pad(out, ((0, 0), (0, wide - dims)))


def search_block(block, queries, k: int) -> pd.DataFrame:
    """Each query's k best vectors of the block, exactly; its own id is left out."""
    ids, cells, parts, ends, rest = unpack(block)
    query_ids, q_cells, q_parts, _, _ = unpack(queries)
    wide = max(block.dims, queries.dims)
    q = dense(q_cells, q_parts, len(query_ids), queries.dims, wide)
    length = np.sqrt((q.astype(float) ** 2).sum(axis=1))[:, None]
    scores = np.zeros((len(query_ids), len(ids)))
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    k_th = max(len(ids) - k, 0)
    maybe, start = scores > -np.inf, 0
    for end, unread in zip(ends, rest):
        scores += q.astype(float) @ dense(cells[start:end], parts[start:end], len(ids), block.dims, wide, float).T
        start = end
        slack = length * unread * (1 + 1e-9)
        proven = np.partition(scores - slack, k_th, axis=1)[:, k_th, None]
        maybe = (scores + slack >= proven) & (scores > -np.inf)
        if maybe.sum() <= max(FEW * maybe.size, 2 * k * len(query_ids)):
            break
    of, at = np.nonzero(maybe)
    vectors = dense(cells, parts, len(ids), block.dims, wide)
    exact = np.concatenate([np.einsum("ij,ij->i", q[of[a:a + 65536]], vectors[at[a:a + 65536]])
                            for a in range(0, max(len(of), 1), 65536)])
    order = np.lexsort((ids[at], -exact, of))
    of, at, exact = of[order], at[order], exact[order]
    first = np.arange(len(of)) - np.searchsorted(of, of) < k
    return pd.DataFrame({"query_id": query_ids[of[first]], "vec_id": ids[at[first]], "score": exact[first]})


def top_vectors(vectors: DataFrame, is_query: Column, k: int = 20, steps: int = 64) -> DataFrame:
    """Each query's ``k`` highest inner products over all other rows, ties to smaller ids.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries from its rows.
    Components become whole numbers, floor(steps * x).  Vectors that are null or empty or
    hold a null or non-finite component take no part; shorter vectors count as padded with
    zeros.  Rows with a query's own id are no candidates for it.
    """
    ship_package(vectors.sparkSession)
    sound = (vectors.where(F.col("vec_id").isNotNull())
             .select("vec_id", whole_steps(F.col("embedding"), steps).alias("vector"), is_query.alias("asks"))
             .where("vector is not null"))
    n = sound.count()
    spread = sound.repartition(-(-n // BLOCK) or 1, "vec_id")
    index = stored(spread.select("vec_id", "vector").mapInPandas(pack(BLOCK), PAYLOAD), "top-index")
    asked = stored(spread.where("asks").select("vec_id", "vector").mapInPandas(pack(QUERIES), PAYLOAD), "top-queries")

    names = index.columns
    left = [f"q_{c}" for c in names]
    pairs = (index.withColumn("block", F.xxhash64("ids", "parts"))
             .crossJoin(asked.toDF(*left).withColumn("batch", F.xxhash64("q_ids", "q_parts"))))

    def search(pair: pd.DataFrame) -> pd.DataFrame:
        block = next(pair[names].itertuples(index=False))
        batch = next(pair[left].set_axis(names, axis=1).itertuples(index=False))
        return search_block(block, batch, k)

    best = pairs.groupBy("block", "batch").applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
