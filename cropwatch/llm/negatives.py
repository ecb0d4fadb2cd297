"""Hard negatives: rows of other labels that score nearly as high as an anchor's own kind.

Rows are packed into tiles of whole numbers, sorted by label.  Tiles of anchors meet tiles of
all rows, and each pair is scored with Strassen's matrix product.  A first pass over tiles with
common labels keeps every anchor's best rows of its label; a second pass over all tiles keeps
the best rows of other labels in the window below each of those scores.  What a pair of tiles
keeps is a few rows per anchor, and such lists merge in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropwatch.llm.common import stored
from cropwatch.runtime import ship_package

TILE = 1024           # rows in a tile
LEAF = 32             # sides at which a product is no longer split
LISTS = 32            # anchor tiles whose lists a task keeps before it hands them on
TILE_COLUMNS = "ids binary, labels binary, cells binary, bounds binary, low long, high long"
LIST_COLUMNS = "anchor_id long, bound long, vec_id long, score long"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers by seven products of halves, exact wherever it fits 64 bits."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1, m2, m3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    m4, m5 = product(a22, b21 - b11), product(a11 + a12, b22)
    m6, m7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def whole_rows(vectors: DataFrame, steps: int) -> DataFrame:
    """One row per id with a label and finite numbers only, as floor(steps * x)."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    cells = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
            .groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), cells.alias("cells"))).alias("row"))
            .select("vec_id", "row.*"))


def tiles(rows: DataFrame, name: str) -> DataFrame:
    """Tiles of up to ``TILE`` rows, sorted by label; ``bounds`` holds the scores in a column of that name."""

    def numbers(lists: pd.Series) -> np.ndarray:
        """The lists as rows of a matrix, padded with zeros."""
        out = np.zeros((len(lists), max(map(len, lists))), dtype=np.int64)
        for row, own in zip(out, lists):
            row[:len(own)] = own
        return out

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TILE):
                part = batch.iloc[start:start + TILE]
                yield pd.DataFrame({
                    "ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "labels": [part["label"].to_numpy(np.int64).tobytes()],
                    "cells": [numbers(part["cells"]).tobytes()], "bounds": [numbers(part["bounds"]).tobytes()],
                    "low": [part["label"].min()], "high": [part["label"].max()]})

    count = -(-rows.count() // (8 * TILE)) or 1
    ordered = rows.repartitionByRange(count, "label", "vec_id").sortWithinPartitions("label", "vec_id")
    return stored(ordered.mapInPandas(pack, TILE_COLUMNS), name)


def best(lists: pd.DataFrame, k: int) -> pd.DataFrame:
    """The first ``k`` rows of every anchor and bound; higher scores come first, then smaller ids."""
    order = np.lexsort((lists["vec_id"], -lists["score"], lists["bound"], lists["anchor_id"]))
    lists = lists.iloc[order]
    return lists[lists.groupby(["anchor_id", "bound"]).cumcount() < k]


def first_of_mask(mask: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row's ``k`` highest scores in the mask, and of all that tie with the last."""
    masked = np.where(mask, scores, np.iinfo(np.int64).min)
    if mask.shape[1] > k:
        mask = mask & (masked >= np.partition(masked, -k, axis=1)[:, -k, None])
    return np.nonzero(mask)


def score_tiles(pairs: DataFrame, k: int, window: int | None) -> DataFrame:
    """Lists of ``k`` rows per anchor from pairs of tiles, their columns named a_* for the anchors.

    Without a ``window`` the lists hold rows of the anchor's label, all with bound 0; with one, rows
    of other labels that score from ``window`` % to 100 % of each of the anchor's bounds.
    """

    def lists_of(pair) -> pd.DataFrame:
        ids, labels = (np.frombuffer(x, dtype=np.int64) for x in (pair.ids, pair.labels))
        anchors, own = (np.frombuffer(x, dtype=np.int64) for x in (pair.a_ids, pair.a_labels))
        a = np.frombuffer(pair.a_cells, dtype=np.int64).reshape(len(anchors), -1)
        b = np.frombuffer(pair.cells, dtype=np.int64).reshape(len(ids), -1)
        inner = min(a.shape[1], b.shape[1])       # a shorter vector counts as padded with zeros
        scores = product(a[:, :inner], b[:, :inner].T)
        same = own[:, None] == labels[None, :]
        found = []
        if window is None:
            at, of = first_of_mask(same & (anchors[:, None] != ids[None, :]), scores, k)
            found.append((at, of, np.zeros(len(at), dtype=np.int64)))
        else:
            for bound in np.frombuffer(pair.a_bounds, dtype=np.int64).reshape(len(anchors), -1).T:
                inside = (100 * scores >= window * bound[:, None]) & (scores <= bound[:, None])
                at, of = first_of_mask(inside & ~same, scores, k)
                found.append((at, of, bound[at]))
        rows = pd.concat([pd.DataFrame({"anchor_id": anchors[at], "bound": bound, "vec_id": ids[of], "score": scores[at, of]})
                          for at, of, bound in found])
        return best(rows.drop_duplicates(), k)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[bytes, pd.DataFrame] = {}
        for batch in batches:
            for pair in batch.itertuples(index=False):
                new = lists_of(pair)
                kept[pair.a_ids] = best(pd.concat([kept[pair.a_ids], new]), k) if pair.a_ids in kept else new
                if len(kept) > LISTS:
                    yield kept.pop(next(iter(kept)))
        yield from kept.values()

    lists = pairs.mapInPandas(run, LIST_COLUMNS)
    order = Window.partitionBy("anchor_id", "bound").orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, window: int = 80, steps: int = 256) -> DataFrame:
    """For each anchor and each of its ``k`` best rows of the same label, the ``k`` best rows of other labels below.

    ``vectors`` has vec_id, embedding and a whole number as label; ``is_anchor`` picks the anchors by
    vec_id.  Rows score by the inner product of floor(steps * x) with the anchor, and ties go to smaller
    ids.  Negatives score at least ``window`` % of the positive and no more than it.  Rows with a null or
    non-finite value take no part.  Of several rows with one id, the one with the smallest label and vector counts.
    """
    ship_package(vectors.sparkSession)
    rows = stored(whole_rows(vectors, steps), "whole-vectors")
    no_bounds = F.array().cast("array<bigint>").alias("bounds")
    all_tiles = tiles(rows.select("*", no_bounds), "tiles")
    anchors = rows.where(is_anchor)

    def meet(anchor_tiles: DataFrame) -> DataFrame:
        return anchor_tiles.toDF(*[f"a_{c}" for c in anchor_tiles.columns]).crossJoin(all_tiles.drop("bounds"))

    alike = meet(tiles(anchors.select("*", no_bounds), "anchor-tiles")).where("a_low <= high and low <= a_high")
    positives = stored(score_tiles(alike, k, None).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("bound")), "positives")
    bounds = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("bound").alias("bounds"))
    below = score_tiles(meet(tiles(anchors.join(bounds, "vec_id"), "bounded-tiles")), k, window)
    return positives.join(below, ["anchor_id", "bound"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("long").alias("rank"), F.col("vec_id").alias("negative_id"),
        F.col("bound").alias("positive_score"), F.col("score").alias("negative_score"))
