"""Benchmark decontamination: find benchmark passages inside documents.

Prefix-filtered set join.  Every benchmark item is cut into windows of ``window`` words (a
shorter item is one window).  A window can only occur in a document that holds each of its
shingles, so it is enough to look for its rarest one: shingle counts over all documents
order them, and only that shingle is joined.  Its place in the window gives where the
window would start (the positional bound) and end (the length bound), and the words in
between are compared exactly.

Benchmark items are sent to the tasks in slices of at most ``slice_bytes`` of text; a
larger benchmark takes more passes over the documents, never a larger broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwatch.llm.common import chunks, text_bytes, word_list
from cropwatch.runtime import ship_package

SHINGLE = 3                 # words of a shingle; shorter windows use all their words
ID_BITS = 21                # three word ids fit in one 63-bit code
CHUNK_BYTES = 4 << 20       # text handled at once inside a task


@dataclass
class WindowIndex:
    """Windows of one benchmark slice over word ids, and the shingle each is found by."""

    words: dict[bytes, int]
    windows: np.ndarray      # (windows, longest) word ids, -1 beyond a window's end
    lengths: np.ndarray
    items: list[list[str]]   # ids of the items that hold each window

    def shingle_size(self) -> np.ndarray:
        return np.minimum(self.lengths, SHINGLE)


def build_index(rows: list[tuple[str | None, bytes]], window: int) -> WindowIndex:
    words: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, text in rows:
        ids = [words.setdefault(w, len(words) + 1) for w in word_list(text)]
        for i in range(max(1, len(ids) - window + 1) if ids else 0):
            found.setdefault(tuple(ids[i:i + window]), set()).update([item] if item is not None else [])
    windows = np.full((len(found), window), -1, dtype=np.int64)
    for k, w in enumerate(found):
        windows[k, :len(w)] = w
    return WindowIndex(words, windows, (windows >= 0).sum(axis=1), [sorted(x) for x in found.values()])


def shingle_codes(ids: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``size`` word ids; 0 where a word is not in the benchmark."""
    n = max(0, len(ids) - size + 1)
    code, known = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
    for k in range(size):
        part = ids[k:k + n]
        code = (code << ID_BITS) | part
        known &= part > 0
    return np.where(known, code, 0)


def window_shingles(index: WindowIndex) -> pd.DataFrame:
    """Every (window, offset, shingle size, code)."""
    parts = []
    for size in np.unique(index.shingle_size()):
        own = np.flatnonzero(index.shingle_size() == size)
        for off in range(index.windows.shape[1] - size + 1):
            w = own[index.lengths[own] >= off + size]
            code = np.zeros(len(w), dtype=np.int64)
            for k in range(size):
                code = (code << ID_BITS) | index.windows[w, off + k]
            parts.append(pd.DataFrame({"window": w, "offset": off, "size": size, "code": code}))
    columns = {"window": [], "offset": [], "size": [], "code": []}
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns, dtype="int64")


def word_ids(texts: list[bytes], words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all words of the texts, one 0 after each text; where texts begin; word counts."""
    lists = [word_list(t) for t in texts]
    counts = np.array([len(x) for x in lists], dtype=np.int64)
    get = words.get
    ids = np.fromiter((i for x in lists for i in (*[get(w, 0) for w in x], 0)), dtype=np.int64,
                      count=int(counts.sum()) + len(lists))
    return ids, np.concatenate([[0], np.cumsum(counts + 1)[:-1]]).astype(np.int64), counts


def count_shingles(docs: DataFrame, index: WindowIndex, shingles: pd.DataFrame) -> pd.Series:
    """How often each shingle of the slice occurs over all documents, by (size, code)."""
    known = {int(s): np.unique(g["code"].to_numpy()) for s, g in shingles.groupby("size")}
    words = index.words

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = {s: np.zeros(len(c), dtype=np.int64) for s, c in known.items()}
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks([len(t) for t in texts], CHUNK_BYTES):
                ids, _, _ = word_ids(texts[a:b], words)
                for size, codes in known.items():
                    seen = shingle_codes(ids, size)
                    seen = seen[seen > 0]
                    at = np.minimum(np.searchsorted(codes, seen), len(codes) - 1)
                    total[size] += np.bincount(at[codes[at] == seen], minlength=len(codes))
        for size, codes in known.items():
            some = total[size] > 0
            yield pd.DataFrame({"size": size, "code": codes[some], "n": total[size][some]})

    rows = (docs.select(text_bytes().alias("text"))
            .mapInPandas(count, "size long, code long, n long")
            .groupBy("size", "code").agg(F.sum("n").alias("n")).toPandas())
    return rows.set_index(["size", "code"])["n"] if len(rows) else pd.Series(dtype="int64")


def rarest_shingles(shingles: pd.DataFrame, counts: pd.Series) -> dict[int, tuple[np.ndarray, ...]]:
    """Per shingle size: codes in order, and the window and offset each one stands for."""
    if len(counts):
        keys = pd.MultiIndex.from_frame(shingles[["size", "code"]])
        shingles = shingles.assign(n=counts.reindex(keys).fillna(0).to_numpy())
    else:
        shingles = shingles.assign(n=0)
    prefix = shingles.sort_values(["window", "n", "offset"]).drop_duplicates("window").sort_values("code")
    return {int(s): (g["code"].to_numpy(), g["window"].to_numpy(), g["offset"].to_numpy())
            for s, g in prefix.groupby("size")}


def occurrences(ids: np.ndarray, index: WindowIndex,
                prefix: dict[int, tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Start and window of every place where a benchmark window stands in ``ids``."""
    starts, windows = [], []
    padded = np.concatenate([ids, np.zeros(index.windows.shape[1], dtype=np.int64)])
    for size, (codes, window, offset) in prefix.items():
        seen = shingle_codes(ids, size)
        at = np.flatnonzero(seen)
        low = np.searchsorted(codes, seen[at], side="left")
        n = np.searchsorted(codes, seen[at], side="right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
        start, w = np.repeat(at, n) - offset[entry], window[entry]
        start, w = start[start >= 0], w[start >= 0]
        for k in range(index.windows.shape[1]):
            want = index.windows[w, k]
            same = (want < 0) | (padded[start + k] == want)
            start, w = start[same], w[same]
        starts.append(start)
        windows.append(w)
    empty = np.zeros(0, dtype=np.int64)
    return (np.concatenate(starts), np.concatenate(windows)) if starts else (empty, empty)


def match_slice(index: WindowIndex, prefix: dict[int, tuple[np.ndarray, ...]]):
    """A vectorised function: texts and earlier matches in, matches with this slice added out."""

    def match(texts: list[bytes], hits: list[np.ndarray], items: list[set[str]]) -> np.ndarray:
        words = np.zeros(len(texts), dtype=np.int64)
        for a, b in chunks([len(t) for t in texts], CHUNK_BYTES):
            ids, begin, words[a:b] = word_ids(texts[a:b], index.words)
            start, window = occurrences(ids, index, prefix)
            if not len(start):
                continue
            edge = np.zeros(len(ids) + 1, dtype=np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + index.lengths[window], -1)
            hit = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
            doc = np.searchsorted(begin, hit, side="right") - 1
            for part in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(doc)) + 1):
                d = doc[part[0]]
                hits[a + d] = np.union1d(hits[a + d], hit[part] - begin[d])
            of = np.searchsorted(begin, start, side="right") - 1
            for d, w in np.unique(np.stack([of, window]), axis=1).T:
                items[a + d].update(index.items[w])
        return words

    return match


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            slice_bytes: int = 8 << 20) -> DataFrame:
    """Add ``passages`` to every document: struct of n_words, n_hit and items.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark window and
    ``items`` lists, in string order, the ids of the items with occurring windows.  Equal
    item ids count as one item; an item without an id hits but is not listed.  Null and
    empty texts, and items without words, match nothing.  All input columns are kept; an
    input column named ``passages`` is replaced.
    """
    ship_package(docs.sparkSession)
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), text_bytes().alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = -(-size // slice_bytes) or 1
    matchers = []
    for k in range(slices):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k)
        index = build_index([(r["item"], bytes(r["text"])) for r in own.toLocalIterator()], window)
        if len(index.lengths):
            shingles = window_shingles(index)
            prefix = rarest_shingles(shingles, count_shingles(docs, index, shingles))
            matchers.append(docs.sparkSession.sparkContext.broadcast((index, prefix)))

    @F.pandas_udf("n_words long, n_hit long, items array<string>")
    def passages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            hits = [np.zeros(0, dtype=np.int64)] * len(texts)
            items: list[set[str]] = [set() for _ in texts]
            words = None
            for m in matchers:
                words = match_slice(*m.value)(texts, hits, items)
            if words is None:
                words = np.array([len(word_list(t)) for t in texts], dtype=np.int64)
            yield pd.DataFrame({"n_words": words, "n_hit": [len(h) for h in hits],
                                "items": [sorted(x) for x in items]})

    return docs.withColumn("passages", passages(text_bytes()))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: how much of it is benchmark text, and which items it holds."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark, window)
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit",
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "passages.items"), 256).alias("items_sha256"),
        (F.col("passages.n_hit") > 0).alias("contaminated"))
