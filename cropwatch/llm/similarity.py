"""Group documents whose sets of five-word n-grams are alike (Jaccard similarity 0.8 or more).

MinHash banding: band and row counts are chosen for a target recall, and documents are shuffled
on their band hashes.  Texts that share a band and whose signatures agree are connected to
clusters; each cluster's texts are then compared on their full n-gram sets.  Tasks return rows
per text, not per pair, so a large group of near copies makes no more rows than its texts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropwatch.llm.common import chunks, stored, text_bytes, word_list
from cropwatch.llm.passages import RollingHash, mixed
from cropwatch.runtime import ship_package

WORDS = 5
SIMILAR = 0.8
RECALL = 0.9999        # share of pairs at the threshold that must share a band
HASHES = 400           # most hash functions to spend
SIGNATURE = 280        # hash functions whose smallest values are kept, one byte each
# Share of equal signature bytes below which the similarity is ruled out (4.5 deviations).
ALIKE = SIMILAR - 4.5 * math.sqrt(SIMILAR * (1 - SIMILAR) / SIGNATURE)
BLOCK = 256            # texts of a band that are compared in one task; larger bands are cut into blocks
TASK_ROWS = 20_000     # rows of small bands that share a task
SLAB = 1 << 14         # pairs of signatures compared at once
CHUNK = 1 << 20        # bytes of text handled at once; larger clusters are cut into blocks
TASK_BYTES = 8 * CHUNK  # text of small clusters that share a task
TEXT_COST = 1000       # bytes that a text counts beside its own, so that many short texts fill a block too
CELLS = 1 << 23        # cells of an incidence matrix



def choose_bands(similar: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows a band: the most rows (fewest false candidates) that reach the recall."""
    rows = 1
    while bands_needed(similar, recall, rows + 1) * (rows + 1) <= hashes:
        rows += 1
    return bands_needed(similar, recall, rows), rows


def bands_needed(similar: float, recall: float, rows: int) -> int:
    return math.ceil(math.log(1 - recall) / math.log1p(-(similar ** rows)))


def word_grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of texts that have words, and where each text's begin.

    A text of fewer than WORDS words has one n-gram, all of it.
    """
    data = np.frombuffer(b"\n".join(b" ".join(w) for w in texts), dtype=np.uint8)
    gaps = np.flatnonzero((data == 32) | (data == 10))
    begin, end = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
    counts = np.array([len(w) for w in texts])
    size = np.minimum(counts, WORDS)
    grams = counts - size + 1
    at = np.cumsum(grams) - grams
    first = np.arange(int(grams.sum())) + np.repeat(np.cumsum(counts) - counts - at, grams)
    return RollingHash(data).of(begin[first], end[first + np.repeat(size, grams) - 1]), at


def band_hashes(texts: list[list[bytes]], bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each text and band, from the smallest of ``rows`` permuted n-gram hashes; signatures."""
    grams, at = word_grams(texts)
    signature = np.zeros((len(texts), SIGNATURE), dtype=np.uint8)
    odd = np.random.default_rng(2).integers(1, 1 << 62, (bands, rows, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.zeros((len(texts), bands), dtype=np.uint64)
    for b in range(bands):
        for r in range(rows):
            least = np.minimum.reduceat(grams * odd[b, r, 0] + odd[b, r, 1], at)
            out[:, b] = mixed(out[:, b] * odd[b, r, 0] + least + np.uint64(b))
            if b * rows + r < SIGNATURE:
                signature[:, b * rows + r] = mixed(least) >> np.uint64(56)
    return out.view(np.int64), signature


def sketches(docs: DataFrame) -> DataFrame:
    """Each document's word sequence digest and band hashes; none for texts without words."""
    bands, rows = choose_bands(SIMILAR, RECALL, HASHES)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in chunks([len(t) for t in texts], CHUNK):
                words = [word_list(t) for t in texts[a:b]]
                some = [i for i, w in enumerate(words) if w]
                if some:
                    own = [words[i] for i in some]
                    hashes, signatures = band_hashes(own, bands, rows)
                    yield batch.iloc[[a + i for i in some]][["id", "part"]].assign(
                        node=[hashlib.blake2b(b" ".join(w), digest_size=16).digest() for w in own],
                        bands=list(hashes), signature=[x.tobytes() for x in signatures])

    return docs.select("id", "part", "text").mapInPandas(
        run, "id long, part int, node binary, bands array<long>, signature binary")


def linked_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the smallest item that the pairs (left, right) connect it with."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[left], root[right])
        step = root.copy()
        np.minimum.at(step, left, low)
        np.minimum.at(step, right, low)
        step = step[step]
        if (step == root).all():
            return root
        root = step


def close_texts(group: pd.DataFrame) -> pd.DataFrame:
    """Connect texts that share a band and whose signatures agree enough: (node, root) per text, not per pair."""
    group = group.sort_values("band")
    band = group["band"].to_numpy()
    signs = np.frombuffer(b"".join(group["signature"]), dtype=np.uint8).reshape(-1, SIGNATURE)
    item, nodes = pd.factorize(group["node"], sort=True)
    left, right, at, step = [], [], np.arange(len(band)), 0
    while len(at):
        step += 1
        at = at[at + step < len(band)]
        at = at[band[at] == band[at + step]]
        for a in range(0, len(at), SLAB):
            i = at[a:a + SLAB]
            i = i[(signs[i] == signs[i + step]).mean(axis=1) >= ALIKE]
            left.append(item[i])
            right.append(item[i + step])
    root = linked_roots(len(nodes), np.concatenate([item[:0], *left]), np.concatenate([item[:0], *right]))
    moved = np.flatnonzero(root != np.arange(len(root)))
    return pd.DataFrame({"node": np.asarray(nodes)[moved], "other": np.asarray(nodes)[root[moved]]})


def shared_grams(grams: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """How many n-grams each two of ``count`` texts share, by products of their incidence matrices."""
    _, gram, uses = np.unique(grams, return_inverse=True, return_counts=True)
    common = uses[gram] > 1
    gram, text = (np.cumsum(uses > 1) - 1)[gram[common]], text[common]
    order = np.argsort(gram, kind="stable")
    gram, text = gram[order], text[order]
    both = np.zeros((count, count))
    width = max(1, CELLS // count)
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        a, b = np.searchsorted(gram, [first, first + width])
        holds = np.zeros((count, min(width, int(gram[-1]) + 1 - first)), dtype=np.float32)
        holds[text[a:b], gram[a:b] - first] = 1
        both += holds @ holds.T
    return both


def similar_texts(group: pd.DataFrame) -> pd.DataFrame:
    """Compare the full n-gram sets of texts of the same cluster.

    Returns one row per text with links: the smallest text it is connected with, and its number
    of links to other documents.  Where a group holds two blocks of a large cluster, only pairs across them count.
    """
    group = group.sort_values(["cluster", "node"])
    nodes, block, copies = (group[c].to_numpy() for c in ("node", "block", "copies"))
    across = group["low"].iloc[0] != group["high"].iloc[0]
    grams, at = word_grams([w.split(b" ") for w in group["words"]])
    text = np.repeat(np.arange(len(nodes)), np.diff([*at, len(grams)]))
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])])
    grams, text = grams[new], text[new]
    cluster = group["cluster"].to_numpy()
    edges = [0, *(np.flatnonzero(cluster[1:] != cluster[:-1]) + 1), len(nodes)]
    out = []
    for a, b in zip(edges, edges[1:]):
        first, last = np.searchsorted(text, [a, b])
        own = text[first:last] - a
        both, size = shared_grams(grams[first:last], own, b - a), np.bincount(own, minlength=b - a)
        alike = both / (size[:, None] + size - both) >= SIMILAR
        np.fill_diagonal(alike, False)
        if across:
            alike &= block[a:b, None] != block[a:b]
        links = alike @ copies[a:b]
        root = linked_roots(b - a, *np.nonzero(alike))
        some = np.flatnonzero(links)
        out.append(pd.DataFrame({"node": nodes[a + some], "other": nodes[a + root[some]], "links": links[some]}))
    return pd.concat(out)


def block_pairs(blocks: Column, own: Column) -> Column:
    """The pairs (low, high) of ``blocks`` blocks that hold block ``own``."""
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: F.struct(
        F.least(own, k).alias("low"), F.greatest(own, k).alias("high")))


def in_tasks(rows: DataFrame, key: str, size: str, limit: int, tasks: int) -> DataFrame:
    """Deal ``rows`` to groups (task, low, high) that bring together each two rows of the same ``key``.

    ``size`` names the column with the size of all rows of the key.  Keys of up to ``limit``
    share one of ``tasks`` tasks; the rows of larger ones are dealt to blocks of about that size,
    and a group gets two blocks.
    """
    blocks = F.ceil(F.col(size) / limit)
    return (rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
            .withColumn("pair", F.explode(block_pairs(blocks, F.col("block"))))
            .select("*", "pair.low", "pair.high", F.when(F.col(size) > limit, F.xxhash64(key))
                    .otherwise(F.pmod(F.xxhash64(key), F.lit(tasks + 1))).alias("task"),
                    (F.col(size) > limit).alias("large")).drop("pair", size))


def joined_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Give linked texts the smallest label among them, until nothing changes.

    Each step also takes over the label of the text that a label names, which halves the
    steps that a long chain of links needs.
    """
    edges = stored(links.union(links.select("other", "node")).toDF("node", "other"), "link-ends")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("label").alias("near")))
        step = labels.join(near, "node", "left").select("node", "label", F.least("label", "near").alias("new"))
        named = step.select(F.col("node").alias("new"), F.col("new").alias("further"))
        step = stored(step.join(named, "new").select("node", F.col("further").alias("label"),
                                                     (F.col("further") != F.col("label")).alias("moved")), "labels")
        labels = step.select("node", "label")
        if step.where("moved").isEmpty():
            return labels


def similar_groups(docs: DataFrame) -> DataFrame:
    """The group of every document: id, part, first (the id and part of its first document), n_links.

    ``docs`` has id, part (a hash of the text) and text (bytes).  Texts of equal words are one
    text; groups are texts connected by links of similarity 0.8 or more.  ``n_links`` counts a
    document's equal copies and all other documents with a similar text.  Documents without
    words are left out.
    """
    ship_package(docs.sparkSession)
    found = stored(sketches(docs), "sketches")
    texts = found.groupBy("node").agg(F.min(F.struct("id", "part")).alias("one"), F.first("bands").alias("bands"),
                                     F.first("signature").alias("signature"), F.count("*").alias("copies"))
    members = texts.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    marked = (members.join(shared, "band").groupBy("node").agg(F.collect_list(F.struct("band", "n")).alias("shared"))
              .join(texts.select("node", "signature"), "node"))
    members = stored(marked.select("node", "signature", F.inline("shared")), "band-members")
    close = stored(in_tasks(members, "band", "n", BLOCK, members.count() // TASK_ROWS).groupBy("task", "low", "high", "large")
                   .applyInPandas(close_texts, "node binary, other binary").distinct(), "close-texts")
    clusters = clustered(close)

    ids = texts.select("node", "one.id", "one.part", "copies").join(clusters, "node")
    words = (docs.select("id", "part", "text").join(ids, ["id", "part"]).dropDuplicates(["node"])
             .select("node", "copies", F.col("label").alias("cluster"), F.pandas_udf(plain_words, "binary")("text").alias("words")))
    words = stored(words, "cluster-texts")
    sizes = words.groupBy("cluster").agg(F.sum(F.length("words") + TEXT_COST).alias("bytes"))
    tasks = (sizes.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES
    alike = stored(in_tasks(words.join(sizes, "cluster"), "cluster", "bytes", CHUNK, tasks).groupBy("task", "low", "high", "large")
                   .applyInPandas(similar_texts, "node binary, other binary, links long"), "similar-texts")
    labels = clustered(alike.where("node != other").select("node", "other").distinct())

    ends = alike.groupBy("node").agg(F.sum("links").alias("links"))
    texts = stored(texts.select("node", "one", "copies").join(labels, "node", "left").join(ends, "node", "left").select(
        "node", "one", F.coalesce("label", "node").alias("label"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "grouped-texts")
    firsts = texts.groupBy("label").agg(F.min("one").alias("first"))
    return found.select("id", "part", "node").join(texts.join(firsts, "label").select("node", "first", "n_links"), "node")


def clustered(links: DataFrame) -> DataFrame:
    """The texts that ``links`` (node, other) name, each with the smallest text it is connected with as label."""
    nodes = links.select("node").union(links.select("other")).distinct()
    return joined_labels(stored(nodes.select("node", F.col("node").alias("label")), "labels"), links)


def plain_words(texts: pd.Series) -> pd.Series:
    return pd.Series([b" ".join(word_list(t)) for t in texts], dtype="object")


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key that is never null: the id, or a hash of the text where it is missing."""
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("id"),
                       F.hash("text").alias("part"), text_bytes().alias("text"))


def similarity_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest id of its group) and n_links.

    Documents without words, null texts included, are groups of their own.  Rows equal in id
    and text are copies of each other.
    """
    rows = keyed(docs)
    groups = similar_groups(rows).select("id", "part", "first.id", "n_links").toDF("id", "part", "class_id", "n_links")
    return (rows.drop("text").join(groups.dropDuplicates(["id", "part"]), ["id", "part"], "left")
            .select("doc_id", F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def without_similar(docs: DataFrame) -> DataFrame:
    """Keep the first document of every group, with all its columns.

    Documents without words stay.  Of rows equal in id and text one stays at most.
    """
    groups = similar_groups(keyed(docs))
    gone = groups.where(F.struct("id", "part") != F.col("first")).select(F.col("id").alias("_id"), F.col("part").alias("_of"))
    words = F.coalesce(F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"), F.lit(False))
    rows = docs.where(words).select(F.struct("*").alias("document")).withColumns({
        "_id": F.coalesce(F.col("document.doc_id").cast("long"), F.xxhash64("document.text")),
        "_of": F.hash("document.text")})
    kept = rows.join(gone, ["_id", "_of"], "left_anti").dropDuplicates(["_id", "_of"]).select("document.*")
    return kept.unionByName(docs.where(~words))
