"""Remove every byte passage that occurs more than once in the corpus.

Prefix-free parsing: a rolling hash over the bytes triggers phrase ends, so equal passages
are cut into equal phrases wherever they stand.  Every possible start of a passage belongs
to the phrase whose trigger, the smallest hash ahead of it, it shares.  The dictionary of
distinct phrases with the text around them is far smaller than highly repetitive text, and
counting a phrase's suffixes once for all its copies gives the repeats that neighbours in
the order of all corpus suffixes would show: phrases seen in one form only are settled by
their count, and only phrases with several forms are opened into their single suffixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwatch.llm.common import chunks, stored, text_bytes
from cropwatch.runtime import ship_package

PASSAGE = 400          # bytes of a passage
AHEAD = 224            # starts ahead among which the smallest hash is the trigger
GRAM = 16              # bytes under the rolling hash
RUN = 16               # passages of an opened phrase that are compared together
CHUNK = 1 << 20        # bytes handled at once; longer texts are cut into overlapping pieces
PLACE_BITS = 22
PHRASE = ["first", "last", "trigger", "core", "whole"]
KEY = ["id", "part"]
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class RollingHash:
    """Hashes of any stretch of a byte string, from running sums modulo 2**64."""

    _powers: np.ndarray | None = None

    def __init__(self, data: np.ndarray):
        if RollingHash._powers is None or len(RollingHash._powers) <= len(data):
            n = max(2 * CHUNK, len(data)) + 1
            inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
            ones = np.ones(1, dtype=np.uint64)
            RollingHash._powers = np.concatenate([ones, np.cumprod(np.full(n, BASE))])
            RollingHash._inverse = np.concatenate([ones, np.cumprod(np.full(n, inverse))])
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * self._powers[:len(data)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self._inverse[start])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, from running minima of whole blocks."""
    n = len(x) - width + 1
    blocks = np.pad(x, (0, -len(x) % width), constant_values=np.iinfo(x.dtype).max).reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def pieces(texts: list[bytes]) -> list[tuple[int, int, int]]:
    """(text, begin, end) of overlapping pieces in which every passage lies whole."""
    return [(i, a, min(len(t), a + CHUNK + PASSAGE - 1)) for i, t in enumerate(texts)
            for a in range(0, len(t) - PASSAGE + 1, CHUNK)]


def parse(texts: list[bytes]) -> pd.DataFrame:
    """Phrases of the texts: text, first and last passage start, hash of the core and of the whole.

    All passages of a phrase hold its core; the whole is all the text that they cover.
    """
    cut, out = pieces(texts), []
    for a, b in chunks([end - begin for _, begin, end in cut], CHUNK):
        own = cut[a:b]
        data = np.frombuffer(b"".join(texts[i][begin:end] for i, begin, end in own), dtype=np.uint8)
        sizes = np.array([end - begin for _, begin, end in own])
        at = np.cumsum(sizes) - sizes
        hashes = RollingHash(data)
        grams = np.arange(len(data) - GRAM + 1)
        low = np.uint64((1 << PLACE_BITS) - 1)
        order = (hashes.of(grams, grams + GRAM) & ~low) | (low - grams.astype(np.uint64))
        trigger = (low - (sliding_min(order, AHEAD) & low)).astype(np.int64)
        starts = np.repeat(at - np.cumsum(sizes - PASSAGE + 1) + (sizes - PASSAGE + 1), sizes - PASSAGE + 1)
        starts = starts + np.arange(len(starts))
        turn = np.flatnonzero(np.diff(trigger[starts])) + 1
        first, last = starts[np.concatenate([[0], turn])], starts[np.concatenate([turn - 1, [len(starts) - 1]])]
        t = trigger[first]
        core = hashes.of(t, t + PASSAGE - AHEAD + 1)
        shape = ((t - first) * AHEAD + (last - first)).astype(np.uint64)
        whole = mixed(hashes.of(first, last + PASSAGE) + shape)
        piece = np.searchsorted(at, first, side="right") - 1
        shift = np.array([begin for _, begin, _ in own])[piece] - at[piece]
        out.append(pd.DataFrame({"text": np.array([i for i, _, _ in own])[piece], "first": first + shift,
                                 "last": last + shift, "trigger": t + shift, "core": core.view(np.int64),
                                 "whole": whole.view(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({c: [] for c in ("text", *PHRASE)})


def phrases(docs: DataFrame) -> DataFrame:
    """All phrases of all documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = parse(batch["text"].tolist())
            of = found.pop("text").to_numpy(dtype=np.int64)
            yield pd.concat([batch[KEY].iloc[of].reset_index(drop=True), found[PHRASE].reset_index(drop=True)], axis=1)

    return docs.select(*KEY, "text").mapInPandas(
        run, "id long, part int, first int, last int, trigger int, core long, whole long")


def open_phrases(docs: DataFrame, opened: DataFrame) -> DataFrame:
    """Cut phrases into runs of passages at fixed distances from their triggers.

    All passages of a run hold its core of PASSAGE - RUN + 1 bytes; the few bytes around the
    core that only some of them hold are kept as they are.
    """
    core = PASSAGE - RUN + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for id_, part, text, spans in batch.itertuples(index=False):
                for first, last, trigger in np.asarray(spans).reshape(-1, 3).tolist():
                    for k in range((trigger - last) // RUN, (trigger - first) // RUN + 1):
                        at = trigger - k * RUN
                        low, high = max(first, at - RUN + 1), min(last, at)
                        digest = hashlib.blake2b(text[at:at + core], digest_size=8).digest()
                        rows.append((id_, part, at, low, high, int.from_bytes(digest, "little", signed=True),
                                     text[low:at], text[at + core:high + PASSAGE]))
            yield pd.DataFrame(rows, columns=[*KEY, "at", "low", "high", "core", "before", "behind"])

    lists = opened.groupBy(*KEY).agg(F.flatten(F.collect_list(F.array("first", "last", "trigger"))).alias("spans"))
    return docs.select(*KEY, "text").join(lists, KEY).select(*KEY, "text", "spans").mapInPandas(
        run, "id long, part int, at int, low int, high int, core long, before binary, behind binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges (id, part, start, end) that cover every repeated passage."""
    found = stored(phrases(docs), "phrases")
    forms = found.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") == F.max("whole")).alias("alike"))
    forms = stored(forms.where("n > 1").drop("n"), "repeated-cores")     # a plain table, so a hot core's join is split
    found = stored(found.join(forms, "core"), "repeated-phrases")
    several = (found.where(~F.col("alike")).groupBy("core", "whole")
               .agg(F.count("*").alias("n"), F.min(F.struct(*KEY, "first", "last", "trigger")).alias("one")))
    copies = several.where("n > 1").select("core", "whole")
    settled = found.where("alike").select(*KEY, "first", "last").union(
        found.where(~F.col("alike")).join(copies, ["core", "whole"], "left_semi").select(*KEY, "first", "last"))

    runs = stored(open_phrases(docs, several.select("one.*")), "passage-runs")
    around = F.struct(F.col("at") - F.col("low"), F.col("at") - F.col("high"), "before", "behind")
    forms = runs.groupBy("core").agg(F.count("*").alias("n"), (F.min(around) == F.max(around)).alias("alike"))
    runs = runs.join(forms.where("n > 1"), "core")
    start, size = F.col("start"), F.col("at") - F.col("start")
    single = (runs.where(~F.col("alike")).withColumn("start", F.explode(F.sequence("low", "high")))
              .select(*KEY, "start", F.xxhash64("core", size, F.substring("before", start - F.col("low") + 1, size),
                                                F.substring("behind", F.lit(1), RUN - 1 - size)).alias("passage")))
    single = stored(single, "passages")
    twice = single.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage")
    alone = single.join(twice, "passage", "left_semi").select(*KEY, start.alias("first"), start.alias("last"))
    return (settled.union(runs.where("alike").select(*KEY, "low", "high")).union(alone)
            .select(*KEY, F.col("first").alias("start"), (F.col("last") + PASSAGE).alias("end")))


def cut_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int]:
    """The text without the given ranges, and how many separate ranges that were."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    begin, end = starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]
    edges = zip([0, *end.tolist()], [*begin.tolist(), len(text)])
    return b"".join(text[a:b] for a, b in edges), len(begin)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document's bytes without those inside any 400-byte string that occurs twice.

    Returns doc_id, n_bytes, n_removed, n_spans and kept (binary).  Every occurrence goes,
    the first too; overlapping ones count, and no passage crosses documents.  Null texts are
    empty; texts under 400 bytes stay whole.  Rows equal in id and text repeat each other.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).cast("long").alias("id"), F.hash("text").alias("part"),
                       text_bytes().alias("text"))
    spans = repeated_spans(rows).groupBy(*KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.pandas_udf("n_spans long, kept binary")
    def keep(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = [(t, 0) if a is None else cut_spans(t, np.asarray(a), np.asarray(b)) for t, a, b in zip(texts, starts, ends)]
        return pd.DataFrame({"n_spans": [n for _, n in out], "kept": [t for t, _ in out]})

    cut = rows.join(spans, KEY, "left").withColumn("_cut", keep("text", "spans.start", "spans.end"))
    size = F.octet_length("text").cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("_cut.kept")).alias("n_removed"),
                      "_cut.n_spans", "_cut.kept")


def passage_report(docs: DataFrame) -> DataFrame:
    """One row per document: bytes, removed bytes, removed ranges and a digest of what is kept."""
    return without_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                                  F.sha2("kept", 256).alias("kept_sha256"))
