"""Score documents for toxicity with a recurrent network over all overlapping windows.

The network learns on the driver from a bounded sample of labelled documents: tasks send
only the most telling window of each and an ordinary one.  Every whole text is then scored
window by window, half a window apart, and its highest window counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwatch.llm.common import chunks, in_test_fold, stored, text_bytes, word_list
from cropwatch.llm.recurrent import LENGTH, Network
from cropwatch.runtime import ship_package

STEP = LENGTH // 2
KNOWN_WORDS = 4096       # words with an embedding of their own
CERTAIN = 3.0            # standard errors by which a known word's log-odds must differ from 0
WORD_BYTES = 48          # longer words, such as text without spaces, are cut into pieces
# As many bytes as fit without cutting a UTF-8 character, or what is left.
PIECE = re.compile(rb"(?s).{%d,%d}(?![\x80-\xBF])|.{1,%d}" % (WORD_BYTES - 3, WORD_BYTES, WORD_BYTES))
CHUNK = 8 << 20          # bytes of text scored at once


def short_words(text: bytes) -> list[bytes]:
    """The words of a text, long ones as consecutive pieces."""
    words = word_list(text)
    if len(max(words, key=len, default=b"")) <= WORD_BYTES:
        return words
    return [piece for w in words for piece in PIECE.findall(w)]


def window_rows(counts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all windows of texts laid end to end, ``total`` as padding; windows a text.

    Windows start every STEP words; the last one reaches the end.  A text without words has none.
    """
    n = np.where(counts > 0, np.maximum(-(-(counts - LENGTH) // STEP), 0) + 1, 0)
    begin, at = np.cumsum(counts) - counts, np.cumsum(n) - n
    start = np.repeat(begin - at * STEP, n) + np.arange(int(n.sum())) * STEP
    rows = start[:, None] + np.arange(LENGTH)
    return np.where(rows < np.repeat(begin + counts, n)[:, None], rows, total), n


def text_logits(network: Network, texts: list[bytes]) -> np.ndarray:
    """The highest window of each text; -inf for texts without words."""
    out = np.full(len(texts), -np.inf)
    for a, b in chunks([len(t) for t in texts], CHUNK):
        lists = [short_words(t) for t in texts[a:b]]
        counts = np.array([len(x) for x in lists])
        if not counts.sum():
            continue
        index: dict[bytes, int] = {}
        ids = np.array([index.setdefault(w, len(index)) for x in lists for w in x] + [0], dtype=np.int32)
        ids[-1] = len(index)
        rows, n = window_rows(counts, len(ids) - 1)
        logits = network.logits(list(index), ids[rows])
        some = n > 0
        out[a:b][some] = np.maximum.reduceat(logits, (np.cumsum(n) - n)[some])
    return out


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` labelled documents of each class outside the test fold, at most twice that."""
    known = (labels.where(F.col("toxic").isin(0, 1) & ~in_test_fold(F.col("doc_id")) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    counts = known.groupBy("toxic").count().toPandas()
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.lit(0.0)
    for toxic, n in counts.itertuples(index=False):
        share = F.when(F.col("toxic") == int(toxic), min(1.0, most / n)).otherwise(share)
    chosen = known.where(draw < share).orderBy("doc_id").limit(4 * most)
    return stored(docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id")
                  .repartition(8, "doc_id"), "toxic-sample")


def word_odds(sample: DataFrame) -> dict[bytes, float]:
    """Log-odds of the words that tell the classes apart beyond chance, from documents that hold them."""
    @F.pandas_udf("array<binary>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(short_words(t))) for t in texts])

    totals = sample.groupBy().agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    toxic, clean = totals["t"] or 0, totals["n"] - (totals["t"] or 0)
    t, c = F.col("t") + 0.5, F.col("n") - F.col("t") + 0.5
    odds = F.log(t / (toxic + 1)) - F.log(c / (clean + 1))
    best = (sample.select("toxic", F.explode(words("text")).alias("word")).groupBy("word")
            .agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
            .withColumn("odds", odds).withColumn("errors", F.abs("odds") / F.sqrt(1 / t + 1 / c))
            .where(F.col("errors") >= CERTAIN).orderBy(F.desc("errors"), "word").limit(KNOWN_WORDS).toPandas())
    return {bytes(w): float(o) for w, o in zip(best["word"], best["odds"])}


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most: int = 1500) -> Network | None:
    """Fit the network and the level at which a document counts as toxic.

    None if the labels do not show both classes.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, most)
    if sample.select("toxic").distinct().count() < 2:
        return None
    odds = word_odds(sample)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, toxic in batch[["doc_id", "text", "toxic"]].itertuples(index=False):
                words = short_words(text)
                weight = np.cumsum([0.0] + [max(odds.get(w, 0.0), 0.0) for w in words])
                starts = np.arange(0, max(len(words) - LENGTH, 0) + 1, STEP // 2)
                sums = weight[np.minimum(starts + LENGTH, len(words))] - weight[starts]
                for s in {int(starts[sums.argmax()])} | ({int(starts[doc_id % len(starts)])} if not toxic else set()):
                    if words:
                        rows.append((doc_id, s, toxic, words[s:s + LENGTH]))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "toxic", "words"])

    windows = (sample.mapInPandas(pick, "doc_id long, start long, toxic int, words array<binary>")
               .toPandas().sort_values(["doc_id", "start"]))
    network = Network(odds)
    network.train([[bytes(w) for w in x] for x in windows["words"]], windows["toxic"].to_numpy(dtype=np.float32))
    scored = with_logits(sample, network).select("toxic", "_logit").where("_logit is not null").toPandas()
    network.shift = best_cut(scored["_logit"].to_numpy(), scored["toxic"].to_numpy())
    return network


def best_cut(logits: np.ndarray, truth: np.ndarray) -> float:
    """The middle of the gap between scores that gives the best mean accuracy of both classes."""
    order = np.argsort(logits, kind="stable")
    x, t = logits[order], truth[order]
    right = np.cumsum(t == 0) / max((t == 0).sum(), 1) - np.cumsum(t == 1) / max((t == 1).sum(), 1)
    k = int(right.argmax())
    return float((x[k] + x[min(k + 1, len(x) - 1)]) / 2)


def with_logits(docs: DataFrame, network: Network) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def logit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = text_logits(shared.value, batch.tolist())
            yield pd.Series(np.where(np.isfinite(found), found - shared.value.shift, np.nan))

    return docs.withColumn("_logit", F.nanvl(logit("text"), F.lit(None).cast("double")))


def score_toxicity(docs: DataFrame, network: Network | None) -> DataFrame:
    """doc_id and score, 0 to 1: how likely the document is toxic.

    Texts without words, null included, score 0, and so does everything without a model.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", text_bytes().alias("text"))
    if network is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"))
    return with_logits(rows, network).select("doc_id", F.coalesce(1 / (1 + F.exp(-F.col("_logit"))), F.lit(0.0)).alias("score"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: test fold, score and the class it means."""
    found = score_toxicity(docs, train_toxicity_model(docs, labels))
    return found.select("doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
