"""Language identification with a string kernel.

The kernel of two texts is the cosine of the sets of byte n-grams (lengths 1 to 3) that they
contain: a blended spectrum by presence.  Training texts are a bounded sample; some of them
serve as Nystroem landmarks, whose kernel values span the feature space, and a ridge
regression for each language against the rest is solved there.  Tasks score whole texts in
batches: one matrix product with the landmarks, one with the regression weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropwatch.llm.common import in_test_fold, text_bytes
from cropwatch.runtime import ship_package

BUCKETS = 1 << 15      # n-grams are hashed to this many presence bits
BATCH = 256            # texts in one matrix product
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if b < 0x41 or 0x5A < b < 0x61 or 0x7A < b < 0x80 else b
              for b in range(256))
UNKNOWN = "und"
# Least kernel value with the nearest landmark for a text in a learned language.  Of 10,000 labelled
# texts those with SHORT n-grams or more had at least 0.32, shorter ones 0.13; encoded data and random
# letters had at most 0.27.
FAMILIAR, FAMILIAR_SHORT = 0.29, 0.1
SHORT = 64


def presence(texts: list[bytes]) -> np.ndarray:
    """One row of presence bits for each text; digits and punctuation count as spaces."""
    bits = np.zeros((len(texts), BUCKETS), dtype=np.uint8)
    for row, text in zip(bits, texts):
        code = b = np.frombuffer(text.translate(LOWER), dtype=np.uint8).astype(np.uint32)
        for n in (1, 2, 3):
            if n > 1:
                code = (code[:-1] << np.uint32(8)) | b[n - 1:]
            row[((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(17)] = 1
    return bits


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray    # (BUCKETS, landmarks), each column of unit length
    weights: np.ndarray      # (landmarks, languages)

    def scores(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each text by language, and whether it is like any learned text at all."""
        bits = presence(texts)
        near = kernel(bits, self.landmarks)
        least = np.where(bits.sum(axis=1) < SHORT, FAMILIAR_SHORT, FAMILIAR)
        return near @ self.weights, near.max(axis=1) >= least


def kernel(bits: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    x = bits.astype(np.float32)
    return (x @ landmarks) / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))


def fit(bits: np.ndarray, labels: list[str], n_landmarks: int, ridge: float) -> LanguageModel:
    """Solve one-versus-rest ridge regressions in the span of evenly chosen landmarks."""
    languages = sorted(set(labels))
    own = np.argsort(np.array(labels), kind="stable")
    chosen = own[np.unique(np.linspace(0, len(own) - 1, min(n_landmarks, len(own))).astype(int))]
    marks = bits[chosen].astype(np.float32).T
    marks /= np.sqrt(np.maximum(marks.sum(axis=0), 1))
    values, vectors = np.linalg.eigh(kernel(bits[chosen], marks).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    span = vectors[:, keep] / np.sqrt(values[keep])
    features = kernel(bits, marks) @ span
    truth = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    balance = (1 / (truth > 0).sum(axis=0))[np.argmax(truth, axis=1)][:, None]
    gram = features.T @ (features * balance) + ridge * np.eye(features.shape[1])
    return LanguageModel(languages, marks, (span @ np.linalg.solve(gram, features.T @ (truth * balance)))
                         .astype(np.float32))


def train_language_model(docs: DataFrame, per_language: int = 300, n_landmarks: int = 96,
                         ridge: float = 1e-3) -> LanguageModel | None:
    """Learn from about ``per_language`` labelled texts of each language, at most twice that.

    Texts of the test fold and without letters or a language are left out; ids pick the
    sample.  Only presence bits (4 KiB a text) reach the driver.  None if nothing is labelled.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col("lang").isNotNull() & ~in_test_fold(F.col("doc_id")) & has_letter())
    counts = known.groupBy("lang").count().toPandas()
    if not len(counts):
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.itertuples(index=False) for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([np.packbits(presence([t])[0]).tobytes() for t in batch])

    sample = (known.where(draw < share[F.col("lang")]).select("lang", draw.alias("draw"), text_bytes().alias("text"))
              .select("lang", "draw", packed("text").alias("bits"))
              .orderBy("draw", "lang", "bits").limit(2 * per_language * len(counts)).toPandas())
    if not len(sample):
        return None
    bits = np.unpackbits(np.stack([np.frombuffer(b, dtype=np.uint8) for b in sample["bits"]]), axis=1)
    return fit(bits, sample["lang"].tolist(), n_landmarks, ridge)


def has_letter(name: str = "text"):
    return F.coalesce(F.col(name).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_familiar`` from the text alone.

    Every text with a letter gets the learned language that it is most like; it is familiar if it
    is like any learned text at all, which encoded data and unknown languages are not.  Null texts
    and texts without a letter, or all texts without a model, get ``und``, 0 and false.
    All input columns are kept; inputs with these three names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, familiar boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            texts, names, scores, known = batch.tolist(), [], [], []
            for a in range(0, len(texts), BATCH):
                s, familiar = model.scores(texts[a:a + BATCH])
                names += [model.languages[k] for k in s.argmax(axis=1)]
                scores += np.clip((s.max(axis=1) + 1) / 2, 0, 1).tolist()
                known += familiar.tolist()
            yield pd.DataFrame({"lang": names, "score": scores, "familiar": known})

    rows = docs.drop("lang_pred", "lang_score", "lang_familiar")
    if model is None:
        return rows.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0), "lang_familiar": F.lit(False)})
    read = has_letter()
    return (rows.withColumn("_found", identify(text_bytes()))
            .withColumns({"lang_pred": F.when(read, F.col("_found.lang")).otherwise(UNKNOWN),
                          "lang_score": F.when(read, F.col("_found.score")).otherwise(0.0),
                          "lang_familiar": read & F.col("_found.familiar")}).drop("_found"))


def language_report(docs: DataFrame) -> DataFrame:
    """One row per document: test fold, predicted language and score."""
    found = identify_languages(docs.select("doc_id", "text"), train_language_model(docs))
    return found.select("doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "lang_pred",
                        F.col("lang_score").cast("double").alias("score"))
