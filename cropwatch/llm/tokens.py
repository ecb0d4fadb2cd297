"""Byte-pair encoding of whole texts by tree reduction, and decoding.

A text is halved until its parts are short, the parts are encoded, and neighbours are joined
up the tree.  Joining encodes only a window around the border anew.  The window grows to both
sides until it reaches a place where a match of the split pattern ends whatever surrounds it.
Merges never cross such a place, so the tokens outside of the window are proven to stay.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropwatch.runtime import ship_package

# The pattern that vocabularies of this kind split texts with before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Matches hold letters, digits, other signs or white space, and white space comes first only.  So
# one ends wherever the kind changes, but for white space before others and letters after "'".
ENDS = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])")
PART = 4096    # characters of a text, or tokens, worked on without halving
WINDOW = 32    # characters on each side that a window starts with


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines with a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes and decodes single texts with the tokens in ``ranks``; every byte must be one."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.short_text, self.short_ids = merges.encode_ordinary, merges.decode_bytes

    def encode(self, text: str) -> list[int]:
        """Token ids of the text; strings of special tokens are ordinary text."""
        if len(text) <= PART:
            return self.short_text(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Token ids of two neighbouring texts as one, from the ids of each."""
        before, after = left[last_end(left):], right[:first_end(right)]
        kept = len(left_ids) - len(self.short_text(before))
        return left_ids[:kept] + self.short_text(before + after) + right_ids[len(self.short_text(after)):]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of all tokens, put together up the tree."""
        if len(ids) <= PART:
            return self.short_ids(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def last_end(text: str) -> int:
    """The last place inside ``text`` where a match ends in any case, or 0."""
    size = WINDOW
    while True:
        start = max(len(text) - size, 0)
        places = [m.start() for m in ENDS.finditer(text[start:])]
        if places or not start:
            return start + places[-1] if places else 0
        size *= 2


def first_end(text: str) -> int:
    """The first place inside ``text`` where a match ends in any case, or its length."""
    size = WINDOW
    while True:
        place = ENDS.search(text[:size])
        if place or size >= len(text):
            return place.start() if place else len(text)
        size *= 2


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary at ``path`` for all tasks; its size doesn't depend on the texts."""
    ship_package(spark)
    return spark.sparkContext.broadcast(read_ranks(path))


def with_token_ids(docs: DataFrame, ranks: Broadcast, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Add the token ids of whole texts, as little-endian unsigned 32-bit numbers in one binary value.

    Null and empty texts have none.  A column named like ``out`` is replaced, all others stay.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(ranks.value)
        for texts in batches:
            yield pd.Series([np.array(encoder.encode(t or ""), dtype="<u4").tobytes() for t in texts], dtype=object)

    return docs.withColumn(out, ids(F.col(text)))


def with_decoded(docs: DataFrame, ranks: Broadcast, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that token ids of :func:`with_token_ids` stand for; null ids stand for none."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(ranks.value)
        for rows in batches:
            yield pd.Series([encoder.decode(np.frombuffer(r or b"", dtype="<u4").tolist()) for r in rows], dtype=object)

    return docs.withColumn(out, decoded(F.col(ids)))


def token_report(docs: DataFrame, path: str) -> DataFrame:
    """Per document, the number of its tokens and digests of their ids and of the decoded bytes."""
    ranks = share_ranks(docs.sparkSession, path)
    found = with_decoded(with_token_ids(docs.select("doc_id", "text"), ranks), ranks)
    return found.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
