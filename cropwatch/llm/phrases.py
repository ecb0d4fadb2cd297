"""Phrases whose words belong together, found from sorted streams of phrase counts.

Every phrase is counted once per language; longer ones only where the phrases inside them are
frequent.  The counts then meet in two orders only: sorted by
all words but the last (prefix order) and by all words but the first (suffix order).  Merging
both streams with that of the shorter phrases tells how often the parts on the left and on the
right occur, and which shorter phrases live on in longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cropwatch.llm.common import chunks, stored, text_bytes
from cropwatch.runtime import ship_package

# A-Z to lower case, tabs to spaces, and signs that no phrase goes across to line breaks.
PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if b == 9 else 10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
CHUNK = 1 << 20                  # bytes of text whose phrases a task counts at once
BITMAP_BITS = 27                 # log2 of the bits that mark frequent phrases: 16 MB in every task, at any input size
PARTS = 64                       # parts of a language that are ranked by themselves first
EXACT = "decimal(38,0)"          # holds products of three counts


def may_be_frequent(words: pa.Array, at: np.ndarray, size: int, frequent: np.ndarray) -> np.ndarray:
    """For each place in the text, if the phrases of ``size`` words there and one word on are both in the bitmap."""
    hashes = np.fromiter((xxh64_intdigest(w, 42) for w in words.to_pylist()), np.uint64, len(words))[at]
    mixed = hashes
    for k in range(1, size):
        mixed = (mixed[:-1] >> np.uint64(1)) ^ hashes[k:]
    places = mixed >> np.uint64(64 - BITMAP_BITS)
    found = np.zeros(len(at) + 1, bool)
    found[:len(places)] = frequent[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1
    return found[:-1] & found[1:]


def sorted_counts(texts: list[bytes], sizes: range, frequent: np.ndarray | None = None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """The phrases of each size in some texts and how often they occur; for size 0, how many words there are.

    ``frequent`` is a bitmap of phrases one word shorter than the first size; phrases with a part
    outside it are left out.
    """
    words = pa.array(b"\n".join(texts).translate(PLAIN).replace(b"\n", b" \n ").split(b" "), pa.binary())
    words = words.filter(pc.not_equal(words, b"")).dictionary_encode()
    known, at = words.dictionary, words.indices.to_numpy().astype(np.int64)
    at = np.where(at == known.index(b"\n").as_py(), -1, at)
    if 0 in sizes:
        yield 0, pa.array([b""]), np.array([(at >= 0).sum()])
    phrases, ids = known, at          # ids: the phrase that starts at each word, or -1
    if frequent is not None and len(at):
        ids = np.where(may_be_frequent(known, at, sizes.start - 1, frequent), at, -1)
    for size in range(1, sizes.stop):
        if size > 1:
            ids, last = ids[:-1], at[size - 1:]
            ids = np.where((ids >= 0) & (last >= 0), ids * len(known) + last, -1)
            pairs, ids = np.unique(ids, return_inverse=True)
            if len(pairs) and pairs[0] < 0:
                pairs, ids = pairs[1:], ids - 1
            phrases = pc.binary_join_element_wise(phrases.take(pa.array(pairs // len(known))),
                                                  known.take(pa.array(pairs % len(known))), b" ")
        if size in sizes:
            times = np.bincount(ids[ids >= 0], minlength=len(phrases))
            yield size, phrases.filter(pa.array(times > 0)), times[times > 0]


def phrase_bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap of 2**BITMAP_BITS places with one set for each phrase, whatever their number."""
    mixed = F.aggregate(F.split("phrase", " "), F.lit(0).cast("long"),
                        lambda h, w: F.shiftrightunsigned(h, 1).bitwiseXOR(F.xxhash64(w)))
    place = F.shiftrightunsigned(mixed, 64 - BITMAP_BITS)
    part = 8 * 4096                   # bits in one bitmap of Spark's
    parts = (phrases.select(F.floor(place / part).alias("part"), (place % part).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    whole = np.zeros((2 ** BITMAP_BITS // part, part // 8), np.uint8)
    for row in parts.toLocalIterator():
        whole[row.part] = np.frombuffer(row.bits, np.uint8)
    return whole.reshape(-1)


def counted(docs: DataFrame, sizes: range, least: int, shorter: DataFrame | None = None) -> DataFrame:
    """How often the phrases of some sizes occur per language, if at least ``least`` times; size 0 counts all words.

    Tasks count the phrases of some texts before any are shuffled.  A phrase is as rare as its
    rarest part, so with ``shorter``, the frequent phrases one word shorter than the first size,
    most rare ones are never shuffled.
    """
    ship_package(docs.sparkSession)
    bitmap = None if shorter is None else docs.sparkSession.sparkContext.broadcast(phrase_bitmap(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = bitmap and bitmap.value
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch.filter(pc.equal(batch["lang"], lang))["text"].to_pylist()
                for start, end in chunks([len(t) for t in texts], CHUNK):
                    for size, phrases, times in sorted_counts(texts[start:end], sizes, frequent):
                        yield pa.record_batch({"lang": pa.repeat(lang, len(times)), "size": pa.repeat(pa.scalar(size, pa.int32()), len(times)),
                                               "phrase": phrases.cast(pa.string()), "a": pa.array(times, pa.int64())})

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_bytes().alias("text"))
    found = texts.mapInArrow(count, "lang string, size int, phrase string, a long")
    # Most phrases are rare, so adding up once more before the shuffle would only cost time.
    return stored(found.repartition("lang", "size", "phrase").groupBy("lang", "size", "phrase").agg(F.sum("a").alias("a"))
                  .where((F.col("a") >= least) | (F.col("size") == 0)), "frequent-phrases")


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times in their language, and how often.

    ``n``, the number of all words of the language, comes with every row.
    """
    last = counted(docs, range(3), least)
    counts = last
    for size in range(3, longest + 1):
        last = counted(docs, range(size, size + 1), least, last.where(F.col("size") == size - 1))
        counts = counts.unionByName(last)
    return counts.where("size > 0").join(counts.where("size = 0").select("lang", F.col("a").alias("n")), "lang")


def with_parts(longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases with the counts of all their beginnings and ends, from those of phrases a word shorter.

    ``lefts`` holds the counts of the first 1, 2, ... words, ``rights`` those of the last.
    """
    known = shorter.select("lang", "phrase", "a", "lefts", "rights")
    head, tail = (known.toDF("lang", f"_{c}", f"_{c}_a", f"_{c}_lefts", f"_{c}_rights") for c in ("head", "tail"))
    return (longer.withColumn("_head", F.regexp_replace("phrase", r" [^ ]*$", ""))
            .withColumn("_tail", F.regexp_replace("phrase", r"^[^ ]* ", ""))
            .join(head.drop("_head_rights").hint("merge"), ["lang", "_head"])
            .join(tail.drop("_tail_lefts").hint("merge"), ["lang", "_tail"])
            .select(*longer.columns, "_head", "_tail", "_head_a", "_tail_a",
                    F.concat("_head_lefts", F.array("_head_a")).alias("lefts"),
                    F.concat("_tail_rights", F.array("_tail_a")).alias("rights")))


def weakest_cut(a: Column, lefts: Column, rights: Column, size: int) -> Column:
    """The cut after k words with the lowest floor(1000000 * a * a / (l * r)), the smallest k on ties."""
    def cut(k: int) -> Column:
        left, right = lefts[k - 1].cast("decimal(19,0)"), rights[size - k - 1].cast("decimal(19,0)")
        squared = (a.cast("decimal(15,0)") * a.cast("decimal(15,0)") * F.lit(1_000_000).cast("decimal(7,0)")).cast(EXACT)
        score = F.call_function("div", squared, (left * right).cast(EXACT))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), lefts[k - 1].alias("l"), rights[size - k - 1].alias("r"))

    return F.array_min(F.array(*[cut(k) for k in range(1, size)]))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, kept: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how closely their words belong together.

    ``docs`` has text and lang; null texts are empty and a null lang counts as 'und'.  A phrase is
    left out if a longer one around it occurs at least ``kept`` % as often.
    """
    counts = count_phrases(docs, longest, least)
    none = F.array().cast("array<bigint>")
    shorter = counts.where("size = 1").select("*", none.alias("lefts"), none.alias("rights"))
    scored, covered = [], []
    for size in range(2, longest + 1):
        phrases = stored(with_parts(counts.where(F.col("size") == size), shorter), "phrase-parts")
        scored.append(phrases.select("lang", "phrase", "a", "n", weakest_cut(F.col("a"), F.col("lefts"), F.col("rights"), size).alias("cut")))
        covered += [phrases.where(F.col("a") * 100 >= F.col(f"{part}_a") * kept).select("lang", F.col(part).alias("phrase"))
                    for part in ("_head", "_tail")]
        shorter = phrases
    every, inside = scored[0], covered[0]
    for more in scored[1:]:
        every = every.unionByName(more)
    for more in covered[1:]:
        inside = inside.unionByName(more)
    left = every.join(inside.distinct().hint("merge"), ["lang", "phrase"], "left_anti")
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task sorts all phrases of a common language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = left.withColumn("_place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("_place") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
