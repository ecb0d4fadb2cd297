"""Delete runs of words that an earlier document, or an earlier part of the same, has too.

Winnowing over word hashes.  Every run of ``min_words`` words is a window, and the smallest
hash of a few consecutive words in it is its fingerprint.  Neighbouring windows mostly share
theirs, so a text is a row of stretches with one fingerprint each, about one for 20 words.
Equal windows have equal fingerprints, so joining the stretches by fingerprint finds every
repeated run.  Stretches that are equal from their first word to their last match as a whole.
Different ones with the same fingerprint hold the ends of runs; only there are windows compared
one by one, which extends each match to its first and last word, wherever lines begin and end.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropwatch.llm.common import stored

SHINGLE = 8            # consecutive words that are hashed together for fingerprints


def bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body's own functions use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def positions(last: Column) -> Column:
    """1 to ``last``, or nothing."""
    return F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))


def word_hashes() -> Column:
    return F.transform(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"\S+"), F.lit(0)), lambda w: F.xxhash64(w))


def sliding(values: Column, width: int, combine, body, span: int = 1) -> Column:
    """``body`` of the values, each combined with the ``width`` - 1 after it, by doubling the span combined."""
    if span == width:
        return body(values)
    more = min(span, width - span)
    return bound(F.zip_with(values, F.slice(values, more + 1, F.size(values)), combine),
                 lambda v: sliding(v, width, combine, body, span + more))


def stretches(min_words: int) -> Column:
    """Runs of windows with one fingerprint: its hash, the first window, their number and a hash of all their words."""
    size = min(SHINGLE, min_words)

    def runs(words: Column, marks: Column) -> Column:
        count = F.size(words) - min_words + 1
        firsts = F.filter(positions(count), lambda i: (i == 1) | (F.get(marks, i - 1) != F.get(marks, i - 2)))

        def stretch(i: Column, following: Column) -> Column:
            windows = F.coalesce(following, count + 1) - i
            return F.struct(F.get(marks, i - 1).alias("mark"), (i - 1).alias("first"), windows.alias("windows"),
                            F.xxhash64(F.slice(words, i, windows + min_words - 1)).alias("span"))
        return bound(firsts, lambda f: F.zip_with(f, F.slice(f, 2, F.size(f)), stretch))

    return bound(word_hashes(), lambda words: sliding(
        words, size, lambda a, b: F.xxhash64(a, b),
        lambda shingles: sliding(shingles, min_words - size + 1, lambda a, b: F.least(a, b), lambda marks: runs(words, marks))))


def windows_of(min_words: int) -> Column:
    """First word and hash of each window in the stretches ``_open``."""
    return bound(word_hashes(), lambda words: F.flatten(F.transform("_open", lambda s: F.transform(
        F.sequence(s["first"], s["first"] + s["windows"] - 1),
        lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(words, at + 1, min_words)).alias("window"))))))


def later(first: str, min_words: int) -> Column:
    """If a place comes after ``_from``, the earliest equal one, without sharing words with it."""
    other = F.struct("doc_id", "_text") != F.struct("_from.doc_id", "_from._text")
    return other | (F.col(first) >= F.col(f"_from.{first}") + min_words)


def repeated_words(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of words to delete: _key (hash of id and text) and cuts, each from ``first`` up to before ``end``."""
    size = min(SHINGLE, min_words)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("_text"))
    found = stored(rows.select("doc_id", "_text", F.inline(stretches(min_words))), "fingerprints")
    place = F.struct("doc_id", "_text", "first")
    equal = stored(found.groupBy("mark", "span", "windows").agg(F.count("*").alias("_n"), F.min(place).alias("_from")),
                   "distinct-stretches")
    # All but the earliest of equal stretches repeat it as a whole, unless they share words with it.
    more = stored(found.join(equal.where("_n > 1"), ["mark", "span", "windows"]).where(place != F.col("_from"))
                  .select("doc_id", "_text", "first", "windows", later("first", min_words).alias("_whole")), "equal-stretches")
    whole = more.where("_whole").select("doc_id", "_text", "first", (F.col("first") + F.col("windows")).alias("_last"))

    # Different stretches with one fingerprint may share some windows.  Those with more windows than
    # one place of the fingerprint can serve hold it several times, so they may repeat themselves.
    mixed = (equal.groupBy("mark").agg(F.count("*").alias("_n"), F.max("windows").alias("_most"))
             .where((F.col("_n") > 1) | (F.col("_most") > min_words - size + 1)).select("mark"))
    ends = (equal.join(mixed, "mark", "left_semi").select("_from.*", "windows")
            .unionByName(more.where("not _whole").drop("_whole")))
    key = F.xxhash64("doc_id", "_text").alias("_key")
    open_ = ends.groupBy(key).agg(F.collect_set(F.struct("first", "windows")).alias("_open"))
    windows = stored(rows.withColumn("_key", key).join(open_, "_key")
                     .select("doc_id", "_text", F.inline(windows_of(min_words))), "windows-at-ends")
    earliest = (windows.groupBy("window").agg(F.min(F.struct("doc_id", "_text", "at")).alias("_from"), F.count("*").alias("_n"))
                .where("_n > 1").select("window", "_from"))
    single = (windows.join(earliest, "window").where(later("at", min_words))
              .select("doc_id", "_text", F.col("at").alias("first"), (F.col("at") + 1).alias("_last")))

    # No two cuts hold the same window, so in order of their first words their ends are in order too.
    cut = F.struct("first", (F.col("_last") + min_words - 1).alias("end"))
    cuts = whole.unionByName(single).groupBy(key).agg(F.sort_array(F.collect_set(cut)).alias("_cuts"))
    return cuts.select("_key", bound(F.col("_cuts"), lambda c: F.zip_with(
        F.filter(c, lambda x, k: (k == 0) | (x["first"] > F.get(c, k - 1)["end"])),
        F.filter(c, lambda x, k: (k == F.size(c) - 1) | (F.get(c, k + 1)["first"] > x["end"])),
        lambda a, b: F.struct(a["first"].alias("first"), b["end"].alias("end")))).alias("cuts"))


def kept_lines(lines: Column, cuts: Column) -> Column:
    """The lines without the words in ``cuts``; lines that lose all their words go."""
    def cut(line: Column, at: Column, own: Column) -> Column:
        rest = F.filter(F.regexp_extract_all(line, F.lit(r"\s*\S+"), F.lit(0)), lambda w, k: ~F.exists(
            own, lambda c: (c["first"] <= at + k) & (at + k < c["end"])))
        return F.when(F.size(own) == 0, F.array(line)).otherwise(bound(rest, lambda r: F.when(
            F.size(r) > 0, F.array(F.trim(F.array_join(r, "")))).otherwise(F.array().cast("array<string>"))))

    def step(a: Column, line: Column) -> Column:
        return bound(a["at"] + F.regexp_count(line, F.lit(r"\S+")), lambda end: bound(
            F.filter(cuts, lambda c: (c["first"] < end) & (c["end"] > a["at"]) & (end > a["at"])),
            lambda own: F.struct(end.alias("at"), F.concat(a["out"], cut(line, a["at"], own)).alias("out"))))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(lines, start, step, lambda a: a["out"])


def without_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Each document's text without the runs of ``min_words`` words or more that came before.

    Earlier means a smaller doc_id (null first), or the same one and further up.  Returns
    doc_id, n_lines, n_removed (lines that are gone as a whole) and text.  Runs may begin and
    end inside lines; white space between words does not matter; lines without words are kept
    and never end a run.  Null texts stay null with one empty line; rows equal in id and text
    count as one document.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", F.xxhash64("text")).alias("_key"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    kept = F.when(F.col("cuts").isNotNull(), kept_lines(lines, F.col("cuts")))
    return (rows.join(repeated_words(docs, min_words), "_key", "left")
            .select("doc_id", "text", F.size(lines).cast("long").alias("n_lines"), kept.alias("_kept"))
            .select("doc_id", "n_lines", F.coalesce(F.col("n_lines") - F.size("_kept"), F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce(F.array_join("_kept", "\n"), "text").alias("text")))
