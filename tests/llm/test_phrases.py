"""Phrase scores against a plain count, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

from cropwatch.llm import phrases

SCHEMA = "text string, lang string, a int, phrase string"


def plain_scores(rows, least, top):
    counts = defaultdict(Counter)
    for text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p in often.keys() - inside:
            cuts = [(10 ** 6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, n, -score


def test_collocations_equal_a_plain_count(spark):
    draw = random.Random(3)
    words = ["New", "york", "élan", "É", "a", "to", "be", "or", "no", "x\x00y", "  ", "\t", ".", "\n", "!"]
    rows = [(" ".join(draw.choices(words, k=draw.randrange(40))), draw.choice(["en", "de", None]), 1, "x") for _ in range(150)]
    rows += [(None, "en", 1, ""), ("", None, 1, ""), ("to be " * 3000, "en", 1, ""), ("alone", "fr", 1, ""), *rows[:20]]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = phrases.collocations(docs.repartition(5), least=4, top=25).collect()
    assert {tuple(r) for r in found} == set(plain_scores(rows, 4, 25)) and len(found) > 50


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    a, left, right = 3_000_000_000_001, 3_000_000_000_007, 4_000_000_000_003
    cut = phrases.weakest_cut(F.col("a"), F.array("l"), F.array("r"), 2)
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(cut.alias("cut")).first()
    assert row.cut.score == 10 ** 6 * a * a // (left * right)


def test_longer_phrases_with_a_rare_part_are_not_counted(spark):
    often = spark.createDataFrame([("to bé",), ("bé or",)], "phrase string")
    texts = ["to bé or no. bé or. to bé\nor to bé or".encode()]
    [(size, found, times)] = phrases.sorted_counts(texts, range(3, 4), phrases.phrase_bitmap(often))
    assert (size, found.to_pylist(), times.tolist()) == (3, ["to bé or".encode()], [2])
