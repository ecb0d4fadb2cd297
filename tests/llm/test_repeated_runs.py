"""Repeated runs of words against a plain comparison of all windows."""

import random

from cropwatch.llm import lines

SCHEMA = "doc_id long, text string"


def plain_cuts(rows, size):
    """Words to delete by document: those of windows that stood before."""
    first, gone = {}, {}
    for doc, text in sorted(set(rows), key=lambda r: r[0]):
        words = (text or "").split()
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            where = first.setdefault(window, (doc, at))
            if where[0] != doc or at >= where[1] + size:
                gone.setdefault(doc, set()).update(range(at, at + size))
    return gone


def test_deleted_words_equal_a_plain_comparison(spark):
    draw = random.Random(4)
    pool = [[draw.choice("abcdefgh") * draw.randrange(1, 4) for _ in range(draw.randrange(10, 90))] for _ in range(8)]
    rows = []
    for doc in range(60):
        words = []
        for _ in range(draw.randrange(5)):
            part = draw.choice(pool)
            start = draw.randrange(len(part))
            words += part[start:start + draw.randrange(80)] + [str(draw.random())] * draw.randrange(3)
        rows.append((doc, draw.choice([" ", "\n", "  "]).join(words)))
    rows += [(100, "la " * 200), (101, "la di da " * 90), (102, "x " + "la di da " * 30), (103, None), (104, ""), *rows[:5]]
    for size in (20, 12, 5):
        found = lines.repeated_words(spark.createDataFrame(rows, SCHEMA), size)
        keys = spark.createDataFrame(sorted(set(rows), key=str), SCHEMA).selectExpr("doc_id", "xxhash64(doc_id, xxhash64(text)) as _key")
        cuts = {r.doc_id: {i for c in r.cuts for i in range(c.first, c.end)} for r in found.join(keys, "_key").collect()}
        assert cuts == plain_cuts(rows, size) and len(cuts) > 20
