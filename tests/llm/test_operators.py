"""Corpus operators against plain Python versions, on small made-up documents with odd rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropwatch.llm import (decontamination, hilbert, language, lines, mixing, passages, privacy, recurrent, similarity,
                           topk, toxicity)

DOCS = "doc_id long, text string, lang string, source string, spans int, label int"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ta", "ve", "xi", "zo", "pu")]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(n))


def table(spark, texts, lang="en"):
    """Documents with two extra columns whose names the operators use inside."""
    rows = [(i, t, lang, f"s{i % 3}" if i % 5 else None, i, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\n ", "one", "é" * 3000, "a" * 2500, "!!!"]


@pytest.fixture(scope="module")
def docs(spark):
    base = [prose(i, 120) for i in range(6)]
    near = base[0].replace(base[0].split(" ")[50], "changed", 1)
    return table(spark, [*ODD, *base, base[1], base[1], near, prose(7, 90) + " " + base[2][:600]]).cache()


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_empty_tables_give_empty_results(spark, docs):
    none, vectors = docs.limit(0), spark.createDataFrame([], "vec_id long, embedding array<float>")
    items, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    for found in (mixing.mix_report(none), hilbert.shard_report(none), lines.without_repeated_lines(none),
                  privacy.privacy_report(none), passages.passage_report(none), language.language_report(none),
                  similarity.similarity_report(none), decontamination.contamination_report(none, items),
                  toxicity.toxicity_report(none, labels), topk.top_vectors(vectors, F.col("vec_id") == 0)):
        assert found.count() == 0


def test_mix_meets_targets(docs):
    rows = mixing.mix_report(docs).collect()
    total = sum(r["size"] for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values()) and all(r.taken <= 2 * r["size"] for r in rows)
    for source, (target, _) in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 121


def test_top_vectors_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(300, 12)).round(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [float("nan")] * 12), (302, []), (303, rows[0][1]), (304, [0.0] * 12), (305, [None] * 12)]
    found = topk.top_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=7)
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if i not in (300, 301, 302, 305)}
    want = {(q, r + 1, i, s) for q in whole if q % 50 == 0 for r, (s, i) in enumerate(
        (-s, i) for s, i in sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:7])}
    assert {tuple(r) for r in found.collect()} == want


def test_benchmark_passages(spark, docs):
    text = texts_of(docs)
    part = " ".join(text[9].split(" ")[20:35])
    items = spark.createDataFrame([(1, part.upper()), (2, "one"), (3, None), (4, prose(99, 20))], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination_report(docs, items).collect()}
    assert (found[9].n_hit, found[9].n_items, found[9].n_words) == (15, 1, 120)
    assert found[9].items_sha256 == hashlib.sha256(b"1").hexdigest()
    assert found[3].n_hit == 1 and found[0].n_words == 0
    assert {i for i, r in found.items() if r.contaminated} == {3, 9} | {i for i, t in text.items() if part in t}


def test_hilbert_neighbours_touch_and_shards_are_even(docs):
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1)
    path = cells[:, np.argsort(hilbert.hilbert_index(list(cells), 3))]
    assert (np.abs(np.diff(path, axis=1)).sum(axis=0) == 1).all()
    rows = hilbert.with_shards(docs, 4).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_later_runs_of_lines_go(spark):
    a, b, c = prose(1, 60), prose(2, 30), prose(3, 30)
    rows = table(spark, [f"{a}\n{b}", f"new\n{a}\nend", f"{b}\n{c}", f"x\n{b}\n\n{c}", b, None])
    found = {r.doc_id: r.text for r in lines.without_repeated_lines(rows).collect()}
    assert found == {0: f"{a}\n{b}", 1: "new\nend", 2: f"{b}\n{c}", 3: "x\n", 4: b, 5: None}


def test_repeated_runs_go_that_begin_and_end_inside_lines(spark):
    a, b = prose(1, 70), prose(2, 49)
    rows = table(spark, [f"one {a} two\n{b}", f"new  words {a}\nend", f"x {b} y", a.replace(" ", "\n", 1) + " more",
                         " ".join(["la"] * 120)])
    found = {r.doc_id: (r.n_removed, r.text) for r in lines.without_repeated_lines(rows).collect()}
    assert found == {0: (0, f"one {a} two\n{b}"), 1: (0, "new  words\nend"), 2: (0, f"x {b} y"),
                     3: (1, "more"), 4: (0, " ".join(["la"] * 50))}


def test_personal_data(spark):
    # Made-up addresses and numbers; the card number is a well-known test value.
    text = "é mail a.b@c.de.f, ip 1.2.3.4 and 1.2.3.999, card 4111 1111 1111 1111, call +49 (30) 1234567."
    near = [f"{prose(i, 3)} ownername x@y.zz {prose(i + 50, 3)}" for i in range(5)]
    rows = table(spark, [text, None, "1 " * 40000, *near, *[prose(i, 30) for i in range(200, 230)]])
    found = privacy.personal_spans(rows).collect()
    first = next(r for r in found if r.doc_id == 0)
    assert [x.value for k in privacy.KINDS for x in first[k]] == [
        "a.b@c.de.f", "1.2.3.4", "4111 1111 1111 1111", "+49 (30) 1234567"]
    assert all(text[x.start:x.end] == x.value for k in privacy.KINDS for x in first[k])
    assert all([x.value for x in r.terms] == ["ownername"] for r in found if 3 <= r.doc_id <= 7)
    assert not any(r.terms for r in found if r.doc_id > 7)
    out = rows.where("doc_id = 0").withColumn("s", F.expr("array(named_struct('kind','ip','start',0,'end',6))"))
    assert out.select(privacy.redacted(F.col("text"), F.col("s"))).first()[0] == "[ip]" + text[6:]


def test_names_disclose_rare_entities_from_anywhere_in_the_text(spark):
    # Made-up name and address; the address occurs in one text, which is there twice.
    common = " ".join(WORDS)
    text = f"Ownername {common} {common} mail x@y.zz {common} ownername"
    found = privacy.personal_spans(table(spark, [text, text, *[f"{common} mail {i}" for i in range(100)]])).collect()
    terms = {r.doc_id: [(x.start, x.value) for x in r.terms] for r in found if r.terms}
    assert terms == {i: [(0, "Ownername"), (len(text) - 9, "ownername")] for i in (0, 1)}


def test_repeated_passages_match_brute_force(docs):
    data, size, places = {i: t.encode() for i, t in texts_of(docs).items()}, passages.PASSAGE, {}
    for i, t in data.items():
        for k in range(len(t) - size + 1):
            places.setdefault(t[k:k + size], []).append((i, k))
    gone = {i: set() for i in data}
    for at in places.values():
        if len(at) > 1:
            for i, k in at:
                gone[i].update(range(k, k + size))
    for r in passages.without_repeated_passages(docs).collect():
        assert bytes(r.kept) == bytes(b for k, b in enumerate(data[r.doc_id]) if k not in gone[r.doc_id])
        assert r.n_removed == len(gone[r.doc_id])


def test_languages_are_told_apart(spark):
    rows = [(i, prose(i, 30) if i % 2 else prose(i, 30)[::-1], "ab"[i % 2], "s", 0, 0) for i in range(200)]
    rows += [(200, None, "a", "s", 0, 0), (201, "12 !", "b", "s", 0, 0), (202, prose(1, 9), None, "s", 0, 0)]
    found = {r.doc_id: r for r in language.language_report(spark.createDataFrame(rows, DOCS)).collect()}
    held = [i for i in range(200) if found[i].held_out]
    assert held and all(found[i].lang_pred == "ab"[i % 2] for i in held)
    assert found[200].lang_pred == found[201].lang_pred == "und" and found[202].lang_pred == "b"


def test_similar_documents(docs):
    found = {r.doc_id: r for r in similarity.similarity_report(docs).collect()}
    assert found[13].class_id == found[14].class_id == 8 and found[15].class_id == 7
    assert [found[i].n_links for i in (8, 13, 14, 7, 15, 9)] == [2, 2, 2, 1, 1, 0]
    kept = {r.doc_id for r in similarity.without_similar(docs).collect()}
    assert kept == set(found) - {13, 14, 15}
    bands, rows = similarity.choose_bands(0.8, 0.999, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


@pytest.mark.parametrize("block, chunk", [(256, 1 << 20), (8, 20_000)])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(similarity, "BLOCK", block)
    monkeypatch.setattr(similarity, "CHUNK", chunk)
    draw = random.Random(5)
    texts = []
    for first in range(3):
        for _ in range(25):
            words = prose(100 + first, 120).split()
            for at in draw.sample(range(120), draw.randrange(5)):
                words[at] = draw.choice(WORDS)
            texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = {i: {j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    groups = {}
    for i in links:
        todo = [i] if i not in groups else []
        while todo:
            if groups.setdefault(j := todo.pop(), i) == i:
                todo += [k for k in links[j] if k not in groups]
    found = similarity.similarity_report(table(spark, texts)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (groups[i], len(links[i])) for i in links}


def test_network_gradients_and_toxicity(spark):
    net = recurrent.Network({b"bad": 1.0})
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    words, rows = recurrent.number_words([[b"bad", b"day", b"x"], [b"good"]])
    truth = np.array([1.0, 0.0])

    def loss():
        z = net.logits(words, rows).astype(float)
        return np.mean(np.log1p(np.exp(-z * (2 * truth - 1))))

    grads = net.gradients(words, rows, truth)
    for name in ("u0", "w1", "a", "v", "out", "words"):
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        before = net.p[name][at]
        sides = []
        for step in (1e-2, -1e-2):
            net.p[name][at] = before + step
            sides.append(loss())
        net.p[name][at] = before
        assert (sides[0] - sides[1]) / 2e-2 == pytest.approx(grads[name][at], rel=0.05, abs=1e-4)

    # Made-up insults mark the toxic documents.
    texts = [prose(i, 80) + (" vilename rotter " if i % 3 == 0 else " ") + prose(i + 500, 40) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)] + [(999, None)], "doc_id long, toxic int")
    found = toxicity.toxicity_report(table(spark, [*texts, None, ""]), labels).collect()
    held = [r for r in found if r.held_out and r.doc_id < 240]
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in held]) > 0.9
    assert all(r.score == 0 for r in found if r.doc_id >= 240)
