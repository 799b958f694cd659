"""Groups of similar texts against comparing all pairs; quality on held-out labels."""

import os
import random

import pytest

from civicload.llm import quality, shingles


def _groups(names, linked):
    root = {n: n for n in names}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in names}


def _words(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")


def _set(text, n):
    words = [w for w in _words(text) if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("block", [300, 1_000_000])
def test_similar_texts_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingles, "BLOCK", block)
    pick = random.Random(5)
    shared = " ".join(f"p{i}" for i in range(60))  # a passage that many texts hold
    texts = []
    for g in range(25):
        base = [f"w{pick.randrange(400)}" for _ in range(pick.randrange(3, 90))]
        for _ in range(pick.randrange(1, 7)):
            copy = list(base)
            for _ in range(pick.randrange(0, 3)):
                copy[pick.randrange(len(copy))] = f"x{pick.randrange(50)}"
            texts.append(" ".join(copy) + (" " + shared if g % 3 == 0 else ""))
    texts += [None, "", " \n\t ", "One", "one", "ONE\ttwo", "one two", "one two three four", "É a b c d", "é a b c d", texts[0].upper()]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in shingles.similar_texts(spark.createDataFrame(rows, "doc_id long, text string, component string"), 85, 4).collect()}
    sets = {i: _set(t, 4) for i, t, _ in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = _groups(sets, linked)
    assert len(linked) > 20
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_one_of_each_keeps_all_columns_and_lone_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(4, text, "a"), (2, text, "b"), (2, text, "b"), (9, None, None), (None, text, "c"), (7, "alone", "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = shingles.one_of_each(df)
    assert kept.columns == df.columns
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted([rows[1], rows[3], rows[5]], key=str)
    assert shingles.one_of_each(df.limit(0)).collect() == []


def test_one_of_each_finds_every_text_of_a_repeated_id(spark):
    one, two, three = (" ".join(f"{t}{i}" for i in range(30)) for t in "abc")
    rows = [(5, one), (5, two), (6, one), (7, two), (None, three), (None, three)]
    kept = shingles.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in kept), key=str) == sorted([(5, one), (5, two), (None, three)], key=str)


def test_quality_on_held_out_labels(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.scored_documents(docs, labels)
    rows = scored.where("held_out").join(labels, "doc_id").where("quality is not null").select("score", "predicted", "quality").collect()
    good, poor = ([r for r in rows if r.quality == q] for q in (1, 0))
    ranks = sorted(range(len(rows)), key=lambda i: rows[i].score)
    place = {i: n + 1 for n, i in enumerate(ranks)}
    area = (sum(place[i] for i, r in enumerate(rows) if r.quality == 1) - len(good) * (len(good) + 1) / 2) / (len(good) * len(poor))
    right = sum(r.predicted == r.quality for r in rows) / len(rows)
    print("held-out rows", len(rows), "area", area, "right", right, "good kept", sum(r.predicted for r in good) / len(good))
    assert area > 0.9 and right > 0.85 and sum(r.predicted for r in good) / len(good) > 0.9


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 1), (None, "a b", 0), (3, "word " * 100_000, 1), (3, "x", None)],
                                 "doc_id long, text string, quality int")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = quality.scored_documents(docs, none).collect()
    assert len(got) == 5 and {r.score for r in got} == {0.5} and {r.predicted for r in got} == {0}
    some = spark.createDataFrame([(1, 0, 0), (3, 1, 0), (None, 1, 0), (2, None, 1)], "doc_id long, quality int, toxic int")
    assert all(0 <= r.score <= 1 for r in quality.scored_documents(docs, some).collect())
    kept = quality.keep_good_documents(docs, some, threshold=0.0)
    assert kept.columns == docs.columns and kept.count() == 5
    assert quality.scored_documents(docs.limit(0), none).collect() == []
