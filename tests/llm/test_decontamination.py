"""Benchmark passages found in documents against comparing all windows at all places."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from civicload.llm import decontamination, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(text, items, window):
    own, hit, found = _words(text), set(), set()
    for name, item in items:
        words = _words(item)
        size = min(window, len(words))
        for i in range(len(words) - size + 1) if words else ():
            for at in range(len(own) - size + 1):
                if own[at:at + size] == words[i:i + size]:
                    hit |= set(range(at, at + size))
                    if name is not None:
                        found.add(str(name))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)

    def some(n):
        return " ".join(pick.choice("abcdefgh") for _ in range(n))

    items = [(i, some(pick.randrange(10, 30))) for i in range(12)]
    items += [(2, some(12)), (50, None), (51, ""), (52, "?!"), (53, "Ä x"), (54, "four words are here"), (55, "six words of a short item"),
              (None, "an item that has no name at all but ten words"), (11, items[4][1]), (60, items[4][1])]
    docs = [None, "", " .\n", "ä X", "Ä x", "a Ä x", "four, words: ARE-here", "an item that has no name at all but ten words"]
    for _ in range(120):
        cuts = [some(pick.randrange(0, 40))]
        for _ in range(pick.randrange(0, 4)):
            words = (pick.choice(items)[1] or "").split()
            a = pick.randrange(0, len(words) + 1)
            cuts += [" ".join(words[a:a + pick.randrange(5, 25)]).upper(), some(pick.randrange(0, 5))]
        docs.append(pick.choice([" ", ", ", "\n"]).join(cuts))
    docs += [docs[20]] * 3 + [" ".join([items[0][1]] * 200)]
    return docs, items


@pytest.mark.parametrize("window,bits", [(10, 64), (10, 0), (4, 64)])
def test_passages_equal_comparing_everything(spark, monkeypatch, texts, window, bits):
    monkeypatch.setattr(decontamination, "BITS_EACH", bits)  # no bits: the smallest bitmap
    docs, items = texts
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(docs)], "doc_id long, text string, window string, size int")
    got = decontamination.contamination(table.repartition(5), spark.createDataFrame(items, "item_id long, text string"), window)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: _expected(t, items, window) for i, t in enumerate(docs)}


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert sorted(r.n_words for r in decontamination.contamination(docs, items).collect()) == [1, 2]
    assert decontamination.contamination(docs.limit(0), docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_registered_parameters(spark, tables_root):
    folder = f"{tables_root}/odd"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    grams = {}
    for name, text in items:
        words = _words(text)
        for i in range(len(words) - 9):
            grams.setdefault(tuple(words[i:i + 10]), set()).add(str(name))
    want = {}
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        words = _words(text)
        at = [i for i in range(len(words) - 9) if tuple(words[i:i + 10]) in grams]
        want[doc_id] = (len(words), len({j for i in at for j in range(i, i + 10)}), len({n for i in at for n in grams[tuple(words[i:i + 10])]}))
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in queries.benchmark_passages(spark, folder).collect()}
    assert got == want and any(n for _, n, _ in want.values())
