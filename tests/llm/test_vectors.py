"""Near-duplicate vectors and top-k search against comparing every pair."""

import numpy as np
import pytest

from civicload.llm import near_vectors, topk

INF = float("inf")
WIDTH = 64


def _clusters(seed: int, groups: int, each: int, noise: float) -> np.ndarray:
    random = np.random.default_rng(seed)
    centres = random.normal(size=(groups, WIDTH))
    return (np.repeat(centres, each, 0) + noise * random.normal(size=(groups * each, WIDTH))).astype("float32")


def _components(near: np.ndarray) -> list[int]:
    root = list(range(len(near)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in zip(*np.nonzero(near)):
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(near))]


def test_links_equal_those_of_all_pairs(spark):
    x = _clusters(1, 150, 4, 0.08)
    labels = [int(i) % 3 for i in range(len(x))]
    rows = [(i, v.tolist(), label, "clash") for i, (v, label) in enumerate(zip(x, labels))]
    # Repeated vectors, and vectors that can't be compared.
    rows += [(1000, x[0].tolist(), labels[0], "a"), (1001, x[0].tolist(), None, "a"), (1002, None, 0, "a"),
             (1003, [0.0] * WIDTH, 0, "a"), (1004, [INF] + [0.0] * (WIDTH - 1), 0, None), (1005, [None] + [1.0] * (WIDTH - 1), 0, None),
             (1006, [float("nan")] * WIDTH, 0, "a"), (1007, [], 0, "a")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, component string")
    got = {r.vec_id: r for r in near_vectors.near_duplicates(df, 0.98).collect()}
    assert len(got) == len(rows)

    every = np.vstack([x, x[:1]]).astype("float64")
    unit = every / np.linalg.norm(every, axis=1)[:, None]
    kinds = np.array(labels + labels[:1])
    near = (unit @ unit.T >= 0.98) & (kinds[:, None] == kinds)
    np.fill_diagonal(near, False)
    ids = [*range(len(x)), 1000]
    found, there = sum(got[i].n_links for i in ids), int(near.sum())
    assert there > 100 and all(got[i].n_links <= n for i, n in zip(ids, near.sum(1)))
    assert found >= 0.98 * there
    if found == there:
        assert [got[i].component_id for i in ids] == [ids[c] for c in _components(near)]
    for i in range(1001, 1008):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert got[1000].component_id == 0 and not got[1000].kept


def test_large_entry_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 8)
    x = _clusters(2, 1, 40, 0.02)
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<float>, label int")
    got = near_vectors.near_duplicates(df, 0.98).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(39, 0)}


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors.near_duplicates(empty).collect() == []
    assert topk.top_k(topk.whole_numbers(empty), topk.whole_numbers(empty)).collect() == []


@pytest.mark.parametrize("pivots", [1, 7])
def test_top_k_equals_comparing_all(spark, monkeypatch, pivots):
    monkeypatch.setattr(topk, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 5)
    x = np.round(_clusters(3, 12, 20, 0.3), 1)  # rounded, so that scores tie
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(900, None, "x"), (901, [INF] * WIDTH, "x"), (902, x[5].tolist(), "x")]
    df = topk.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"))
    got = topk.top_k(df, df.where("vec_id % 10 = 0"), k=6, pivots=pivots).collect()

    ids = np.array([*range(len(x)), 902])
    whole = np.floor(1024 * np.vstack([x, x[5:6]]).astype("float64")).astype("int64")
    want = set()
    for q in range(0, len(x), 10):
        best = sorted((-int(s), int(i)) for s, i in zip(whole @ whole[q], ids) if i != q)[:6]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_fewer_candidates_than_asked_for(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, [3, 4]), (2, [5, 6])], "vec_id long, v array<long>")
    assert {tuple(r) for r in topk.top_k(df, df.where("vec_id = 1"), k=10).collect()} == {(1, 1, 2, 17), (1, 2, 2, 11)}


def test_cells_out_of_reach_are_not_copied(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_QUERIES", 8)
    x = 10 * np.eye(WIDTH)[np.repeat(np.arange(8), 30)] + 0.01 * np.random.default_rng(2).normal(size=(240, WIDTH))
    df = topk.whole_numbers(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"))
    asked, data = topk.route(df, df.where("vec_id % 5 = 0"), k=3, pivots=40, width=WIDTH)
    groups = {r.part for r in asked.select("part").distinct().collect()}
    assert len(groups) >= 6 and data.count() < 3 * 240  # all cells to all groups would be six times 240 or more
    near = {(r.vec_id, r.part) for r in data.select("vec_id", "part").collect()}
    whole = np.array([r.v for r in df.orderBy("vec_id").collect()])
    for i, part in {(r.vec_id, r.part) for r in asked.select("vec_id", "part").distinct().collect()}:
        scores = (whole @ whole[i]) * (np.arange(240) != i)
        assert all((j, part) in near for j in np.argsort(-scores)[:3].tolist())
