"""Connected components of links against a union-find over all of them."""

import random

from civicload.operators.components import connected_components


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


def test_components_equal_union_find(spark):
    pick = random.Random(4)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1100)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame([*links, (7, None), (5000, 5000)], "a long, b long")).collect()}
    want = _groups({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if any(n in link and link[0] != link[1] for link in links)}
