import random

from autolot.operators.graph import connected_components


def by_search(edges):
    near, label = {}, {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    for n in sorted(near):
        todo = [n] if n not in label else []
        while todo:
            x = todo.pop()
            if x not in label:
                label[x] = n
                todo += near[x]
    return label


def test_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    order = rng.sample(range(1000, 2000), 300)
    edges = list(zip(order, order[1:])) + [(5000, i) for i in range(3000, 3200)] + [(i, 9000) for i in range(8000, 8100)]
    edges += [(rng.randrange(10000, 10200), rng.randrange(10000, 10200)) for _ in range(110)] + [(1, 1), (None, 4), (7, 6), (6, 7), (7, 6)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == by_search(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
