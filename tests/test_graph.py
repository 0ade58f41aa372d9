import random

import pytest

from dialhouse.operators.graph import connected_components, find_roots
from tests.helpers import make_df, rows


def _make_mixed_graph() -> dict[int, int]:
    """Build a parent map with random edges, a long shuffled chain, a star, a self-loop and a cycle with a tail."""
    rng = random.Random(4)
    chain = rng.sample(range(1000, 1070), 70)
    return {
        **{node: rng.randrange(200) for node in rng.sample(range(200), 150)},
        **dict(zip(chain, chain[1:])),
        **dict.fromkeys(range(2000, 2300), 2500),
        **{3000: 3000, 4000: 4001, 4001: 4002, 4002: 4000, 4003: 4000},
    }


CASES = {
    "tangle": _make_mixed_graph(),
    "only a loop": {1: 2, 2: 1},
    "one link": {1: 2},
    "no links": {},
}


@pytest.mark.parametrize("parents", CASES.values(), ids=CASES)
def test_find_roots_matches_naive_traversal(spark, parents):
    def traverse_to_root(start: int) -> tuple:
        node = start
        for hops in range(len(parents) + 1):
            if node not in parents:
                return start, node, hops
            node = parents[node]
        return start, None, None

    edges = make_df(spark, "node int, parent int", parents.items())
    assert rows(find_roots(edges)) == [
        traverse_to_root(node) for node in sorted(parents)
    ]


@pytest.mark.parametrize("parents", CASES.values(), ids=CASES)
def test_connected_components_match_naive_set_union(spark, parents):
    rng = random.Random(5)
    edges = [
        *parents.items(),
        *parents.items(),
        *((node, rng.choice(list(parents))) for node in list(parents)[:5]),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for node, neighbor in edges:
        merged = components[node] | components[neighbor]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        rows(connected_components(make_df(spark, "node int, other int", edges)))
        == expected
    )
