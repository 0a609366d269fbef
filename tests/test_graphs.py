"""Test graph traversals against a Python reference on chains, cycles, hubs and random graphs."""

import random

import pytest

from taxonloom.operators import graphs

LINKS_SCHEMA = "node BIGINT, parent BIGINT"


def random_links(seed):
    rng = random.Random(seed)
    links = {node: rng.randrange(130) for node in range(120)}
    hub_links = {node: 0 for node in range(200, 260)}
    return links | hub_links | {300: 300, 301: 302, 302: 301}


def path_from(node, links):
    path = [node]
    while path[-1] in links and links[path[-1]] not in path:
        path.append(links[path[-1]])
    return path


@pytest.mark.parametrize("length", [0, 2, 3, 4, 15, 16, 70])
def test_finds_root_for_any_chain_length(frame, length):
    roots_df = graphs.find_chain_roots(
        frame(LINKS_SCHEMA, [(node, node + 1) for node in range(length)])
    )
    assert sorted(roots_df.collect()) == [
        (node, length, length - node) for node in range(length)
    ]


def test_cyclic_chains_have_null_root(frame):
    links = random_links(1)
    expected = []
    for node in links:
        path = path_from(node, links)
        has_cycle = path[-1] in links
        expected.append(
            (node, None, None) if has_cycle else (node, path[-1], len(path) - 1)
        )
    assert (
        sorted(
            graphs.find_chain_roots(frame(LINKS_SCHEMA, list(links.items()))).collect()
        )
        == expected
    )


def test_all_ancestors_returns_minimum_hop_counts(frame):
    links = random_links(2)
    expected = [
        (node, ancestor, hops)
        for node in links
        for hops, ancestor in enumerate(path_from(node, links))
        if hops
    ]
    ancestors_df = graphs.all_ancestors(frame(LINKS_SCHEMA, list(links.items())))
    assert sorted(ancestors_df.collect()) == sorted(expected)


def test_connected_components_are_labelled_by_minimum_node_id(frame):
    rng = random.Random(3)
    shuffled_path = rng.sample(range(1000, 1200), 200)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += list(zip(shuffled_path, shuffled_path[1:]))
    edges += [(2100, leaf) for leaf in range(2000, 2100)] + [(5000, 5000)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(nodes) for node, nodes in components.items() if node != min(nodes)
    }
    assert (
        dict(graphs.connected_components(frame(LINKS_SCHEMA, edges)).collect())
        == expected
    )


def test_connected_components_returns_no_rows_for_empty_graph(frame):
    assert graphs.connected_components(frame(LINKS_SCHEMA, [])).count() == 0
