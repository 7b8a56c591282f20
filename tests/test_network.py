"""Route-network algorithms against brute-force computations."""

import numpy as np
import pytest

from flightlens.operators import network
from flightlens.plans import network as jobs
from flightlens.sources.flights import type_flights

from tests.helpers import raw_lines

# A small made-up network: a dangling airport (EEE), a two-node island (XXX, YYY),
# a self-loop and a repeated route, plus a line with no destination.
ROUTES = [("AAA", "BBB"), ("AAA", "BBB"), ("BBB", "CCC"), ("CCC", "AAA"), ("AAA", "DDD"),
          ("DDD", "EEE"), ("XXX", "YYY"), ("CCC", "CCC"), ("BBB", "AAA"), ("FFF", None)]


@pytest.fixture(scope="module")
def flights(spark):
    return type_flights(raw_lines(spark, [{"year": "2004", "origin": o, "dest": d} for o, d in ROUTES]))


def brute_pagerank(nodes, edges, d=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b in edges:
        m[idx[a], idx[b]] += 1
    w = m.sum(1)
    p = np.divide(m, w[:, None], out=np.zeros_like(m), where=w[:, None] > 0)
    pr = np.full(n, 1 / n)
    for _ in range(5000):
        pr = (1 - d) / n + d * (pr @ p + pr[w == 0].sum() / n)
    return {v: pr[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(flights):
    got = {r["airport"]: r["pagerank"] for r in network.pagerank(network.airport_nodes(flights), network.route_edges(flights)).collect()}
    edges = [(a, b) for a, b in ROUTES if b is not None]
    want = brute_pagerank(sorted({x for e in ROUTES for x in e if x}), edges)
    assert set(got) == set(want)
    for v in want:
        assert abs(got[v] - want[v]) / want[v] < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_named_by_smallest_code(flights):
    got = {r["airport"]: r["component"] for r in network.connected_components(network.airport_nodes(flights), network.route_edges(flights)).collect()}
    assert got == {"AAA": "AAA", "BBB": "AAA", "CCC": "AAA", "DDD": "AAA", "EEE": "AAA",
                   "XXX": "XXX", "YYY": "XXX", "FFF": "FFF"}


def test_hops_from_busiest_origin(flights):
    assert network.busiest_origin(flights) == "AAA"
    got = {r["airport"]: r["hops"] for r in network.hops_from(network.route_edges(flights), "AAA").collect()}
    assert got == {"AAA": 0, "BBB": 1, "DDD": 1, "CCC": 2, "EEE": 2}


def test_network_jobs_on_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    ranks = jobs.airport_pagerank(spark, tables).collect()
    assert abs(sum(r["pagerank"] for r in ranks) - 1) < 1e-9
    comps = jobs.route_network_components(spark, tables).collect()
    assert len(comps) == len(ranks)
    hops = {r["airport"]: r["hops"] for r in jobs.hops_from_hub(spark, tables).collect()}
    assert sorted(hops.values())[0] == 0 and list(hops.values()).count(0) == 1
