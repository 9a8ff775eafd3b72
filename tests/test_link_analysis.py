"""Compare graph reports with brute force on synthetic graphs with hubs, chains and invalid rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import pytest

from gatehouse.operators import graph
from gatehouse.plans import link_analysis
from gatehouse.schemas import LOG_RECORD_SCHEMA
from gatehouse.scratch import materialize
from tests.comparing import assert_same_rows, parse_address, rows_of
from tests.made_up import frame, make_login


def address(ip_index: int) -> str:
    return f"10.0.{ip_index // 256}.{ip_index % 256}"


def make_logins_from_pairs(pairs, **overrides):
    return [
        make_login(row_index, user_id=user, ip_text=address(ip_index), **overrides)
        for row_index, (user, ip_index) in enumerate(pairs)
    ]


@pytest.fixture(scope="module")
def rows():
    choice = random.Random(13).choice
    pairs = [(choice(range(-40, 40)), choice(range(120))) for _ in range(150)]
    pairs += [(choice(range(8)), choice(range(200, 208))) for _ in range(90)]
    pairs += [(-(2**63), ip_index) for ip_index in range(100, 140)]
    pairs += [(user, 500) for user in range(30, 60)]
    flags = {
        "login_successful": [True, True, None, False],
        "is_attack_ip": [True, True, True, None, False],
        "is_account_takeover": [False] * 40 + [None, True],
    }
    logins = [
        row | {name: choice(values) for name, values in flags.items()}
        for row in make_logins_from_pairs(pairs)
    ]
    attack_flags = {"is_attack_ip": True, "is_account_takeover": True}
    invalid_logins = [
        make_login(-1, user_id=None, **attack_flags),
        make_login(-2, user_id=777, ip_text="x", **attack_flags),
    ]
    return logins + invalid_logins


def neighbours(rows) -> dict:
    """Build the adjacency sets of the bipartite graph of users and IP addresses."""
    adjacency = defaultdict(set)
    for row in rows:
        if row["user_id"] is not None and parse_address(row["ip_text"]):
            adjacency[row["user_id"]].add(row["ip_text"])
            adjacency[row["ip_text"]].add(row["user_id"])
    return dict(adjacency)


def expected_clusters(rows):
    adjacency = neighbours(row for row in rows if row["is_attack_ip"])
    unvisited = set(adjacency)
    while unvisited:
        cluster, frontier = set(), {unvisited.pop()}
        while frontier:
            cluster |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - cluster
        unvisited -= cluster
        users = {node for node in cluster if isinstance(node, int)}
        for ip in cluster - users:
            yield {
                "ip_text": ip,
                "cluster_id": min(users),
                "n_users": len(users),
                "n_addresses": len(cluster - users),
                "n_links": sum(len(adjacency[user]) for user in users),
            }


def test_clusters_match_connected_components(spark, rows):
    actual_df = link_analysis.cluster_attack_addresses(
        frame(spark, rows, LOG_RECORD_SCHEMA)
    )
    assert_same_rows(rows_of(actual_df), list(expected_clusters(rows)))


def test_long_chain_forms_single_cluster(spark):
    chain = make_logins_from_pairs(
        [(n + step, n) for n in range(400) for step in (0, 1)], is_attack_ip=True
    )
    actual_df = link_analysis.cluster_attack_addresses(
        frame(spark, chain, LOG_RECORD_SCHEMA)
    )
    assert_same_rows(rows_of(actual_df), list(expected_clusters(chain)))


def test_hops_from_takeovers(spark, rows):
    max_users = 4
    adjacency = neighbours(row for row in rows if row["login_successful"] is not False)
    nearest = {}
    for source in {row["user_id"] for row in rows if row["is_account_takeover"]} - {
        None
    }:
        visited, frontier, hops = set(), {source}, 0
        while frontier:
            for user in frontier:
                nearest[user] = min(nearest.get(user, (hops, source)), (hops, source))
            visited |= frontier
            groups = [
                adjacency[ip] for user in frontier for ip in adjacency.get(user, ())
            ]
            eligible_groups = [group for group in groups if len(group) <= max_users]
            frontier = {user for group in eligible_groups for user in group} - visited
            hops += 1
    expected = [
        {"user_id": u, "hops": h, "nearest_source": s} for u, (h, s) in nearest.items()
    ]
    assert max(row["hops"] for row in expected) >= 3
    actual_df = link_analysis.hops_from_takeovers(
        frame(spark, rows, LOG_RECORD_SCHEMA), max_users
    )
    assert_same_rows(rows_of(actual_df), expected)


@pytest.mark.parametrize("steps", [0, 3, 10])
def test_risk_propagation(spark, rows, steps):
    adjacency = neighbours(rows)
    sources = neighbours(r for r in rows if r["is_account_takeover"])
    risk = initial_risk = {node: float(node in sources) for node in adjacency}
    for _ in range(steps):
        risk = {
            n: 0.15 * initial_risk[n] + 0.85 * mean(risk[m] for m in adjacency[n])
            for n in adjacency
        }
    expected = [
        {
            "user_id": n,
            "is_source": n in sources,
            "n_addresses": len(adjacency[n]),
            "risk": risk[n],
        }
        for n in adjacency
        if isinstance(n, int)
    ]
    actual_df = link_analysis.propagate_takeover_risk(
        frame(spark, rows, LOG_RECORD_SCHEMA), steps
    )
    assert_same_rows(rows_of(actual_df), expected)


@pytest.mark.parametrize(("min_links", "is_empty"), [(2, False), (3, False), (9, True)])
def test_attack_k_core(spark, rows, min_links, is_empty):
    adjacency = neighbours(row for row in rows if row["is_attack_ip"])
    core = set(adjacency)
    while low_degree_nodes := {
        node for node in core if len(adjacency[node] & core) < min_links
    }:
        core -= low_degree_nodes
    expected = [
        {
            "node_type": "user" if isinstance(node, int) else "address",
            "node": str(node),
            "n_links": len(adjacency[node]),
            "n_core_links": len(adjacency[node] & core),
        }
        for node in core
    ]
    assert is_empty == (not expected)
    actual_df = link_analysis.attack_k_core(
        frame(spark, rows, LOG_RECORD_SCHEMA), min_links
    )
    assert_same_rows(rows_of(actual_df), expected)


def test_nearest_sources_and_k_core_converge_on_long_chain(spark):
    chain = [(user, f"a{user + step}") for user in range(20) for step in (0, 1)]
    cycle = [(user, f"a{ip_index}") for user in (100, 101) for ip_index in (20, 21)]
    edges_df = materialize(
        spark.createDataFrame(chain + cycle, "user_id long, ip_text string").coalesce(1)
    )
    reachable_df = graph.find_nearest_sources(edges_df, spark.range(1).toDF("user_id"))
    assert sorted(reachable_df.collect()) == [
        (user, min(user, 20), 0) for user in (*range(20), 100, 101)
    ]
    assert (
        sorted(graph.k_core(edges_df, 2).select("user_id", "ip_text").collect())
        == cycle
    )


def test_address_over_user_limit_produces_no_pairs(spark):
    logins = make_logins_from_pairs(
        [(user, 1) for user in range(50)] + [(user, 2) for user in range(49, 100)]
    )
    pairs = rows_of(
        link_analysis.accounts_sharing_addresses(
            frame(spark, logins, LOG_RECORD_SCHEMA)
        )
    )
    assert {(row["user_a"], row["user_b"]) for row in pairs} == set(
        combinations(range(50), 2)
    )
    assert Counter(row["similarity"] for row in pairs) == {1.0: 1225}


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_finds_all_address_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(17)
    pairs = [
        (user, ip_index)
        for ip_index in range(150)
        for user in [
            -1,
            *rng.sample(
                range(ip_index % 4 * 6, ip_index % 4 * 6 + 12), 3 + ip_index % 10
            ),
        ]
    ]
    logins = make_logins_from_pairs(
        pairs + [(1000 + ip_index, ip_index) for ip_index in range(40)],
        login_successful=False,
    )
    adjacency = neighbours(logins)
    targets = {
        node: users
        for node, users in adjacency.items()
        if isinstance(node, str) and len(users) >= 5
    }
    expected = []
    for left, right in combinations(sorted(targets), 2):
        n_shared = len(targets[left] & targets[right])
        similarity = n_shared / len(targets[left] | targets[right])
        if similarity >= threshold:
            expected.append(
                {
                    "ip_a": left,
                    "ip_b": right,
                    "n_shared": n_shared,
                    "similarity": similarity,
                }
            )
    assert any(row["similarity"] == threshold for row in expected)
    actual_df = link_analysis.find_addresses_with_similar_targets(
        frame(spark, logins, LOG_RECORD_SCHEMA), threshold
    )
    assert_same_rows(rows_of(actual_df), expected)
