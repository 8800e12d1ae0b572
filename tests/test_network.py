"""Test graph operators against pure-Python references on chains, cycles, hubs and cliques."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from unittest import mock

import pytest

from tellerwatch import schemas
from tellerwatch.operators import network, pairs
from tellerwatch.operators.transactions import filter_valid_withdrawals
from tellerwatch.sources.folders import AppendOnlyScratchTable, ScratchSpace
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.making import timestamp_at, create_df, transaction


def make_graph_edges() -> list[tuple[str, str]]:
    rng = Random(3)
    edges = {(f"chain{n:03}", f"c{n + step}") for n in range(150) for step in (0, 1)}
    edges |= {(f"ring{n}", f"r{(n + step) % 41}") for n in range(41) for step in (0, 1)}
    edges |= {(account, f"h{n}") for n in range(60) for account in ("hub", f"spoke{n}")}
    edges |= {
        (account, "crowd")
        for account in ("chain149", *(f"member{n}" for n in range(30)))
    }
    edges |= {(f"x{rng.randrange(90)}", f"x{rng.randrange(90)}") for _ in range(130)}
    return sorted(edges | {("chain070", "h0"), ("alone", "own")})


EDGES = make_graph_edges()


def compute_hop_distances(source: str) -> dict[str, int]:
    hops, frontier, distance = {}, {source}, 0
    while frontier:
        hops |= dict.fromkeys(frontier, distance)
        customers = {customer for account, customer in EDGES if account in frontier}
        frontier = {
            account for account, customer in EDGES if customer in customers
        } - hops.keys()
        distance += 1
    return hops


@pytest.fixture
def links(spark):
    return spark.createDataFrame(EDGES, "account_id string, customer_id string")


@pytest.fixture
def stored_plans():
    """Capture the executed physical plan of each DataFrame written to scratch space."""
    plans, original_store = [], ScratchSpace.store

    def capture_plan_and_store(scratch, df):
        df.collect()
        plans.append(get_physical_plan(df))
        return original_store(scratch, df)

    with mock.patch.object(ScratchSpace, "store", capture_plan_and_store):
        yield plans


def test_account_groups_match_connected_components(links):
    expected = {}
    for root, _ in EDGES:
        if root not in expected:
            component = compute_hop_distances(root)
            customers = {
                customer for account, customer in EDGES if account in component
            }
            expected |= {
                node: (node, root, len(component), len(customers)) for node in component
            }
    assert_same_rows(
        collect_sorted_rows(network.find_connected_accounts(links)), expected.values()
    )


def test_finds_nearest_source_at_any_distance(spark, links):
    sources = [
        "chain000",
        "chain010",
        "ring0",
        *sorted({a for a, _ in EDGES if a[0] == "x"})[:3],
    ]
    candidates_by_account = defaultdict(list)
    for source in sources:
        for account, hops in compute_hop_distances(source).items():
            candidates_by_account[account].append((hops, source))
    sources_df = spark.createDataFrame(
        [(account_id,) for account_id in (*sources, "unlinked")], "account_id string"
    )
    expected = [
        (account, *min(candidates))
        for account, candidates in candidates_by_account.items()
    ]
    assert_same_rows(
        collect_sorted_rows(network.find_nearest_sources(links, sources_df)), expected
    )


def test_long_chain_with_leaves_converges_in_under_50_iterations(spark):
    edges = [(f"chain{n}", f"c{n + step}") for n in range(501) for step in (0, 1)]
    edges += [(f"leaf{n}", f"c{n}") for n in range(1, 501)]
    edges_df = spark.createDataFrame(
        edges, "account_id string, customer_id string"
    ).coalesce(1)
    with mock.patch.object(
        AppendOnlyScratchTable,
        "add",
        autospec=True,
        side_effect=AppendOnlyScratchTable.add,
    ) as add_spy:
        result_df = network.find_nearest_sources(
            edges_df, edges_df.filter("account_id = 'chain0'")
        )
    expected = [
        (f"{prefix}{n}", n, "chain0")
        for n in range(1, 501)
        for prefix in ("chain", "leaf")
    ]
    assert_same_rows(
        collect_sorted_rows(result_df), [*expected, ("chain0", 0, "chain0")]
    )
    assert add_spy.call_count < 50


def test_risk_propagation_matches_reference_without_broadcasts(links, stored_plans):
    confirmed = ["chain000", "hub", "ring3", "alone"]
    account_degrees, customer_degrees = (Counter(nodes) for nodes in zip(*EDGES))
    risks = base_risks = {
        account: float(account in confirmed) for account in account_degrees
    }
    for _ in range(4):
        customer_risks, incoming_risks = Counter(), Counter()
        for account, customer in EDGES:
            customer_risks[customer] += risks[account] / account_degrees[account]
        for account, customer in EDGES:
            incoming_risks[account] += (
                customer_risks[customer] / customer_degrees[customer]
            )
        risks = {
            account: 0.15 * base_risks[account] + 0.85 * incoming_risks[account]
            for account in base_risks
        }
    labeled_df = links.withColumn("confirmed", links.account_id.isin(confirmed))
    expected = [
        (account, account in confirmed, risk) for account, risk in risks.items()
    ]
    assert_same_rows(
        collect_sorted_rows(network.propagate_risk(labeled_df, 4, 0.85)), expected
    )
    assert stored_plans and not any(
        "BroadcastExchange" in plan for plan in stored_plans
    )


def test_blocking_keys_group_ring_once_per_spot_and_separate_unrelated_accounts(spark):
    ring_accounts = [(f"ring{n}", list(range(60))) for n in range(100)]
    unrelated_accounts = [(f"stranger{n}", [100, 101 + n]) for n in range(100)]
    visits_df = spark.createDataFrame(
        ring_accounts + unrelated_accounts, "account_id string, visited array<int>"
    )
    shared_keys_df = (
        pairs.generate_blocking_keys(visits_df)
        .groupBy("spots")
        .count()
        .filter("count > 1")
    )
    assert collect_sorted_rows(shared_keys_df) == [([spot], 100) for spot in range(59)]


@pytest.mark.parametrize("busy_spots, block_size", [(64, 1_000), (4, 2), (0, 3)])
def test_coordinated_pairs_are_independent_of_skew_settings(
    spark, busy_spots, block_size
):
    rng = Random(8)
    all_buckets = [(window * 300, city) for window in range(5) for city in "ab"]
    buckets_by_account = {
        f"A{n:02}": set(rng.sample(all_buckets, rng.randint(1, 7))) for n in range(25)
    }
    records = [
        transaction(second, account_id=account, city=city)
        for account, buckets in buckets_by_account.items()
        for second, city in buckets
    ]
    expected = [
        (a, b, len(shared), timestamp_at(min(shared)[0]), timestamp_at(max(shared)[0]))
        for a, b in combinations(buckets_by_account, 2)
        if len(shared := buckets_by_account[a] & buckets_by_account[b]) > 1
    ]
    bursts_df = pairs.find_burst_buckets(
        filter_valid_withdrawals(
            create_df(spark, records * 4, schemas.TRANSACTION_SCHEMA)
        )
    )
    assert_same_rows(
        collect_sorted_rows(
            pairs.find_coordinated_pairs(bursts_df, busy_spots, block_size)
        ),
        expected,
    )
