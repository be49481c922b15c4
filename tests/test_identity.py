"""Tests for the identity graph on worst-case topologies. All identifiers are synthetic."""

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import pytest

from duebook.operators.identity import communities as splitting
from duebook.operators.identity import matching, refresh
from duebook.operators.identity.clusters import Clusters
from duebook.operators.identity.graph import WIDE_ACCOUNT_THRESHOLD, LinkGraph
from duebook.operators.joins import TILE_ROWS
from duebook.plans import identity, identity_sql
from duebook.sources.book import InputTables
from duebook.sources.incremental import KeyedTable
from duebook.sources.stored import OutputStore
from tests.books import (
    add_file,
    make_customer_chain,
    change,
    customer,
    make_instruments,
    merchant,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    sort_rows,
    fetch_sql_rows,
    read_folder_text,
)
from tests.graphs import ReferenceGraph, format_node_uid


def labels(components_df):
    return {format_node_uid(row): row.component_id for row in components_df.collect()}


def test_links_require_same_identifier_type_and_value(spark, book):
    data_dir = book(
        customers=[
            customer(2, email="same@x.example"),
            customer(10, email="same@x.example"),
            customer(3, email="Same@x.example", tax_id="same@x.example"),
            customer(4, email=""),
            customer(5, email=""),
            customer(6),
        ],
        merchants=[merchant(1)],
        payment_instruments=make_instruments(
            (4, "bank", "card-m1"),
            (5, "CARD", "card-m1"),
            (6, "card", "card-m1"),
            (1, "card", "card-m1"),
        ),
    )
    assert labels(identity.identity_components(spark, data_dir)) == {
        **{"c_2": "c_10", "c_10": "c_10", "c_6": "c_6", "m_1": "c_6"},
        **{account: account for account in ("c_3", "c_4", "c_5")},
    }


def test_label_propagation_stops_at_max_hops_unless_exact(spark, book):
    ids = range(1000, 1700)
    data_dir = book(customers=make_customer_chain(ids))
    for hops in (1, 12):
        limited_labels = labels(
            identity.identity_components(spark, data_dir, max_hops=hops)
        )
        assert limited_labels == {
            f"c_{key}": f"c_{max(key - hops, 1000)}" for key in ids
        }
    exact_df = identity.identity_components_exact(spark, data_dir)
    assert sort_rows(exact_df) == [("customer", key, "c_1000", 700) for key in ids]


def test_chain_exceeding_hop_limit_is_reported_as_split(spark, book):
    data_dir = book(
        customers=[
            *make_customer_chain(range(100, 113)),
            *make_customer_chain(range(200, 211)),
        ]
    )
    assert sort_rows(identity.hop_limit_splits(spark, data_dir)) == [
        ("c_100", 13, 3, 11, 2)
    ]


def test_jobs_read_stored_graph_instead_of_source_accounts(spark, book, output_dir):
    merchants = [merchant(key, owner_tax_id="L1.0") for key in (1, 2)]
    data_dir = book(
        customers=[*make_customer_chain([1, 2]), customer(9)], merchants=merchants
    )
    identity.identity_components(spark, data_dir, output_dir=output_dir)
    job_kwargs = {"data_dir": book(), "components_dir": output_dir}
    assert sort_rows(identity.component_sizes(spark, **job_kwargs)) == [
        ("c_1", 4, 2, 2)
    ]
    assert sort_rows(
        identity.merchant_link_paths(spark, **job_kwargs, merchant_id=2)
    ) == [
        (2, 1, 1, "m_2>c_1"),
        (2, 2, 2, "m_2>c_1>c_2"),
    ]


def test_large_clique_is_analyzed_without_enumerating_edges(spark, book):
    size = 50_000
    data_dir = book(
        customers=[customer(key, email="none@unknown.example") for key in range(size)],
        payment_instruments=make_instruments(
            *((key, "bank", "payroll") for key in range(0, size, 2))
        ),
    )
    assert sort_rows(identity.cluster_shapes(spark, data_dir)) == [
        ("c_0", size, size * (size - 1) // 2, 1.0, size - 1, "clique")
    ]
    counts_df = (
        identity.weighted_identity_matching(spark, data_dir)
        .groupBy("agrees_on")
        .count()
    )
    assert sort_rows(counts_df) == [
        ("email,bank,dob,region", size // 2),
        ("email,dob,region", size),
    ]


def test_overlapping_cliques_produce_no_duplicate_edges(spark, book):
    clique_ids = range(100, 110 + TILE_ROWS)
    data_dir = book(
        customers=[
            *make_customer_chain([1, 2, 3]),
            *(customer(key, email="none@x.example") for key in clique_ids),
        ],
        payment_instruments=make_instruments(
            *((key, "bank", "payroll") for key in (1, *clique_ids[:40]))
        ),
    )
    edges = (
        identity.identity_edges(spark, data_dir)
        .select("source_uid", "target_uid")
        .toArrow()
    )
    reference_sql = (
        f"SELECT source_uid, target_uid FROM ({identity_sql.IDENTITY_EDGES})"
    )
    assert sorted(zip(*edges.to_pydict().values())) == sorted(
        fetch_sql_rows(reference_sql, data_dir)
    )


@pytest.fixture
def wide_accounts(book):
    """Build two accounts with many shared identifiers, overlapping cliques and a linked chain."""
    rng = random.Random(5)
    instruments = []
    for i in range(WIDE_ACCOUNT_THRESHOLD + 5):
        id_type, hub = rng.choice(["card", "bank"]), f"hub-{i}"
        instruments += [(key, id_type, hub) for key in (98, 99, rng.randint(10, 70))]
    for i in range(13):
        clique_ids = (99, *rng.sample(range(50, 90), 18))
        instruments += [(key, "card", f"crowd-{i}") for key in clique_ids]
    return book(
        customers=[
            *map(customer, range(10, 100)),
            *make_customer_chain(range(900, 915)),
        ],
        merchants=[merchant(1, business_card_fingerprint="crowd-0")],
        payment_instruments=make_instruments(*instruments, (900, "card", "crowd-1")),
    )


@pytest.mark.parametrize("job", ["strong_link_components", "largest_cluster_figure"])
def test_wide_account_results_match_reference_sql(spark, wide_accounts, job):
    result_df = getattr(identity, job)(spark, wide_accounts)
    assert_matches_sql(result_df, getattr(identity_sql, job.upper()), wide_accounts)


@pytest.mark.parametrize("source", ["awkward_book", "wide_accounts"])
def test_merchant_link_paths_are_valid_shortest_paths(spark, request, source):
    data_dir = request.getfixturevalue(source)
    paths = identity.merchant_link_paths(spark, data_dir).collect()
    graph = ReferenceGraph(data_dir)
    assert_same_rows(
        [row[:3] for row in paths],
        fetch_sql_rows(identity_sql.MERCHANT_DISTANCES, data_dir),
    )
    for merchant_id, customer_id, hops, path in paths:
        nodes = path.split(">")
        assert [nodes[0], *nodes[hops:]] == [f"m_{merchant_id}", f"c_{customer_id}"]
        assert all(dst in graph.kinds[src] for src, dst in zip(nodes, nodes[1:]))


def test_approx_reach_is_within_one_for_small_counts(spark, awkward_book):
    exact = sort_rows(fetch_sql_rows(identity_sql.EXACT_ACCOUNT_REACH, awkward_book))
    estimated = sort_rows(identity.approx_account_reach(spark, awkward_book))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], abs=1
        )


def test_approx_reach_is_within_five_percent_for_large_counts(spark, book):
    clique = [customer(key, email="link1.1@x.example") for key in range(10, 20_010)]
    reach_df = identity.approx_account_reach(
        spark, book(customers=[*make_customer_chain([1, 2, 3]), *clique])
    )
    assert reach_df.filter("node_id = 1").first()[2:] == pytest.approx(
        (2, 3, 20_003), rel=0.05
    )


def test_figure_outputs_contain_selected_cluster_without_raw_identifiers(
    spark, book, output_dir
):
    data_dir = book(
        customers=[*make_customer_chain([1, 2, 3]), *make_customer_chain([7, 8])]
    )
    links_df = identity.merchant_cluster_figure(
        spark, data_dir, output_dir=output_dir, component_id="c_7"
    )
    assert sort_rows(links_df) == [("c_7", "c_8", "c_7"), ("c_8", "c_7", "c_7")]
    identity.largest_cluster_figure(spark, data_dir, output_dir=output_dir)
    identity.identity_identifiers(spark, data_dir, output_dir=output_dir)
    hub_links_df = (
        OutputStore(spark, output_dir).table("largest_cluster_figure/links").read()
    )
    assert sort_rows(hub_links_df.select("node_uid")) == [
        ("c_1",),
        ("c_2",),
        ("c_2",),
        ("c_3",),
    ]
    hub_nodes_df = (
        OutputStore(spark, output_dir).table("largest_cluster_figure/hubs").read()
    )
    assert sort_rows(hub_nodes_df.select("hub")) == sort_rows(
        hub_links_df.select("hub").distinct()
    )
    text = read_folder_text(output_dir)
    assert "Customer 7" in text and "x.example" not in text and "L1." not in text


def test_refresh_merges_only_changed_rows_and_can_revert_them(spark, book, output_dir):
    def run_refresh():
        changes_df = identity.identity_components_refresh(
            spark, data_dir, output_dir=output_dir
        )
        return sort_rows(changes_df), labels(components_table.read())

    customers = make_customer_chain([1, 2, 3])
    data_dir = book(
        customers=customers, change_feed=[change(1, 0, 2, "DELETE"), change(2, 0, 4)]
    )
    store = OutputStore(spark, output_dir)
    key_columns = ["node_type", "node_id"]
    components_table = KeyedTable(store, "current_identity_components", key_columns)
    assert run_refresh() == (
        [("c_2", "c_1", None), ("c_3", "c_1", "c_3"), ("c_4", None, "c_4")],
        {"c_1": "c_1", "c_3": "c_3", "c_4": "c_4"},
    )
    run_refresh()
    assert components_table.last_sequence() == 1
    add_file(
        data_dir, "change_feed", [change(3, 5, 2, "INSERT", customer_row=customers[1])]
    )
    assert run_refresh() == (
        [("c_4", None, "c_4")],
        {"c_1": "c_1", "c_2": "c_1", "c_3": "c_1", "c_4": "c_4"},
    )


def test_refresh_relabels_unchanged_accounts_linked_by_instruments(spark, book):
    card_reassignment = change(
        1,
        0,
        3,
        target_table="payment_instruments",
        instrument_id=0,
        instrument_row={"instrument_type": "card", "card_fingerprint": "moved"},
    )
    data_dir = book(
        customers=[customer(key) for key in (1, 2, 3, 5)],
        payment_instruments=make_instruments(
            (1, "card", "moved"),
            (2, "card", "moved"),
            (4, "bank", "early"),
            (5, "bank", "early"),
        ),
        change_feed=[card_reassignment, change(2, 0, 4, "INSERT")],
    )
    assert sort_rows(identity.identity_components_refresh(spark, data_dir)) == [
        ("c_2", "c_1", "c_2"),
        ("c_3", "c_3", "c_2"),
        ("c_4", None, "c_4"),
        ("c_5", "c_5", "c_4"),
    ]


def collect_communities(spark, data_dir, max_size):
    communities = defaultdict(set)
    for row in identity.cluster_communities(
        spark, data_dir, max_size=max_size
    ).collect():
        communities[row.community_id, row.community_size].add(format_node_uid(row))
    assert all(
        key == (min(members), len(members)) for key, members in communities.items()
    )
    return list(communities.values())


def test_rings_joined_by_bridge_edges_form_separate_communities(spark, book):
    rings = [range(start, start + 5) for start in (10, 20, 30)]
    id_types = ("card", "bank")
    instruments = [
        (key, id_type, f"{id_type}{ring[0]}")
        for ring in rings
        for key in ring
        for id_type in id_types
    ]
    bridges = [
        (14, "card", "a"),
        (20, "card", "a"),
        (24, "card", "b"),
        (30, "card", "b"),
    ]
    data_dir = book(
        customers=[customer(key) for ring in rings for key in ring]
        + make_customer_chain([1, 2]),
        payment_instruments=make_instruments(*instruments, *bridges),
    )
    communities = sorted(map(sorted, collect_communities(spark, data_dir, max_size=12)))
    assert communities == [[f"c_{key}" for key in ring] for ring in rings]


def test_increasing_weight_chain_merges_in_one_pass_and_converged_clusters_are_skipped(
    spark, book
):
    # Each edge has one more shared card than the last, so every node merges toward the chain's end.
    links = [(link, f"{link}.{card}") for link in range(1, 33) for card in range(link)]
    instruments = [
        (key, "card", card) for link, card in links for key in (link, link + 1)
    ]
    chain_ids = range(1, 34)
    clique_ids = range(100, 130)
    data_dir = book(
        customers=[customer(key) for key in [*chain_ids, *clique_ids]],
        payment_instruments=make_instruments(
            *instruments, *((key, "bank", "payroll") for key in clique_ids)
        ),
    )
    assignments = [
        (f"c_{key}", f"c_{keys[0]}") for keys in (chain_ids, clique_ids) for key in keys
    ]
    assignments = spark.createDataFrame(
        assignments, "account string, component_id string"
    )
    graph = LinkGraph.of_accounts(InputTables(spark, data_dir).accounts).within(
        assignments
    )
    with patch.object(splitting, "_suitors", wraps=splitting._suitors) as scoring_spy:
        grouped_df = splitting._assign_pool_groups(
            graph, splitting._assign_pool_keys(graph), 0.25
        )
    groups = grouped_df.select("component_id", "group").distinct().collect()
    assert sorted(row.component_id for row in groups) == ["c_1", "c_100"]
    components_per_pass = [
        {row.component_id for row in call.args[0].collect()}
        for call in scoring_spy.mock_calls
    ]
    assert components_per_pass == [{"c_1", "c_100"}, {"c_1"}]


def test_communities_are_connected_and_partition_oversized_components(
    spark, awkward_book
):
    graph = ReferenceGraph(awkward_book)
    communities = collect_communities(spark, awkward_book, max_size=5)
    sizes = [
        size
        for _, size, _, _ in fetch_sql_rows(identity_sql.COMPONENT_SIZES, awkward_book)
    ]
    assert (
        len(set().union(*communities))
        == sum(map(len, communities))
        == sum(n for n in sizes if n > 5)
    )
    for members in communities:
        assert set(graph.distances(min(members), members)) == members


def test_large_rings_stay_intact_when_linked_by_high_frequency_identifier(spark, book):
    rings = [range(100, 121), range(200, 400)]
    payroll_ids = range(10_000, 60_000)
    members = [(key, f"ring{ring[0]}") for ring in rings for key in ring]
    data_dir = book(
        customers=[
            *(customer(key, email=name, tax_id=name) for key, name in members),
            *map(customer, [1, 2, *payroll_ids]),
        ],
        payment_instruments=make_instruments(
            *(
                (key, "card", name)
                for key, name in [*members, (1, "home"), (2, "home")]
            ),
            *((key, "bank", "payroll") for key in [1, *rings[0], 200, *payroll_ids]),
        ),
    )
    communities_df = identity.cluster_communities(spark, data_dir)
    assert set(
        communities_df.select("community_id", "community_size", "tie")
        .distinct()
        .collect()
    ) == {
        *[("c_1", 2, "close"), ("c_100", 21, "close")],
        *[("c_200", 200, "close"), ("c_10000", 50_000, "crowd")],
    }


def test_pair_forms_community_when_each_identifier_has_higher_weight_holder(
    spark, book
):
    cliques = [range(100, 199), range(200, 299)]
    instruments = [(key, "card", "joint") for key in (1, 2, 10)]
    instruments += [(key, "bank", "joint") for key in (1, 2, 20)]
    instruments += [
        (key, "card", f"home{key // 10}.{n}")
        for key in (10, 11, 20, 21)
        for n in range(3)
    ]
    instruments += [
        (key, "bank", f"payroll{n}") for n in (1, 2) for key in (n, *cliques[n - 1])
    ]
    data_dir = book(
        customers=[customer(key) for key in {key for key, _, _ in instruments}],
        payment_instruments=make_instruments(*instruments),
    )
    expected = [
        {f"c_{key}" for key in keys} for keys in [(1, 2), (10, 11), (20, 21), *cliques]
    ]
    assert sorted(collect_communities(spark, data_dir, max_size=20), key=min) == sorted(
        expected, key=min
    )


@pytest.mark.parametrize("size", [22, 200])
def test_rings_stay_intact_and_separate_when_other_identifiers_differ(
    spark, book, size
):
    rings = [range(start, start + size) for start in (1000, 2000)]
    payroll_ids = range(10_000, 40_000)
    members = [(key, f"ring{ring[0]}") for ring in rings for key in ring]
    instruments = [
        (key, "card", name)
        for key, name in [*members, (1000, "bridge"), (2000, "bridge")]
    ]
    for (key, _), employers in zip(members, combinations(range(30), 2)):
        instruments += [(key, "bank", f"payroll{n}") for n in employers]
    instruments += [(key, "bank", f"payroll{key % 30}") for key in payroll_ids]
    # The first ring shares each identifier with a non-member, so only a combination identifies it.
    non_members = [
        customer(1, email="ring1000"),
        customer(2, tax_id="ring1000"),
        customer(3),
    ]
    data_dir = book(
        customers=[
            *(customer(key, email=name, tax_id=name) for key, name in members),
            *non_members,
            *map(customer, payroll_ids),
        ],
        payment_instruments=make_instruments(*instruments, (3, "card", "ring1000")),
    )
    communities_df = identity.cluster_communities(spark, data_dir)
    assert set(
        communities_df.select("community_id", "community_size", "tie")
        .distinct()
        .collect()
    ) == {
        *[("c_1", size + 3, "close"), ("c_2000", size, "close")],
        *((f"c_{key}", 1000, "crowd") for key in payroll_ids[:30]),
    }


def test_matches_duplicate_accounts_but_not_households_or_payroll_groups(
    spark, book, output_dir
):
    def make_account(key, owner, **overrides):
        dob = f"{1950 + owner % 50}-{1 + owner % 11:02d}-{1 + owner % 27:02d}"
        return customer(key, **({"tax_id": f"T-{owner}", "dob": dob} | overrides))

    originals = [make_account(key, key) for key in range(1000, 3000)]
    duplicates = [
        make_account(key + 3000, key, tax_id=f"t {key}") for key in range(1000, 1030)
    ]
    duplicates += [
        make_account(key + 3000, key, email=f"c{key}@mail.example")
        for key in range(1030, 1060)
    ]
    blank_accounts = [customer(key, email="", tax_id=" ", dob="") for key in range(5)]
    household_cards = [(key, "card", f"home{key // 2}") for key in range(1100, 1200)]
    payroll = [(key, "bank", "payroll") for key in range(2000, 2600)]
    wide_account_cards = [
        (key, "card", f"k{n}")
        for n in range(WIDE_ACCOUNT_THRESHOLD + 1)
        for key in (1300, 1301 + n)
    ]
    data_dir = book(
        customers=originals + duplicates + blank_accounts,
        payment_instruments=make_instruments(
            *household_cards, *payroll, *wide_account_cards
        ),
    )
    groups = defaultdict(set)
    for row in identity.weighted_identity_matching(
        spark, data_dir, output_dir=output_dir
    ).collect():
        groups[row.match_group, row.match_probability > 0.5].add(row.node_uid)
    matched = sorted(
        sorted(members) for (_, is_match), members in groups.items() if is_match
    )
    assert matched == [[f"c_{key}", f"c_{key + 3000}"] for key in range(1000, 1060)]
    assert sorted(map(len, groups.values())) == [2] * (
        60 + 50 + WIDE_ACCOUNT_THRESHOLD + 1
    ) + [600]
    weights_df = OutputStore(spark, output_dir).table("match_weights").read()
    bits = dict(weights_df.select("attribute", "agreement_bits").collect())
    assert (
        min(bits["tax_id"], bits["dob"]) > 8
        and bits["region"] < 1
        and weights_df.first().converged
    )


def test_each_pair_sharing_an_identifier_gets_expected_match_weight(spark, book):
    rng = random.Random(6)
    fields = ("email", "tax_id", "dob", "region")
    attrs_by_id = {
        key: {(field, rng.choice("vwxyz")) for field in fields} for key in range(40)
    }
    instruments = [
        (key, id_type, rng.choice("abcdef"))
        for key in attrs_by_id
        for id_type in ("card", "bank") * 2
    ]
    for i in range(2 * WIDE_ACCOUNT_THRESHOLD):
        owners = {0, rng.choice([1, *attrs_by_id])}
        instruments += [(key, ("card", "bank")[i % 2], f"hoard{i}") for key in owners]
    customers = [customer(key, **dict(attrs)) for key, attrs in attrs_by_id.items()]
    for key, *value in instruments:
        attrs_by_id[key].add(tuple(value))
    value_counts = Counter(value for attrs in attrs_by_id.values() for value in attrs)

    data_dir = book(
        customers=customers, payment_instruments=make_instruments(*instruments)
    )
    groups, model = matching.match_accounts(InputTables(spark, data_dir).accounts)

    def compute_expected_weight(shared_attrs):
        if not any(field not in ("dob", "region") for field, _ in shared_attrs):
            return None
        bits = {field: model.disagreement_bits(field) for field in matching.ATTRIBUTES}
        for field, value in shared_attrs:
            likelihood_ratio = (
                model.same_party[field] * 39 / (value_counts[field, value] - 1)
            )
            bits[field] = max(bits[field], math.log2(likelihood_ratio))
        return sum(bits.values())

    expected = [
        (
            f"c_{left}",
            f"c_{right}",
            compute_expected_weight(attrs_by_id[left] & attrs_by_id[right]),
        )
        for left, right in combinations(attrs_by_id, 2)
    ]
    pairs_df = spark.createDataFrame(
        [row[:2] for row in expected], ["left_uid", "right_uid"]
    )
    scored_df = matching.score_pairs(groups, pairs_df).select(
        *pairs_df.columns, "match_weight"
    )
    assert_same_rows(scored_df, expected)


def test_calibration_uses_latest_check_outcome_per_pair(spark, book):
    outcomes = [
        (1, 2, "different"),
        (2, 1, "same_party"),
        (3, 4, "different"),
        (1, 3, "different"),
    ]
    outcomes += [(1, 4, "different"), (1, 4, "inconclusive")]
    outcomes += [(1, 1, "same_party"), (1, 9, "different")]
    checks = [
        {
            "check_id": key,
            "customer_id": left,
            "other_customer_id": right,
            "outcome": outcome,
        }
        for key, (left, right, outcome) in enumerate(outcomes)
    ]
    customers = [customer(key, tax_id=f"T{(key + 1) // 2}") for key in range(1, 5)]
    data_dir = book(customers=customers, identity_checks=checks)
    report_df = identity.identity_match_calibration(spark, data_dir)
    assert [row[:3] for row in sort_rows(report_df)] == [
        ("", 1, 0),
        ("tax_id,dob,region", 2, 1),
    ]


def test_refresh_reports_no_changes_for_empty_feed_and_rejects_new_hop_limit(
    spark, book, output_dir
):
    data_dir = book(customers=make_customer_chain(range(1, 7)))
    changes_df = identity.identity_components_refresh(
        spark, data_dir, output_dir=output_dir, max_hops=2
    )
    assert changes_df.isEmpty()
    with pytest.raises(ValueError, match="reach 2 links"):
        identity.identity_components_refresh(spark, data_dir, output_dir=output_dir)


@pytest.mark.parametrize("few_records", [0, refresh.FEW_RECORDS])
def test_refresh_relabels_only_affected_components_and_stores_no_raw_identifiers(
    spark, book, tmp_path, monkeypatch, few_records
):
    monkeypatch.setattr(refresh, "FEW_RECORDS", few_records)
    method = "windowed_labels" if few_records else "hop_labels"
    customers = [
        *make_customer_chain(range(100, 113)),
        *make_customer_chain(range(200, 230)),
        *make_customer_chain([7, 8]),
    ]
    data_dir = book(customers=customers, change_feed=[change(1, 0, 100)])
    with patch.object(refresh, method, wraps=getattr(refresh, method)) as labeling_spy:
        with patch("duebook.sources.scratch.shared_root", return_value=str(tmp_path)):
            changes = sort_rows(identity.identity_components_refresh(spark, data_dir))
    assert changes == [(f"c_{key}", "c_100", "c_101") for key in range(101, 111)]
    labeling_input = labeling_spy.call_args.args[0]
    relabeled = {
        row.account
        for row in (
            labeling_input if few_records else labeling_input.holdings
        ).collect()
    }
    # The updated account no longer shares an identifier, so it is in the rows but not the graph.
    assert relabeled == {f"c_{key}" for key in range(100 if few_records else 101, 113)}
    assert ".example" not in read_folder_text(
        tmp_path
    ) and "TX-C" not in read_folder_text(tmp_path)


@pytest.mark.parametrize("account", ["c_1", "c_9", "c_120"])
def test_neighborhood_labeling_matches_full_graph_cluster(spark, book, account):
    ids = [*range(130, 109, -1), *range(131, 141), 100, *range(141, 170)]
    data_dir = book(
        customers=[
            *make_customer_chain(ids),
            *make_customer_chain([3, 1, 2]),
            customer(9),
        ]
    )
    rows = fetch_sql_rows(identity_sql.IDENTITY_COMPONENTS, data_dir)
    expected_labels = {f"c_{key}": label for _, key, label in rows if key != 9}
    graph = LinkGraph.of_accounts(InputTables(spark, data_dir).accounts)
    local_labels = dict(Clusters.near(graph, account).labels.collect())
    assert len(local_labels) < len(expected_labels)

    def get_cluster(label_by_uid):
        return {
            entry
            for entry in label_by_uid.items()
            if entry[1] == label_by_uid.get(account)
        }

    assert get_cluster(local_labels) == get_cluster(expected_labels)


@pytest.fixture
def small_graph(book):
    """Build a graph where three customers share an email and one shares a card with a merchant.

    Two more customers have differently formatted versions of the first one's email or tax ID.
    """
    return book(
        customers=[
            *(customer(key, email="a@x.example") for key in (1, 2, 3)),
            customer(4, email=" A@x.example ", dob=""),
            customer(5, email="", tax_id="tx c1", dob=""),
        ],
        merchants=[merchant(1, owner_email="")],
        payment_instruments=make_instruments(
            *[(3, "card", "card-m1")] * 2, (9, "bank", "unknown")
        ),
    )


def test_hub_links_deduplicate_holders_of_shared_identifiers(spark, small_graph):
    holders_by_hub = defaultdict(list)
    for row in sorted(identity.identity_hub_links(spark, small_graph).collect()):
        holders_by_hub[row.hub, row.id_type, row.holders].append(row.node_uid)
    assert sorted((*hub[1:], holders) for hub, holders in holders_by_hub.items()) == [
        ("card", 2, ["c_3", "m_1"]),
        ("email", 3, ["c_1", "c_2", "c_3"]),
    ]


def test_entropy_counts_distinct_holders(spark, small_graph):
    report = {
        row[0]: row[1:]
        for row in identity.identifier_entropy(spark, small_graph).collect()
    }
    assert report["email"] == pytest.approx((4, 2, 1, 3, 3, 2 - 0.75 * math.log2(3)))
    assert report["tax_id"] == pytest.approx((6, 6, 0, 1, 0, math.log2(6)))
    assert (report["card"], report["bank"]) == (
        (2, 1, 1, 2, 1, 0.0),
        (0, 0, 0, 0, 0, 0.0),
    )


def test_guarded_components_ignore_only_identifiers_above_max_holders(
    spark, small_graph
):
    def run_guarded(limit):
        rows = identity.identity_components_guarded(
            spark, small_graph, max_holders=limit
        ).collect()
        return [(row.component_id, row.ignored_identifiers) for row in sorted(rows)]

    assert run_guarded(2) == [
        ("c_1", 1),
        ("c_2", 1),
        ("c_3", 1),
        ("c_4", 0),
        ("c_5", 0),
        ("c_3", 0),
    ]
    assert run_guarded(3) == [*[("c_1", 0)] * 3, ("c_4", 0), ("c_5", 0), ("c_1", 0)]


def test_email_and_tax_id_variants_link_after_normalization(spark, small_graph):
    normalized_labels = labels(
        identity.identity_components_normalized(spark, small_graph)
    )
    assert normalized_labels == dict.fromkeys(
        ["c_1", "c_2", "c_3", "c_4", "c_5", "m_1"], "c_1"
    )


def test_link_evidence_reports_hashes_and_holder_counts_by_type(spark, small_graph):
    assert sort_rows(identity.cluster_link_evidence(spark, small_graph)) == [
        ("c_1", "card", hashlib.sha256(b"card-m1").hexdigest(), 1, 1),
        ("c_1", "email", hashlib.sha256(b"a@x.example").hexdigest(), 3, 0),
    ]


def test_fraud_proximity_stops_at_ten_hops_and_breaks_ties_by_lowest_id(spark, book):
    customers = make_customer_chain([10, 50, 9, *range(101, 112)])
    customers[0]["is_confirmed_fraud"] = customers[2]["is_confirmed_fraud"] = 1
    expected = [
        (10, 0, 10),
        (9, 0, 9),
        (50, 1, 9),
        *((100 + n, n, 9) for n in range(1, 11)),
    ]
    proximity_df = identity.fraud_proximity(spark, book(customers=customers))
    assert_same_rows(proximity_df.drop("node_type"), expected)


def test_fraud_risk_propagation_converges_for_linked_pair(spark, book):
    pair = [
        customer(1, is_confirmed_fraud=1),
        customer(2, tax_id="TX-C1", is_confirmed_fraud=2),
    ]
    scores_df = identity.fraud_risk_propagation(
        spark, book(customers=[*pair, customer(3)])
    )
    assert_same_rows(
        scores_df, [("customer", 1, 0.15 + 0.85 / 2), ("customer", 2, 0.85 / 2)]
    )


def test_device_farm_is_detected_unless_excluded_by_max_holders(spark, book):
    farm_ids = range(10, 40)
    sighting = {"node_type": "customer", "signal": "device", "value": "d"}
    data_dir = book(
        customers=[*map(customer, farm_ids), customer(5, tax_id="TX-C11")],
        device_sightings=[sighting | {"node_id": key} for key in farm_ids],
    )
    linked_rows = identity.device_linked_components(spark, data_dir).collect()
    assert {row[3:] for row in linked_rows} == {("c_10", 31, 0)}
    guarded_rows = identity.device_linked_components(
        spark, data_dir, max_holders=29
    ).collect()
    assert Counter(row[4:] for row in guarded_rows) == {
        (1, 1): 29,
        (2, 1): 1,
        (2, 0): 1,
    }
