"""Tests for strong links (two shared identifier types) between accounts with many identifiers."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from duebook.operators.identity import components
from duebook.operators.identity.graph import neighbours
from tests.graphs import build_link_graph


@pytest.mark.parametrize("few", [2, 4, 64])
def test_clusters_are_independent_of_identifier_count_threshold(spark, few):
    rng = random.Random(3)
    identifier_pool = [
        (id_type, value) for id_type in ("bank", "card", "email") for value in range(60)
    ]
    identifier_counts = [2, 3, 3, 5] * 30 + [12] * 4
    ids_by_account = {
        f"c_{n}": set(rng.sample(identifier_pool, count))
        for n, count in enumerate(identifier_counts)
    }
    clusters = {}
    for left, right in combinations(ids_by_account, 2):
        if (
            len(
                {id_type for id_type, _ in ids_by_account[left] & ids_by_account[right]}
            )
            > 1
        ):
            merged = clusters.get(left, {left}) | clusters.get(right, {right})
            clusters |= dict.fromkeys(merged, merged)
    expected = {account: min(cluster) for account, cluster in clusters.items()}
    assert len(set(expected.values())) > 3

    rows = [
        (account, *identifier)
        for account, identifiers in ids_by_account.items()
        for identifier in identifiers
    ]
    graph = build_link_graph(
        spark.createDataFrame(rows, "account string, id_type string, value long")
    )
    labels_df = components.compute_exact_labels(
        components.build_strong_link_graph(graph, few)
    )
    assert dict(labels_df.collect()) == expected


def test_high_degree_accounts_avoid_join_fan_out_on_hot_keys(spark, monkeypatch):
    neighbour_counts = []

    def spy_neighbours(subset_df, identifiers_df):
        neighbour_counts.append(
            (neighbours_df := neighbours(subset_df, identifiers_df)).count()
        )
        return neighbours_df

    monkeypatch.setattr(components, "neighbours", spy_neighbours)
    account_expr = "concat('c_', id) AS account"
    hot_keys_df = spark.range(5000).selectExpr(
        account_expr, "explode(array('email', 'tax_id'))", "0"
    )
    cards_df = spark.range(20).selectExpr(
        account_expr, "'card'", "explode(sequence(id div 2 * 100, id div 2 * 100 + 69))"
    )
    identifiers_df = hot_keys_df.union(cards_df).toDF("account", "id_type", "value")
    strong_graph = components.build_strong_link_graph(build_link_graph(identifiers_df))
    assert strong_graph.holdings.agg(F.max("holders")).first()[0] == 5000
    assert neighbour_counts == [20 * 70 * 2]
