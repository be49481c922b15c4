"""Tests for node degrees when accounts hold many high-frequency identifiers."""

import random

import pytest

from duebook.operators.identity.structure import compute_degrees
from tests.graphs import build_link_graph


@pytest.mark.parametrize("crowd, max_counted", [(1, 0), (8, 2), (16, 10), (1000, 10)])
def test_degrees_are_independent_of_thresholds(cluster_like, crowd, max_counted):
    rng = random.Random(5)
    shared_sets = [
        set(rng.sample(range(14), size)) for size in [0, 0, 0, 1, 1, 2, 3, 5, 12] * 4
    ]
    cards_by_account = {
        f"c_{n}": rng.choice(shared_sets) | set(rng.sample(range(100, 200), 2))
        for n in range(150)
    }
    expected_degrees = {
        account: sum(bool(cards & other) for other in cards_by_account.values()) - 1
        for account, cards in cards_by_account.items()
    }
    rows = [
        (account, "card", value)
        for account, cards in cards_by_account.items()
        for value in cards
    ]
    identifiers_df = cluster_like.createDataFrame(
        rows, "account string, id_type string, value long"
    )
    actual = dict(
        compute_degrees(build_link_graph(identifiers_df), crowd, max_counted).collect()
    )
    assert actual == {
        account: degree for account, degree in expected_degrees.items() if degree
    }


def test_degrees_scale_to_ring_with_many_shared_cards_without_enumerating_edges(spark):
    uid_expr = "concat('c_', id) AS account"
    emails_df = spark.range(50_000).selectExpr(uid_expr, "'email'", "0")
    cards_df = spark.range(20_000).selectExpr(
        uid_expr, "'card'", "explode(sequence(1, 12))"
    )
    graph = build_link_graph(
        emails_df.union(cards_df).toDF("account", "id_type", "value")
    )
    assert dict(compute_degrees(graph).groupBy("degree").count().collect()) == {
        49_999: 50_000
    }
