"""Tests for index-based incremental cluster refresh. All accounts and changes are synthetic."""

import random

import pytest

from duebook.operators.identity import refresh
from duebook.operators.identity.components import windowed_labels
from duebook.operators.identity.refresh import relabel_affected_accounts
from duebook.plans import identity, identity_sql
from duebook.plans.identity_store import IdentityStore
from duebook.sources.book import InputTables
from duebook.sources.literals import create_empty_df
from duebook.sources.metering import collect_metrics
from duebook.sources.stored import OutputStore
from tests.books import change, customer, make_instruments
from tests.comparing import assert_matches_sql, get_final_plan


@pytest.mark.parametrize("hops", [1, 10])
def test_labels_propagate_along_short_chain_in_one_stage(spark, hops):
    chain = [(f"c_{key}", key + offset) for key in range(10, 25) for offset in (0, 1)]
    edges_df = spark.createDataFrame(
        [*chain, ("c_1", 0), ("c_1", 0)], "account string, identifier int"
    )
    labels_df = windowed_labels(edges_df, hops)
    assert sorted(labels_df.collect()) == [
        (f"c_{k}", f"c_{max(k - hops, 10)}") for k in range(10, 25)
    ]
    assert "Exchange" not in get_final_plan(labels_df)


@pytest.mark.parametrize("few_records", [0, refresh.FEW_RECORDS])
def test_random_merges_and_splits_match_full_rebuild(
    spark, book, monkeypatch, few_records
):
    monkeypatch.setattr(refresh, "FEW_RECORDS", few_records)
    rng = random.Random(1)

    def make_identifiers():
        return {
            "email": f"{rng.randrange(400)}@x.example",
            "tax_id": f"T{rng.randrange(600)}",
        }

    def make_change(change_id):
        key = rng.randrange(260)
        operation = rng.choice(["INSERT", "UPDATE", "DELETE"])
        if change_id % 2:
            return change(
                change_id, rng.randrange(9), key, operation, make_identifiers()
            )
        card = {
            "instrument_type": "card",
            "card_fingerprint": f"card{rng.randrange(150)}",
        }
        target = {
            "target_table": "payment_instruments",
            "instrument_id": rng.randrange(170),
        }
        return change(
            change_id, rng.randrange(9), key, operation, instrument_row=card, **target
        )

    cards = [
        (rng.randrange(260), "card", f"card{rng.randrange(150)}") for _ in range(150)
    ]
    input_dir = book(
        customers=[customer(key, **make_identifiers()) for key in range(200)],
        payment_instruments=make_instruments(*cards),
        change_feed=[make_change(change_id) for change_id in range(40)],
    )
    relabeled_df = identity.identity_components_refresh(spark, input_dir)
    assert_matches_sql(
        relabeled_df, identity_sql.IDENTITY_COMPONENTS_REFRESH, input_dir
    )
    assert relabeled_df.count() > 20


def test_small_change_batch_reads_small_fraction_of_index(spark, book, output_dir):
    def make_shared_email(key):
        return {"email": f"couple{key // 2}@x.example"}

    email_changes = [
        change(key, 0, key, row=make_shared_email(key + 2))
        for key in range(10_000, 20_000, 2000)
    ]
    noop_changes = [change(key, 0, key, row=make_shared_email(key)) for key in range(5)]
    customers = [customer(key, **make_shared_email(key)) for key in range(20_000)]
    # Shrink Parquet pages so page skipping works as it would with normal pages on a large dataset.
    spark = spark.newSession()
    spark.conf.set("parquet.page.row.count.limit", 100)
    source = InputTables(
        spark, book(customers=customers, change_feed=email_changes + noop_changes)
    )
    store = IdentityStore(OutputStore(spark, output_dir))
    store.rebuild(source.accounts)
    index = store.index(source.accounts)
    with collect_metrics() as metrics:
        labels_df = relabel_affected_accounts(
            index, source.change_feed, create_empty_df(spark, "account string")
        )
    assert {row.account for row in labels_df.collect()} == {
        f"c_{event['customer_id'] + offset}"
        for event in email_changes
        for offset in range(4)
    }
    assert metrics.rows_read < 0.1 * (index.records.count() + index.keys.count())
