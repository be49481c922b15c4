"""Test the byte transducer against regexes and the audit against running every filter order."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import byte_transducer, jobs, jobs_sql
from duebook.llm.filter_audit import audit_filters
from tests.comparing import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def expected_counts(text):
    words = split_words(text)
    n_uppercase, n_symbols = (
        len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[#$%&*|]")
    )
    return len(words), len(set(words)), n_uppercase, len(text), n_symbols


def assert_counts_match(texts):
    counts = byte_transducer.compute_text_counts(pa.array(texts, pa.string()))
    assert list(zip(*counts.values())) == list(map(expected_counts, texts))


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAZ[@#| \n\x0b\x00\x1c\x85é中😀", max_size=200), min_size=1, max_size=6
    )
)
def test_counts_match_reference_across_lane_boundaries(texts):
    assert_counts_match(texts)


def test_counts_match_reference_for_edge_case_and_long_texts():
    assert_counts_match(
        [text or "" for text in EDGE_CASE_TEXTS] + [generate_text(0, 200_000)]
    )


def test_resolves_word_hash_collisions_by_comparing_bytes(monkeypatch):
    monkeypatch.setattr(byte_transducer, "_mixed", np.zeros_like)
    long_words = f"{'x' * 20}a {'x' * 20}b {'x' * 20}a a\x00 a"
    assert_counts_match([generate_text(0, 200), generate_text(0, 200), long_words])


def expected_audit(rows, labels):
    def get_failed_filters(doc_id, text):
        n_words, n_distinct, n_uppercase, n_chars, n_symbols = expected_counts(
            text or ""
        )
        matching_ids = [
            i for i, other, _ in rows if (other or "") == (text or "") and i is not None
        ]
        is_duplicate = doc_id is not None and min(matching_ids) < doc_id
        failure_flags = (
            n_words < 50,
            100 * n_distinct < 65 * n_words,
            100 * n_uppercase > 5 * n_chars,
            n_symbols,
        )
        return {
            filter_id
            for filter_id, fails in zip("ABCDE", [*failure_flags, is_duplicate])
            if fails
        }

    high_quality_ids, toxic_ids = (
        {row[0] for row in labels if row[col_idx] == 1} - {None} for col_idx in (1, 2)
    )
    for source_key in {source or "" for *_, source in rows}:
        docs = [
            (i, get_failed_filters(i, text))
            for i, text, source in rows
            if (source or "") == source_key
        ]
        audit_rows, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                dropped_ids = [i for i, failed in remaining if filter_id in failed]
                remaining = [
                    (i, failed) for i, failed in remaining if filter_id not in failed
                ]
                failure_sets = [failed for _, failed in docs if filter_id in failed]
                shapley[filter_id] += len(dropped_ids)
                counts = (
                    len(remaining),
                    len(dropped_ids),
                    len(failure_sets) - len(dropped_ids),
                    failure_sets.count({filter_id}),
                )
                dropped_per_label = (
                    sum(i in labelled_ids for i in dropped_ids)
                    for labelled_ids in (high_quality_ids, toxic_ids)
                )
                audit_rows.append(
                    (
                        filter_id,
                        (source_key, "".join(order), step, *counts, *dropped_per_label),
                    )
                )
        yield from (
            (*audit_row, shapley[filter_id]) for filter_id, audit_row in audit_rows
        )


def test_audit_matches_sequential_filtering_for_all_permutations(cluster_like):
    rng = random.Random(0)

    def make_random_text():
        syllables = rng.choice(["ka lo", "a b c d e f"])
        body = generate_text(rng.randint(0, 5), rng.choice([49, 50, 51]), syllables)
        return rng.choice([str, str, str.title])(body) + rng.choice(["", "", "#"])

    texts = [
        *make_edge_case_rows(3000),
        *((100 + i, make_random_text()) for i in range(150)),
    ]
    rows = [(*row, rng.choice(["web", "web", "books", "", None])) for row in texts]
    labelled_ids = rng.choices([doc_id for doc_id, _ in texts], k=150) + [None, 999]
    labels = [
        (i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in labelled_ids
    ]
    docs_df = documents(cluster_like, rows, SCHEMA)
    labels_df = documents(cluster_like, labels, LABELS_SCHEMA)
    assert sort_rows_null_safe(
        audit_filters(docs_df, labels_df)
    ) == sort_rows_null_safe(expected_audit(rows, labels))


def test_custom_filters_match_hand_computed_results(spark):
    docs_df = documents(spark, [(1, "a"), (2, "#"), (3, "# b"), (4, "c d")])
    filters = {"s": "words < 2", "#": "symbols > 0"}
    assert sort_rows_null_safe(
        audit_filters(docs_df, documents(spark, [], LABELS_SCHEMA), filters, losses={})
    ) == [
        *[("", "#s", 1, 2, 2, 0, 1, 3), ("", "#s", 2, 1, 1, 1, 1, 3)],
        *[("", "s#", 1, 2, 2, 0, 1, 3), ("", "s#", 2, 1, 1, 1, 1, 3)],
    ]
    with pytest.raises(ValueError, match="single character"):
        audit_filters(docs_df, docs_df, {"short": "words < 2"})


def test_empty_input_returns_no_rows(spark):
    assert audit_filters(
        documents(spark, [], SCHEMA), documents(spark, [], LABELS_SCHEMA)
    ).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, sample_book):
    audit_df = jobs.filter_interactions(spark, sample_book)
    assert_matches_sql(audit_df, jobs_sql.FILTER_INTERACTIONS, sample_book)
