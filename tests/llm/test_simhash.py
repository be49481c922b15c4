"""Test SimHash components against a reference using per-bit voting and all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from duebook.llm import jobs, simhash
from duebook.llm.corpus import read_table
from tests.comparing import get_final_plan
from tests.llm.samples import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_components(fingerprint_rows, max_distance=4):
    bits = np.array([bits for _, bits in fingerprint_rows], "u8")
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.array(
        [np.inf if doc_id is None else doc_id for doc_id, _ in fingerprint_rows]
    )
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, np.inf).min(axis=1)
    ):
        labels = min_labels
    return [
        (*row, None if np.isinf(label) else int(label))
        for row, label in zip(fingerprint_rows, labels)
    ]


@pytest.mark.parametrize(
    "max_distance, tile", [(4, simhash.TILE_SIZE), (4, 3), (1, 3), (7, 8)]
)
def test_chains_and_dense_clusters_match_reference(spark, max_distance, tile):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        flipped_bits = rng.sample(
            range(64), rng.choice([1, max_distance, max_distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(12) << 52 for _ in range(60)]
    fingerprint_rows = list(enumerate(rng.sample(fingerprints, len(fingerprints))))
    df = documents(
        spark,
        [(i, to_signed_int64(b)) for i, b in fingerprint_rows],
        "doc_id long, bits long",
    )
    df = df.withColumn("fingerprint", df.bits)
    assert sort_rows_null_safe(
        simhash.cluster_fingerprints(df, max_distance, tile)
    ) == sort_rows_null_safe(
        (doc_id, to_signed_int64(bits), component_id)
        for doc_id, bits, component_id in expected_components(
            fingerprint_rows, max_distance
        )
    )


def test_edge_case_rows_match_reference(cluster_like):
    rows = make_edge_case_rows()
    expected = expected_components(
        [(doc_id, fingerprint(text)) for doc_id, text in rows]
    )
    components = simhash.near_duplicate_components(documents(cluster_like, rows))
    assert sort_rows_null_safe(components) == sort_rows_null_safe(
        (doc_id, to_signed_int64(bits), component_id)
        for doc_id, bits, component_id in expected
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark, cluster_like):
    text = generate_text(1, 3000)
    expected_rows = [
        (1, text),
        (2, None),
        (None, generate_text(2)),
        (8, generate_text(3)),
        (8, generate_text(4)),
    ]
    duplicate_rows = [
        (1, text),
        (3, text + " more"),
        (None, text.upper()),
        (4, " "),
        (None, generate_text(2)),
    ]
    deduplicated = simhash.drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows)
    )
    assert deduplicated.columns == documents(spark, []).columns
    assert sort_rows_null_safe(deduplicated) == sort_rows_null_safe(
        documents(spark, expected_rows)
    )
    assert (
        len(
            re.findall(
                r"ShuffleQueryStage\nOutput.*\b(row|text)#",
                get_final_plan(deduplicated),
            )
        )
        == 1
    )


def test_empty_input_produces_no_components(spark):
    assert simhash.near_duplicate_components(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_book):
    fingerprint_rows = [
        (d.doc_id, fingerprint(d.text))
        for d in read_table(spark, sample_book).collect()
    ]
    assert sort_rows_null_safe(
        jobs.simhash_components(spark, sample_book)
    ) == sort_rows_null_safe(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected_components(fingerprint_rows)
    )
