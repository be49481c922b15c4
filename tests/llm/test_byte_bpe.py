"""Test the segment-tree BPE encoder against tiktoken."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import byte_bpe, jobs
from duebook.llm.corpus import read_table
from duebook.llm.vocabularies import (
    SPLIT_PATTERN,
    read_ranks,
    pretokenize,
    resolve_tokenizer_path,
)
from tests.llm.samples import sort_rows_null_safe, documents, make_edge_case_rows

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def expected_ids():
    ranks = read_ranks(resolve_tokenizer_path(RANKS_FILE))
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(reference.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def encode():
    encoder = byte_bpe.SegmentTreeEncoder(resolve_tokenizer_path(RANKS_FILE))

    def encode_batch(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        return [ids[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]

    return encode_batch


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab's1. \n\t\x1c\x85\xa0 　é中€😀", max_size=30), min_size=1))
def test_word_splitting_preserves_token_ids(encode, expected_ids, texts):
    assert encode(texts) == [expected_ids(text) for text in texts]


def test_pretokenize_matches_tiktoken_for_all_code_points(expected_ids):
    # The "'s" suffix stays intact after a letter or number, but is split after a symbol.
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    ranks = read_ranks(resolve_tokenizer_path(RANKS_FILE))
    piece_encoder = tiktoken.Encoding(
        "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    ids = [
        token_id
        for piece in pretokenize([text])
        for token_id in piece_encoder.encode_ordinary(piece)
    ]
    assert np.array_equal(ids, np.frombuffer(expected_ids(text), "<u4"))


@pytest.mark.parametrize("pieces", [3, 3000])
def test_rank_ties_merge_leftmost_first_in_small_and_large_batches(
    encode, expected_ids, pieces
):
    rng = random.Random(pieces)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 70)))
        for alphabet in ("a", "ab", "thein", "éж中", "=-")
        for _ in range(pieces)
    ]
    assert encode(texts) == [expected_ids(text) for text in texts]


def test_edge_case_rows_round_trip(spark, expected_ids):
    rows = make_edge_case_rows()
    ranks_file = resolve_tokenizer_path(RANKS_FILE)
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, rows), ranks_file), ranks_file
    )
    assert sort_rows_null_safe(decoded_df) == sort_rows_null_safe(
        (
            doc_id,
            len(expected_ids(text)) // 4,
            expected_ids(text),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )


def test_handles_empty_input_and_null_token_ids(spark):
    ranks_file = resolve_tokenizer_path(RANKS_FILE)
    assert byte_bpe.decode(
        byte_bpe.encode(documents(spark, []), ranks_file), ranks_file
    ).isEmpty()
    null_ids_df = spark.createDataFrame([(None, "stale")], "ids binary, decoded string")
    assert sort_rows_null_safe(byte_bpe.decode(null_ids_df, ranks_file)) == [
        (None, b"")
    ]


def test_round_trip_job_reports_digests_for_every_document(
    spark, sample_book, expected_ids
):
    def build_expected_row(doc):
        ids = expected_ids(doc.text)
        hashes = (
            hashlib.sha256(value).hexdigest() for value in (ids, doc.text.encode())
        )
        return doc.doc_id, len(ids) // 4, *hashes

    expected = map(build_expected_row, read_table(spark, sample_book).collect())
    assert sort_rows_null_safe(
        jobs.bpe_round_trip(spark, sample_book)
    ) == sort_rows_null_safe(expected)
