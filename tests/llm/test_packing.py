"""Test best-fit packing against a linear scan, and tokenization against the tokenizers library."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from duebook.llm import jobs, packing
from duebook.llm.corpus import read_table
from duebook.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import (
    sort_rows_null_safe,
    documents,
    make_edge_case_rows,
    generate_text,
    xxhash64,
)

VOCABULARY_FILE = "byte_bpe_50k.json"


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(VOCABULARY_FILE)))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end])


def get_sequence_lengths(packed_rows):
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed_rows, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    return list(sequence_lengths.values())


@given(st.lists(st.integers(1, 16)))
def test_open_sequences_selects_best_fit(lengths):
    sequences = packing.OpenSequences(16)
    sequence_lengths = []
    for length in lengths:
        candidates = [used for used in sequence_lengths if used + length <= 16]
        sequence_id, offset = sequences.add(length)
        if not candidates:
            sequence_lengths.append(0)
        assert offset == sequence_lengths[sequence_id] == max(candidates, default=0)
        sequence_lengths[sequence_id] += length


def test_edge_case_rows_are_chunked_packed_and_assembled(spark):
    rows = make_edge_case_rows(3000)
    chunks = packing.tokenize_and_chunk(
        documents(spark, rows), resolve_tokenizer_path(VOCABULARY_FILE), capacity=71
    )
    packed = packing.pack_chunks(chunks, len(rows), capacity=71, group_documents=8)
    packed_rows = packed.collect()
    assert sort_rows_null_safe(
        (*row[:4], row.ids_crc32) for row in packed_rows
    ) == sort_rows_null_safe(expected_pieces(rows, 71))
    assert max(get_sequence_lengths(packed_rows)) == 71

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    for chunk in packed_rows:
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id

    repacked = packing.pack_chunks(
        packed.repartition(5), len(rows), capacity=71, group_documents=8
    )
    assert sort_rows_null_safe(repacked) == sort_rows_null_safe(packed_rows)


def expected_plan(rows, capacity, num_groups):
    """Run best-fit decreasing by linear scan. Ties go to the most recently updated sequence."""
    hashed_chunks = [
        (xxhash64(c[0], np.int32(c[1]), *c[2:]), c)
        for c in expected_pieces(rows, capacity)
    ]
    hashed_chunks.sort(key=lambda item: (-item[1][3], item[0]))
    sequences_by_group = defaultdict(dict)
    for step, (chunk_hash, chunk) in enumerate(hashed_chunks):
        sequences, length = sequences_by_group[chunk_hash % num_groups], chunk[3]
        candidates = [
            key for key, (used, _) in sequences.items() if used + length <= capacity
        ]
        best = max(candidates, key=sequences.get, default=len(sequences))
        offset, _ = sequences.get(best, (0, step))
        sequences[best] = offset + length, step
        yield *chunk, best * num_groups + chunk_hash % num_groups, offset


def test_packing_plan_matches_linear_scan(spark, sample_book):
    docs = read_table(spark, sample_book)
    rows = docs.select("doc_id", "text").collect()
    assert sort_rows_null_safe(
        jobs.packing_plan(spark, sample_book)
    ) == sort_rows_null_safe(expected_plan(rows, 2048, 1))
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(VOCABULARY_FILE)
    ).drop("ids")
    grouped_plan = packing.pack_chunks(chunks, 5, group_documents=1)
    assert sort_rows_null_safe(grouped_plan) == sort_rows_null_safe(
        expected_plan(rows, 2048, 5)
    )


def test_long_documents_are_partitioned_by_token_count(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 4000)
    rows = [(seed, generate_text(seed, 6000)) for seed in range(3)]
    packed = packing.pack_documents(
        documents(spark, rows), resolve_tokenizer_path(VOCABULARY_FILE), 64
    )
    packed_rows = packed.withColumn("task", spark_partition_id()).collect()
    assert sort_rows_null_safe(
        (*row[:4], row.ids_crc32) for row in packed_rows
    ) == sort_rows_null_safe(expected_pieces(rows, 64))
    tokens_per_task = np.bincount(
        [row.task for row in packed_rows], [row.length for row in packed_rows]
    )
    assert tokens_per_task.max() < sum(get_sequence_lengths(packed_rows)) / 4


def test_packs_longest_chunks_first_and_preserves_extra_columns(spark):
    rows = [
        (doc_id, 0, length, "mine", "mine")
        for doc_id, length in enumerate([2, 3, 4, 6, 7, 8])
    ]
    schema = "doc_id long, piece int, length long, group string, offset string"
    packed = packing.pack_chunks(spark.createDataFrame(rows, schema), 6, capacity=10)
    assert sort_rows_null_safe(
        packed.select("length", "sequence_id", "offset", "group")
    ) == [
        (2, 0, 8, "mine"),
        (3, 1, 7, "mine"),
        (4, 2, 6, "mine"),
        (6, 2, 0, "mine"),
        (7, 1, 0, "mine"),
        (8, 0, 0, "mine"),
    ]
    with pytest.raises(Exception, match="fits no sequence"):
        packing.pack_chunks(packed, 6, capacity=7).collect()


def test_encodes_a_million_consecutive_spaces(spark):
    rows = [(1, "wide" + " " * 1_100_000 + "apart")]
    chunks = packing.tokenize_and_chunk(
        documents(spark, rows), resolve_tokenizer_path(VOCABULARY_FILE)
    )
    assert sort_rows_null_safe(chunks.drop("ids")) == sort_rows_null_safe(
        expected_pieces(rows, 2048)
    )


def test_empty_input_produces_no_chunks(spark):
    chunks = packing.tokenize_and_chunk(
        documents(spark, []), resolve_tokenizer_path(VOCABULARY_FILE)
    )
    assert packing.pack_chunks(chunks, 0).isEmpty()


def test_packing_plan_is_complete_and_within_one_percent_of_optimal(spark, sample_book):
    rows = read_table(spark, sample_book).select("doc_id", "text").collect()
    plan = jobs.packing_plan(spark, sample_book).collect()
    assert sort_rows_null_safe(chunk[:5] for chunk in plan) == sort_rows_null_safe(
        expected_pieces(rows, 2048)
    )
    lengths = get_sequence_lengths(plan)
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 2048
    )
