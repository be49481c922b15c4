"""Test fuse filters, snapshots and exact deduplication."""

import hashlib
import re
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import upper

from duebook.llm import exact_dedup, jobs
from duebook.llm.exact_dedup import Snapshot, deduplicate, match_batch
from duebook.llm.fuse_filter import FuseFilter
from duebook.llm.jobs_sql import EXACT_DUPLICATES
from tests.comparing import assert_matches_sql
from tests.llm.samples import sort_rows_null_safe, documents, make_edge_case_rows


def expected_matches(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).digest()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.arange(size, dtype=np.int64) - 5
    fuse_filter = FuseFilter.of(np.tile(keys, 2))
    assert fuse_filter.may_hold(keys).all()
    assert fuse_filter.may_hold(np.arange(size, size + 100_000)).mean() < 1.3 / 256
    assert size < 200_000 or 8 * len(fuse_filter.table) < 9.6 * size


@pytest.mark.parametrize("batches", [1, 3])
def test_deduplicates_edge_case_rows_regardless_of_batch_count(cluster_like, batches):
    whitespace_rows = [
        (100, "x  y"),
        (-1, "x\t\ny"),
        (9, "x y"),
        (101, " x y"),
        (102, "x y"),
        (103, ""),
    ]
    rows = [
        *make_edge_case_rows(),
        *whitespace_rows,
        (None, "nameless"),
        (None, "nameless"),
    ]
    assert sort_rows_null_safe(
        deduplicate(documents(cluster_like, rows), batches)
    ) == sort_rows_null_safe(expected_matches(rows))


@pytest.mark.parametrize(
    "rows", [[], [(1, "a")], [(None, None)], [(i, "a") for i in range(9)]]
)
def test_handles_empty_batches_and_snapshots(spark, rows):
    assert sort_rows_null_safe(
        deduplicate(documents(spark, rows), 3)
    ) == sort_rows_null_safe(expected_matches(rows))


def test_deduplicates_new_batch_against_saved_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 50)
    initial_df = documents(spark, [(10 + i, f"old {i}") for i in range(300)])
    Snapshot.write(initial_df, match_batch(initial_df), str(tmp_path / "first"))
    snapshot = Snapshot.read(spark, str(tmp_path / "first"))

    new_rows = [(1000 + i, f"new {i}") for i in range(2000)]
    incoming_df = documents(
        spark, [(1, "old  7"), (2, "old 7"), (3, "new 0"), *new_rows]
    )
    matches_df = match_batch(incoming_df, [snapshot])
    assert sort_rows_null_safe(
        matches_df.filter("doc_id <= 1000").drop("digest")
    ) == sort_rows_null_safe(
        [
            (1, 17, False, False),
            (2, 17, False, False),
            (3, 3, True, True),
            (1000, 3, True, False),
        ]
    )
    assert matches_df.filter("kept").count() == 2000
    assert 1 <= snapshot.screen(matches_df.select("digest").distinct()).count() < 30
    assert (
        Snapshot.write(incoming_df, matches_df, str(tmp_path / "later")).texts.count()
        == 2000
    )

    # Simulate hash collisions by changing the texts while keeping their digests.
    colliding_snapshot = replace(
        snapshot, texts=snapshot.texts.withColumn("text", upper("text"))
    )
    assert match_batch(incoming_df, [colliding_snapshot]).filter("NOT is_new").isEmpty()


def test_snapshot_lookup_prunes_buckets_without_filter_hits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 50)
    initial_df = documents(spark, [(i, f"old {i}") for i in range(2000)])
    snapshot = Snapshot.write(initial_df, match_batch(initial_df), str(tmp_path))
    bucket_files = list(tmp_path.glob("texts/bucket=*/*.parquet"))
    assert len(bucket_files) == snapshot.buckets == 40

    # Corrupt all unneeded buckets so that the test fails if any of them is read.
    required_buckets = {
        f"bucket={row.bucket}"
        for row in snapshot.texts.filter("keep_id IN (7, 8)").collect()
    }
    for path in bucket_files:
        if path.parent.name not in required_buckets:
            path.write_bytes(b"damaged")
    matches_df = match_batch(
        documents(spark, [(5000, "old 7"), (5001, "old\t8")]), [snapshot]
    )
    assert sort_rows_null_safe(matches_df.select("doc_id", "keep_id")) == [
        (5000, 7),
        (5001, 8),
    ]


def test_partial_snapshot_cannot_be_read_or_overwritten(spark, tmp_path):
    batch_df = documents(spark, [(1, "a")])
    batch_df.write.parquet(str(tmp_path / "texts"))
    with pytest.raises(FileNotFoundError):
        Snapshot.read(spark, str(tmp_path))
    with pytest.raises(Exception, match="already exists"):
        Snapshot.write(batch_df, match_batch(batch_df), str(tmp_path))


def test_sample_corpus_matches_reference_sql(spark, sample_book):
    sql = EXACT_DUPLICATES.replace(
        "FROM documents", f"FROM '{sample_book}/documents.parquet'"
    )
    assert_matches_sql(jobs.exact_duplicates(spark, sample_book), sql, sample_book)
