"""Incremental exact deduplication of batches against immutable snapshots of earlier batches.

A snapshot stores the new texts from its batch, bucketed by digest, with a binary fuse filter per
bucket. An incoming batch is first grouped by digest, and its distinct digests are checked against
the filters. Only the candidates that pass are joined to their buckets and compared byte by byte.

Texts are duplicates if they are identical after collapsing each ASCII whitespace run to one space.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    percentile_approx,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    unhex,
    when,
    xxhash64,
)

from duebook.llm import workers
from duebook.llm.corpus import explode_copies, get_shuffle_partitions, clean_text
from duebook.llm.fuse_filter import FuseFilter
from duebook.operators.joins import ReusableJoinSide, lookup, union_all
from duebook.sources import files
from duebook.sources.scratch import materialize, new_scratch_path

# Approximate maximum number of digests per task when building or probing a filter.
BUCKET_DIGESTS = 1 << 19

# Matches any whitespace run that is not already a single space.
_ODD_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_FILTER = "bucket int, buckets int, seed int, segment_length int, table binary"


def _normalise_and_hash(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the normalised `text` and its SHA-256 `digest`."""
    texts = docs.select(
        "doc_id", regexp_replace(clean_text(), _ODD_SPACE, " ").alias("text")
    )
    # Keep the digest non-nullable, or a join on it would rehash every text just to filter nulls.
    return texts.withColumn("digest", coalesce(unhex(sha2("text", 256)), lit(b"")))


def _digest_bucket(buckets: int) -> Column:
    """Compute a digest's bucket with the same hash Spark uses for shuffle partitioning."""
    return pmod(F.hash("digest"), lit(buckets)).alias("bucket")


def _with_key_and_bucket(digests: DataFrame, buckets: int) -> DataFrame:
    return digests.select(
        "digest", xxhash64("digest").alias("key"), _digest_bucket(buckets)
    )


def _prefilter_digests(digests: pa.Table, filters: pa.Table) -> pa.Table:
    if not filters.num_rows:
        return digests.select(["digest"]).slice(0, 0)
    (filter_row,) = filters.to_pylist()
    table = np.frombuffer(filter_row["table"], np.uint8)
    fuse_filter = FuseFilter(filter_row["seed"], filter_row["segment_length"], table)
    return digests.select(["digest"]).filter(
        fuse_filter.may_hold(digests["key"].to_numpy())
    )


@dataclass(frozen=True)
class Snapshot:
    """Persisted `texts` (`digest`, `keep_id`, `text`, `bucket`) and their per-bucket `filters`."""

    texts: DataFrame
    filters: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Snapshot":
        """Load a snapshot, raising `FileNotFoundError` if it was not completely written."""
        if not files.exists(spark, f"{folder}/_complete"):
            raise FileNotFoundError(f"{folder} holds no complete snapshot.")
        filters = spark.read.schema(_FILTER).parquet(f"{folder}/filters")
        return cls(spark.read.parquet(f"{folder}/texts"), filters)

    @classmethod
    def write(cls, batch: DataFrame, matches: DataFrame, folder: str) -> "Snapshot":
        """Write the batch's texts that `match_batch` flagged as new to a new snapshot folder."""
        spark = batch.sparkSession
        new_count = matches.filter("is_new").select("digest").distinct().count()
        # A multiple of the partition count keeps each bucket in one task and avoids a shuffle.
        num_partitions = get_shuffle_partitions(batch)
        buckets = num_partitions * max(
            1, math.ceil(new_count / num_partitions / BUCKET_DIGESTS)
        )

        existing = matches.filter(~col("is_new")).select("digest").distinct()
        grouped = _normalise_and_hash(batch).groupBy("digest")
        texts = grouped.agg(
            F.min("doc_id").alias("keep_id"), first("text").alias("text")
        )
        new_texts = texts.join(existing, "digest", "left_anti").select(
            "*", _digest_bucket(buckets)
        )
        # An empty table keeps its schema only if it is not partitioned.
        new_texts.write.parquet(
            f"{folder}/texts", partitionBy="bucket" if new_count else None
        )
        stored_texts = spark.read.parquet(f"{folder}/texts")

        def build_filter(group: pa.RecordBatch) -> workers.Columns:
            fuse_filter = FuseFilter.of(group["key"].to_numpy())
            return {
                "bucket": group["bucket"][:1],
                "buckets": [buckets],
                "seed": [fuse_filter.seed],
                "segment_length": [fuse_filter.segment_length],
                "table": [fuse_filter.table.tobytes()],
            }

        keys = _with_key_and_bucket(stored_texts, buckets).drop("digest")
        workers.map_groups(keys, ["bucket"], build_filter, _FILTER).write.parquet(
            f"{folder}/filters"
        )
        files.touch(spark, f"{folder}/_complete")
        return cls.read(spark, folder)

    @cached_property
    def buckets(self) -> int:
        """The number of hash buckets, or 0 if the snapshot is empty."""
        filter_row = self.filters.select("buckets").first()
        return filter_row.buckets if filter_row else 0

    def buckets_of(self, digests: DataFrame) -> DataFrame:
        """Return the texts in these digests' buckets. Partition pruning skips all other buckets."""
        bucket_rows = (
            digests.select(_digest_bucket(self.buckets)).distinct().collect()
            if self.buckets
            else []
        )
        return self.texts.filter(
            col("bucket").isin([bucket for (bucket,) in bucket_rows])
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter distinct digests to those that may be in the snapshot.

        There are no false negatives, and the false positive rate is about 1/256. Digests are
        cogrouped with their bucket's filter. If they far outnumber the snapshot's digests, each
        bucket is split into slices and its filter is replicated to every slice.
        """
        if not self.buckets:
            return digests.select("digest").limit(0)
        num_slices = max(1, math.ceil(digests.count() / self.buckets / BUCKET_DIGESTS))
        incoming = _with_key_and_bucket(digests, self.buckets).withColumn(
            "slice", pmod(F.hash("key"), lit(num_slices))
        )
        filters = self.filters.withColumn(
            "slice", explode(sequence(lit(0), lit(num_slices - 1)))
        )
        workers.prepare_workers(digests.sparkSession)
        cogrouped = incoming.groupBy("bucket", "slice").cogroup(
            filters.groupBy("bucket", "slice")
        )
        return cogrouped.applyInArrow(_prefilter_digests, "digest binary")


def _find_snapshot_matches(
    batch: DataFrame, groups: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return `digest` and the stored `earlier_id` for each group whose text is in a snapshot."""
    filter_hits = [ReusableJoinSide(snapshot.screen(groups)) for snapshot in snapshots]
    stored_texts = union_all(
        hits.lookup(snapshot.buckets_of(hits.rows).drop("bucket"), "digest")
        for hits, snapshot in zip(filter_hits, snapshots)
    ).toDF("digest", "earlier_id", "earlier_text")

    # Compare one representative per group, selected by id to avoid rehashing the other texts.
    candidates = groups.join(
        union_all(hits.rows for hits in filter_hits), "digest", "left_semi"
    )
    representatives = ReusableJoinSide(
        candidates.select(xxhash64("first_id").alias("id_hash")).distinct()
    )
    keyed_docs = batch.select("doc_id", "text", xxhash64("doc_id").alias("id_hash"))
    pairs = _normalise_and_hash(representatives.lookup(keyed_docs, "id_hash")).join(
        stored_texts, "digest"
    )
    matches = pairs.filter(col("text") == col("earlier_text"))
    return matches.groupBy("digest").agg(F.min("earlier_id").alias("earlier_id"))


def _group_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot]
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's group members (`digest`, `doc_id`, `copy`) and per-group match results."""
    members = materialize(
        _normalise_and_hash(batch)
        .groupBy("digest", "doc_id")
        .agg(count("*").alias("copies"))
    )
    groups = members.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.sum("copies").alias("size")
    )
    is_new, keep_id = lit(True), col("first_id")
    if snapshots:
        groups = materialize(groups)
        matches = _find_snapshot_matches(batch, groups, snapshots).withColumn(
            "seen", lit(True)
        )
        groups = groups.join(matches, "digest", "left")
        is_new = col("seen").isNull()
        keep_id = when(is_new, keep_id).otherwise(col("earlier_id"))
    results = groups.select(
        "digest", "size", keep_id.alias("keep_id"), is_new.alias("is_new")
    )
    return explode_copies(members, "digest"), materialize(results)


def _with_kept_flag(members: DataFrame) -> DataFrame:
    is_kept = (
        col("is_new") & col("doc_id").eqNullSafe(col("keep_id")) & (col("copy") == 0)
    )
    return members.withColumn("kept", is_kept)


def match_batch(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Return `doc_id`, `digest`, `keep_id`, `is_new` (not in any snapshot) and `kept` per row.

    If a text is already in a snapshot, the stored document remains canonical. For a new text, the
    row with the lowest id is kept, and only once if that row is duplicated. Null ids sort last,
    null text is treated as empty, and other columns are ignored. An empty batch produces no rows.
    """
    flagged = _with_kept_flag(lookup(*_group_batch(batch, snapshots), "digest"))
    return flagged.select("doc_id", "digest", "keep_id", "is_new", "kept")


def _split_into_id_batches(docs: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split documents into at most `num_batches` similarly sized batches by ascending id range."""
    if num_batches < 2:
        return [docs]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (boundaries,) = docs.agg(percentile_approx("doc_id", quantiles)).first()
    batches, doc_id = [], col("doc_id")
    for boundary in sorted(set(boundaries or [])):
        batches.append(docs.filter(doc_id <= boundary))
        docs = docs.filter((doc_id > boundary) | doc_id.isNull())
    return [*batches, docs]


def deduplicate(docs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Deduplicate a full corpus by processing it in batches of ascending numeric `doc_id`.

    Returns `doc_id`, `keep_id` (the lowest id with the same text), `group_size`, `kept` and
    `digest` for each row. Nulls and duplicate rows are handled as in `match_batch`. The number of
    batches affects how much data is shuffled at once, but not the result.
    """
    snapshots, all_members, all_groups = [], [], []
    batches = _split_into_id_batches(docs, num_batches)
    for batch_number, batch in enumerate(batches, 1):
        members, groups = _group_batch(batch, snapshots)
        all_members.append(members.withColumn("batch", lit(batch_number)))
        all_groups.append(groups.withColumn("batch", lit(batch_number)))
        if batch_number < len(batches):
            snapshots.append(
                Snapshot.write(batch, groups, new_scratch_path(docs.sparkSession))
            )
    group_size = F.sum("size").over(Window.partitionBy("digest", "keep_id"))
    sized_groups = union_all(all_groups).withColumn("group_size", group_size)
    flagged = _with_kept_flag(
        lookup(union_all(all_members), sized_groups, ["digest", "batch"])
    )
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "digest")
