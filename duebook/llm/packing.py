"""Pack documents into training sequences with best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., 2024). The chunks are hashed into
random groups. Spark sorts each group by descending length, and a task streams through it, assigning
each chunk to the fullest sequence that can still hold it.
"""

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from duebook.llm import workers
from duebook.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    places,
    to_binary_array,
)
from duebook.llm.corpus import explode_copies, get_shuffle_partitions, clean_text
from duebook.llm.vocabularies import ByteVocabulary
from duebook.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

# A random group of this size approximates the length distribution of the whole corpus, so it packs
# almost as efficiently.
GROUP_DOCUMENTS = 1 << 15

# Approximate token limit per group when chunks include their token ids, regardless of text length.
GROUP_TOKENS = 1 << 26


class OpenSequences:
    """Partially filled sequences, indexed by remaining capacity in a segment tree.

    Leaf `r` holds `r` if some sequence has exactly that capacity left, and 0 otherwise. An internal
    node holds the maximum of its children. Descending left whenever possible finds the best fit.
    """

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def add(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence index and the chunk's offset."""
        if remaining := self._tightest(length):
            sequence_idx = self._with_room[remaining].pop()
            self._update(remaining)
        else:
            remaining = self._capacity
            sequence_idx = self._opened
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(sequence_idx)
            self._update(remaining - length)
        return sequence_idx, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        tree, node = self._tree, 1
        if tree[node] < length:
            return 0
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        return tree[node]

    def _update(self, remaining: int) -> None:
        tree, node = self._tree, self._leaves + remaining
        subtree_max = remaining if self._with_room[remaining] else 0
        while node and tree[node] != subtree_max:
            tree[node] = subtree_max
            subtree_max = max(subtree_max, tree[node ^ 1])
            node >>= 1


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary_file: Path | str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length`, `ids` (little-endian 32-bit integers) and their checksum `ids_crc32`. Only a
    document's first chunk can be shorter than `capacity`. Null or empty text yields just the EOS
    token, and special-token strings are encoded as ordinary text. Each row is a separate document,
    regardless of its id. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        ByteVocabulary(vocabulary_file)
    )

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> workers.Columns:
        ids, offsets = vocabulary.value.encode(texts)
        n_full_chunks, remainder = np.divmod(np.diff(offsets), capacity)
        chunk_offsets = lengths_to_offsets(n_full_chunks + 1)
        doc_idx = parent_indices(chunk_offsets)
        chunk_idx = places(chunk_offsets)
        end = remainder[doc_idx] + 1 + chunk_idx * capacity
        length = np.minimum(end, capacity)
        return {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx,
            "start": end - length,
            "length": length,
            "ids": to_binary_array(
                np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(length)
            ),
        }

    schema = f"{workers.field_ddl(docs, 'doc_id')}, piece int, start long, length long, ids binary"
    return workers.map_documents(docs, chunk_batch, schema).withColumn(
        "ids_crc32", crc32("ids")
    )


def _salt_duplicates(hashed: DataFrame) -> DataFrame:
    """Salt the hashes of duplicate chunks to avoid skew from all copies going to one group."""
    counts = materialize(
        hashed.groupBy("draw", "length", "row").agg(count("*").alias("copies"))
    )
    salted_hash = when(col("copy") == 0, col("draw")).otherwise(
        xxhash64("draw", "copy")
    )
    return explode_copies(counts, "draw").select(
        "row", "length", salted_hash.alias("draw")
    )


def pack_chunks(
    chunks: DataFrame,
    documents: int,
    capacity: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
    may_repeat: bool = True,
    tokens: int = 0,
) -> DataFrame:
    """Assign chunks to sequences, adding or replacing `sequence_id` and `offset`.

    Requires `doc_id`, `piece` and a `length` between 1 and `capacity`. Other columns are preserved
    and act as tie-breakers, so the result is independent of input order and partitioning. Duplicate
    rows are packed separately. If rows are unique, set `may_repeat=False` to skip a shuffle.
    `documents` is the approximate document count. `tokens` is an upper bound on the total token ids
    stored in the chunks, used to make groups of long documents smaller. Empty input returns no rows.
    """
    n_groups = max(
        1, math.ceil(documents / group_documents), math.ceil(tokens / GROUP_TOKENS)
    )
    chunks = chunks.drop("sequence_id", "offset")
    hashed = chunks.select(
        struct("*").alias("row"), "length", xxhash64("*").alias("draw")
    )
    if may_repeat:
        hashed = _salt_duplicates(hashed)
    sorted_chunks = (
        hashed.withColumn("group", pmod("draw", lit(n_groups)))
        .repartition(max(n_groups, get_shuffle_partitions(chunks)), "group")
        .sortWithinPartitions("group", desc("length"), "draw")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, sequences = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if not 0 < length <= capacity:
                    raise ValueError(
                        f"A piece of {length} tokens fits no sequence of {capacity}."
                    )
                if group != current_group:
                    current_group = group
                    sequences = OpenSequences(capacity)
                sequence_idx, offset = sequences.add(length)
                sequence_ids.append(sequence_idx * n_groups + group)
                offsets.append(offset)
            columns = {
                "row": batch["row"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
            yield pa.record_batch(columns)

    workers.prepare_workers(chunks.sparkSession)
    schema = (
        hashed.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    return sorted_chunks.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame,
    vocabulary_file: Path | str,
    capacity: int = SEQUENCE_TOKENS,
    keep_ids: bool = True,
) -> DataFrame:
    """Run `tokenize_and_chunk` followed by `pack_chunks`.

    If `keep_ids` is false, only the packing metadata is shuffled and returned, without token ids.
    """
    # Upper bound: one token per byte, plus the EOS token.
    max_tokens = octet_length(clean_text()).cast("long") + 1 if keep_ids else lit(0)
    id_stats = docs.groupBy("doc_id").agg(
        count("*").alias("rows"), F.sum(max_tokens).alias("tokens")
    )
    totals = id_stats.agg(F.sum("rows"), F.max("rows"), F.sum("tokens")).first()
    n_docs, max_rows_per_id, n_tokens = (value or 0 for value in totals)
    chunks = tokenize_and_chunk(docs, vocabulary_file, capacity)
    if not keep_ids:
        chunks = chunks.drop("ids")
    return pack_chunks(
        chunks, n_docs, capacity, may_repeat=max_rows_per_id > 1, tokens=n_tokens
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids` and its chunks' `doc_ids` and `offsets`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
