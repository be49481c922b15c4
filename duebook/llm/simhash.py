"""Near-duplicate detection using 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one
segment differs in at most one bit. Each distinct fingerprint is therefore indexed under 64
signatures, each a segment with one bit masked out. Fingerprints that share a signature are
candidates and are compared in full.

Skewed signature buckets are subdivided without losing any matches, and buckets that remain too
large are compared in tiles. Tasks emit only a spanning forest of their edges, never all pairs.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from duebook.llm import arrays, workers
from duebook.llm.corpus import get_shuffle_partitions, clean_text
from duebook.operators.identity.propagation import find_component_roots
from duebook.operators.joins import lookup
from duebook.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Approximate maximum number of fingerprints in each candidate list.
TILE_SIZE = 512

# Number of shingles hashed, pairs compared or edges buffered by a task at a time.
_BATCH_SIZE = 1 << 18

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle and the per-text offsets into those hashes."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    joined = (
        pc.binary_join(arrays.to_list_array(words, offsets[[0, -1]]), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = arrays.lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    lengths = np.diff(offsets)
    width = np.minimum(lengths, shingle_words)
    shingle_offsets = arrays.lengths_to_offsets((lengths - width + 1) * (lengths > 0))
    text_idx = arrays.parent_indices(shingle_offsets)
    first_word = offsets[text_idx] + arrays.places(shingle_offsets)
    starts = word_starts[first_word]
    ends = word_starts[first_word + width[text_idx]] - 1
    hashes = np.empty(len(first_word), "<u8")
    for batch_start in range(0, len(first_word), _BATCH_SIZE):
        batch = slice(batch_start, batch_start + _BATCH_SIZE)
        shingles = map(
            joined.__getitem__, map(slice, starts[batch].tolist(), ends[batch].tolist())
        )
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
    return hashes, shingle_offsets


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> workers.Columns:
    hashes, offsets = _shingle_hashes(texts, shingle_words)
    bin_base = arrays.parent_indices(offsets).astype(np.int64) * 256
    bit_counts = [
        np.bincount(bin_base + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return {
        "bits": np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    }


def fingerprint(spark: SparkSession, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of `text`: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than
    `shingle_words` words forms a single shingle. Null texts and texts without words hash to 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return workers.make_struct_udf(spark, compute, "bits long")(clean_text())["bits"]


def _split_bit_masks(bits: Sequence[int], num_parts: int) -> list[int]:
    """Split bit positions into nearly equal groups and return a signed 64-bit mask for each."""
    groups = np.array_split(np.array(bits, np.int64), num_parts)
    return [int(np.bitwise_or.reduce(1 << group)) for group in groups]


def _explode_signatures(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, Column]:
    """Return 64 `signature` rows per `fingerprint`, plus the masks for subdividing each bucket.

    For a matching pair, the bits outside the signature differ in at most k positions, so splitting
    them into k + 1 groups leaves at least one group identical.
    """
    segments = _split_bit_masks(range(64), max_distance // 2 + 1)
    variants = [
        int(np.int64(segment) ^ np.int64(1) << bit)
        for segment in segments
        for bit in range(64)
        if segment >> bit & 1
    ]
    split_masks = [
        _split_bit_masks(
            [bit for bit in range(64) if not variant >> bit & 1], max_distance + 1
        )
        for variant in variants
    ]
    exploded = fingerprints.select(
        "fingerprint",
        posexplode(_json_literal(variants, "array<long>")).alias("variant", "mask"),
    )
    signature = xxhash64("variant", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return (
        exploded.select("fingerprint", "variant", signature.alias("signature")),
        get(_json_literal(split_masks, "array<array<long>>"), "variant"),
    )


def _json_literal(values: list, schema: str) -> Column:
    return from_json(lit(str(values)), schema)


def _tile_skewed_buckets(
    skewed: DataFrame, split_masks: Column, tile_size: int
) -> DataFrame:
    """Subdivide skewed buckets and pair their tiles as candidate lists `ones` and `others`."""
    sub_signature = xxhash64(
        "signature", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    masked = skewed.withColumn("mask", explode(split_masks))
    entries = materialize(
        masked.select("fingerprint", sub_signature.alias("signature"))
    )
    sizes = entries.groupBy("signature").count().filter(F.col("count") > 1)
    tiled = lookup(entries, sizes, "signature").withColumn(
        "tiles", ceil(F.col("count") / tile_size)
    )
    tiles = tiled.groupBy(
        "signature", "tiles", pmod(xxhash64("fingerprint"), "tiles").alias("tile")
    ).agg(collect_list("fingerprint").alias("members"))
    high_tile = explode(sequence("tile", F.col("tiles") - 1))
    low_tile = explode(sequence(lit(0), "tile"))
    join_keys = ["signature", "low", "high"]
    left = tiles.select("signature", "tile", high_tile, "members").toDF(
        *join_keys, "ones"
    )
    right = tiles.select("signature", low_tile, "tile", "members").toDF(
        *join_keys, "others"
    )
    return left.join(right.hint("merge"), join_keys).select("ones", "others")


def _generate_candidates(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Self-join on signature, returning bounded candidate lists `ones` and `others` to compare."""
    entries, split_masks = _explode_signatures(fingerprints, max_distance)
    skewed_keys = materialize(
        entries.groupBy("signature").count().filter(F.col("count") > tile_size)
    )
    has_skew = not skewed_keys.isEmpty()
    non_skewed = (
        lookup(entries, skewed_keys, "signature", "left_anti") if has_skew else entries
    )
    pairs = (
        non_skewed.repartition("signature")
        .groupBy("signature")
        .agg(collect_list("fingerprint").alias("ones"))
        .filter(size("ones") > 1)
        .select("ones", F.col("ones").alias("others"))
    )
    if not has_skew:
        return pairs
    skewed = lookup(entries, skewed_keys, "signature", "left_semi")
    return pairs.union(_tile_skewed_buckets(skewed, split_masks, tile_size))


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def _verify_candidates(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each row's two lists and yield the edges within `max_distance` in bounded chunks."""
    left_values, left_offsets = arrays.flatten(batch["ones"])
    right_values, right_offsets = arrays.flatten(batch["others"])
    row_idx = arrays.parent_indices(left_offsets)
    right_starts = right_offsets[row_idx]
    pair_counts = np.diff(right_offsets)[row_idx]
    for chunk in arrays.bounded_slices(pair_counts, _BATCH_SIZE):
        left = left_values[chunk].to_numpy().repeat(pair_counts[chunk])
        positions = arrays.places(arrays.lengths_to_offsets(pair_counts[chunk]))
        right = right_values.to_numpy()[
            right_starts[chunk].repeat(pair_counts[chunk]) + positions
        ]
        distance = np.bitwise_count((left ^ right).view(np.uint64))
        is_match = (distance > 0) & (distance <= max_distance)
        yield np.stack([left[is_match], right[is_match]])


def _reduce_to_spanning_forests(
    edge_batches: Iterator[np.ndarray],
) -> Iterator[workers.Columns]:
    """Yield forests of edges (`one`, `other`) that preserve connectivity, using bounded memory."""
    buffer = np.zeros((2, 0), np.int64)
    for edges in edge_batches:
        buffer = np.hstack([buffer, edges])
        if buffer.shape[1] > 2 * _BATCH_SIZE:
            buffer = _spanning_forest(buffer)
            if buffer.shape[1] > _BATCH_SIZE:
                yield {"one": buffer[0], "other": buffer[1]}
                buffer = buffer[:, :0]
    yield dict(zip(("one", "other"), _spanning_forest(buffer)))


def _links(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return a sparse edge list (`one`, `other`) connecting candidates within `max_distance`."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[workers.Columns]:
        return _reduce_to_spanning_forests(
            edges
            for batch in batches
            for edges in _verify_candidates(batch, max_distance)
        )

    def merge_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[workers.Columns]:
        return _reduce_to_spanning_forests(
            np.stack([col.to_numpy() for col in batch.columns]) for batch in batches
        )

    # A fingerprint appears in the forest of every task that has one of its signatures. A retried
    # task may produce a different forest, so materialize the forests before shuffling them.
    schema = "one long, other long"
    forests = materialize(workers.map_batches(candidates, verify_batches, schema))
    return materialize(
        workers.map_batches(forests.repartition("one"), merge_forests, schema)
    )


def _find_component_ids(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Map each distinct `fingerprint` to `leader`, the minimum `member` of its component."""
    if not 0 <= max_distance < 32:
        raise ValueError(
            "Fingerprints of unrelated texts differ in 32 bits; allow 0 to 31."
        )
    min_members = fingerprints.groupBy("fingerprint").agg(
        F.min("member").alias("member")
    )
    # Repartition explicitly: the input is small, but each row is about to explode into 64.
    deduplicated = materialize(min_members).repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    edges = _links(
        _generate_candidates(deduplicated, max_distance, tile_size), max_distance
    )

    # XXH64 is a bijection on 64-bit integers; it randomizes the order of similar fingerprints.
    roots = find_component_roots(
        edges.select(*(xxhash64(col).alias(col) for col in edges.columns))
    )
    nodes = deduplicated.withColumn("node", xxhash64("fingerprint")).join(
        roots, "node", "left"
    )
    components = materialize(
        nodes.select("fingerprint", "member", coalesce("root", "node").alias("root"))
    )
    component_ids = components.groupBy("root").agg(F.min("member").alias("leader"))
    return lookup(components, component_ids, "root").select("fingerprint", "leader")


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the component's minimum id) for each row.

    Fingerprints are connected if they differ in at most `max_distance` bits; texts without words
    get no special handling. Every row is treated as a document, even with a null or duplicate id.
    A component with only null ids has a null `component_id`. Other columns are ignored, and empty
    input produces empty output.
    """
    simhash = fingerprint(docs.sparkSession, shingle_words).alias("fingerprint")
    return cluster_fingerprints(
        materialize(docs.select("doc_id", simhash)), max_distance, tile_size
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute `near_duplicate_components` from materialized `doc_id` and `fingerprint` rows."""
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    component_ids = _find_component_ids(
        fingerprints.withColumnRenamed("doc_id", "member"), max_distance, tile_size
    )
    labelled = lookup(fingerprints, component_ids, "fingerprint")
    return labelled.select(*fingerprints.columns, F.col("leader").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component, returning only the input columns.

    Null ids sort last. Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    member = struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        xxhash64(clean_text()).alias("hash"),
    ).alias("member")
    simhash = fingerprint(docs.sparkSession, shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(member, simhash))
    representatives = _find_component_ids(fingerprints, max_distance, TILE_SIZE)
    representatives = representatives.select(F.col("leader").alias("member")).distinct()
    # Cast up front: an implicit cast in the join would stop the window sharing its partitioning.
    member = member.cast(representatives.schema["member"].dataType).alias("member")
    keyed_docs = docs.select(struct("*").alias("row"), member)
    if (
        fingerprints.groupBy("member")
        .count()
        .filter(F.col("count") > TILE_SIZE)
        .isEmpty()
    ):
        return _break_ties(keyed_docs.join(representatives, "member")).select("row.*")
    # Deduplicating first costs a sort, but each task then shuffles only one row per skewed key.
    return _break_ties(keyed_docs).join(representatives, "member").select("row.*")


def _break_ties(df: DataFrame) -> DataFrame:
    """Keep one `row` per `member`, using a hash of its values as the tiebreaker."""
    window = Window.partitionBy("member").orderBy(xxhash64(F.col("row").cast("string")))
    return (
        df.withColumn("rank", row_number().over(window))
        .filter(F.col("rank") == 1)
        .drop("rank")
    )
