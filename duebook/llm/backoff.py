"""Stupid Backoff language model scoring (Brants et al., 2007) using joins and aggregations.

1. Materialize the documents as batches of dictionary-encoded words.
2. Explode each batch into its distinct n-grams and their counts.
3. Hash-partition those rows, aggregate them into the count table, and join them to it.
4. Regroup the joined rows by batch and find the longest known n-gram for each word.
5. Sum the word scores per document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline_outer,
    lit,
    log10,
    monotonically_increasing_id,
    try_divide,
    when,
    xxhash64,
)

from duebook.llm import count_tables, workers
from duebook.llm.arrays import parent_indices, places, split_words, to_list_array
from duebook.llm.count_tables import repartition_by_hash, run_in_passes, is_in_pass
from duebook.sources.scratch import materialize

ORDER = 3
BACKOFF = 0.4

# Characters stripped from both ends of a word.
PUNCTUATION = "!\"'(),.:;?[]"

# Larger batches pre-aggregate more n-grams before the shuffle, but need more memory during
# matching.
BATCH_BYTES = 6 << 20

# Even in a table of a trillion n-grams, only about one in 70,000 has a hash collision.
HASH_BITS = 56

# Schema of a word's longest known n-gram: length, count, context count and number of backoffs.
_MATCH = "n tinyint, count long, context long, backoffs tinyint"


def _dictionary_encode_words(doc_ids: pa.Array, texts: pa.Array) -> workers.Columns:
    """Encode the documents as one row: a vocabulary of word hashes and indices into it."""
    words, offsets = split_words(texts)
    raw = words.dictionary_encode()
    normalized = pc.utf8_trim(
        pc.utf8_lower(raw.dictionary), PUNCTUATION
    ).dictionary_encode()
    vocabulary = normalized.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return {
        "doc_ids": to_list_array(doc_ids, np.array([0, len(doc_ids)])),
        "n_words": offsets[-1:],
        "bounds": [offsets.astype("<i8").tobytes()],
        "vocabulary": [(hashes >> 64 - HASH_BITS).astype("<u8").tobytes()],
        "words": [
            normalized.indices.take(raw.indices).to_numpy().astype("<i4").tobytes()
        ],
    }


def _build_batches(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the batches, materialized so their ids survive executor loss, and the word count."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{id_type}>, n_words long, bounds binary, vocabulary binary, words binary"
    encoded = workers.map_documents(docs, _dictionary_encode_words, schema, BATCH_BYTES)
    batches = materialize(encoded.withColumn("batch", monotonically_increasing_id()))
    return batches, batches.agg(F.sum("n_words")).first()[0] or 0


def _binary_to_numpy(binary: pa.Scalar, dtype: str) -> np.ndarray:
    return np.frombuffer(binary.as_buffer(), dtype)


def _hash_ngrams(
    batch: pa.StructScalar, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n with a mask of the words that end an n-gram and the hashes of those n-grams."""
    context_len = np.minimum(
        places(_binary_to_numpy(batch["bounds"], "<i8")), order
    ).astype(np.int8)
    unigrams = _binary_to_numpy(batch["vocabulary"], "<u8")[
        _binary_to_numpy(batch["words"], "<i4")
    ]
    ngrams = unigrams
    for n in range(1, order + 1):
        if n > 1:
            ngrams = np.roll(ngrams, 1)
            ngrams *= np.uint64(0x9E3779B97F4A7C15)
            ngrams ^= ngrams >> 32
            ngrams += unigrams
            ngrams &= np.uint64((1 << HASH_BITS) - 1)
        end_mask = context_len >= n - 1
        yield n, end_mask, ngrams[end_mask].view(np.int64)


def _explode_ngrams(batches: DataFrame, order: int, pass_id: int) -> DataFrame:
    """Return the distinct n-grams per `batch` for one pass: `n`, the hash `gram` and `count`."""
    n_passes = count_tables.PASSES

    def explode(stored: Iterator[pa.RecordBatch]) -> Iterator[workers.Columns]:
        for batch in (row for rows in stored for row in rows.to_struct_array()):
            for n, _, ngrams in _hash_ngrams(batch, order):
                unique, counts = np.unique(
                    ngrams[ngrams % n_passes == pass_id], return_counts=True
                )
                yield {
                    "batch": pa.repeat(batch["batch"], len(unique)),
                    "n": np.full(len(unique), n, np.int32),
                    "gram": unique,
                    "count": counts,
                }

    schema = "batch long, n int, gram long, count long"
    return workers.map_batches(batches.drop("doc_ids"), explode, schema)


def _lookup_ngram_counts(
    ngrams: np.ndarray,
    known: np.ndarray,
    known_counts: np.ndarray,
    document: np.ndarray | None,
) -> np.ndarray:
    """Look up each n-gram's count; given `document`, add its count in the batch's other documents.

    `known` holds the sorted hashes for `known_counts` and ends with a sentinel above every hash.
    """
    sort_idx = np.argsort(ngrams)
    ngrams = ngrams[sort_idx]
    is_run_start = np.diff(ngrams, prepend=-1) != 0
    # Restoring text order among equal n-grams afterwards is faster than a single stable sort.
    sort_idx = np.sort(np.cumsum(is_run_start) << 32 | sort_idx).astype(np.uint32)
    unique = ngrams[is_run_start]
    batch_counts = np.diff(np.flatnonzero(is_run_start), append=len(ngrams))
    known_idx = np.searchsorted(known, unique)
    totals = np.where(known[known_idx] == unique, known_counts[known_idx], 0)
    if document is None:
        sorted_counts = np.repeat(totals, batch_counts)
    else:
        is_run_start |= np.diff(document[sort_idx], prepend=-1) != 0
        doc_counts = np.diff(np.flatnonzero(is_run_start), append=len(ngrams))
        sorted_counts = np.repeat(totals + batch_counts, batch_counts) - np.repeat(
            doc_counts, doc_counts
        )
    counts = np.empty_like(sorted_counts)
    counts[sort_idx] = sorted_counts
    return counts


def _find_longest_matches(
    stored: pa.Table, joined: pa.Table, order: int, corpus_words: int, leave_out: bool
) -> workers.Columns:
    """Compute `matches` for each document in a stored batch from its `joined` n-gram counts."""
    (batch,) = stored.to_struct_array()
    known = np.append(joined["gram"].to_numpy(), 1 << HASH_BITS)
    sort_idx = np.argsort(known)
    known = known[sort_idx]
    known_counts = np.append(joined["elsewhere"].to_numpy(), 0)[sort_idx]
    offsets = _binary_to_numpy(batch["bounds"], "<i8")
    lengths = np.diff(offsets)
    doc_idx = parent_indices(offsets)

    # Start each word as out-of-vocabulary; each longer n-gram replaces the match or adds a backoff.
    context_counts = np.maximum(corpus_words - lengths * leave_out, 1)[doc_idx]
    best_match = {
        "n": np.zeros(len(doc_idx), np.int8),
        "count": np.ones(len(doc_idx), np.int64),
        "context": context_counts.copy(),
        "backoffs": np.zeros(len(doc_idx), np.int8),
    }
    for n, end_mask, ngrams in _hash_ngrams(batch, order):
        counts = np.zeros(len(doc_idx), np.int64)
        ngram_doc_idx = doc_idx[end_mask] if leave_out else None
        counts[end_mask] = _lookup_ngram_counts(
            ngrams, known, known_counts, ngram_doc_idx
        )
        best_match["backoffs"] += end_mask
        is_known = counts > 0
        for field, value in zip(best_match.values(), (n, counts, context_counts, 0)):
            np.copyto(field, value, where=is_known)
        context_counts = np.roll(counts, 1)
    return {
        "batch": pa.repeat(batch["batch"], len(lengths)),
        "document": np.arange(len(lengths)),
        "doc_id": batch["doc_ids"].values,
        "matches": to_list_array(
            pa.record_batch(best_match).to_struct_array(), offsets
        ),
    }


def _aggregate_document_scores(
    matched: DataFrame, order: int, backoff: float
) -> DataFrame:
    n = col("n")
    count = col("count")
    n_words = col("n_words")
    # A pruned count table may contain an n-gram but not its context.
    relative_freq = count / greatest("context", count)
    score = log10(relative_freq) + col("backoffs") * log10(lit(backoff))
    seen_counts = [F.count(when(n >= length, True)) for length in range(1, order + 1)]
    doc_scores = (
        matched.select("batch", "document", "doc_id", inline_outer("matches"))
        .groupBy("batch", "document", "doc_id")
        .agg(
            F.count(n).alias("n_words"),
            coalesce(F.sum(score), lit(0.0)).alias("log10_score"),
            array(*seen_counts).alias("seen_ngrams"),
        )
    )
    perplexity = F.pow(10, try_divide(-col("log10_score"), n_words)).alias("perplexity")
    return doc_scores.select(
        "doc_id", n_words, "log10_score", perplexity, "seen_ngrams"
    )


def count_ngrams(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Build the full n-gram count table for a corpus: `n`, the hash `gram` and `count`.

    Save it to score other documents. A union of count tables models their combined corpora.
    A corpus without words gives an empty table.
    """
    batches, n_words = _build_batches(docs)

    def count_pass(pass_id: int) -> DataFrame:
        ngrams = repartition_by_hash(
            _explode_ngrams(batches, order, pass_id), n_words * order
        )
        return ngrams.groupBy("n", "gram").agg(F.sum("count").alias("count"))

    return run_in_passes(docs.sparkSession, count_pass)


def score_documents(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
) -> DataFrame:
    """Score each row against a `count_ngrams` table, or by leave-one-out counts if none is given.

    Words are lowercased and stripped of `PUNCTUATION`. A word's score is the count of the longest
    known n-gram ending at it, divided by the count of that n-gram's context, times `backoff` for
    each longer unknown n-gram. An out-of-vocabulary word gets a count of 1 and one extra backoff.

    Returns `doc_id`, `n_words`, the summed `log10_score`, `perplexity` and `seen_ngrams` (the
    number of known 1-grams, 2-grams and so on). A null text, or one without words, scores 0 and has
    null perplexity. Each row is a separate document regardless of its id, so duplicates inflate
    each other's scores; deduplicate first to avoid this. Other columns are ignored, and empty input
    gives an empty result.
    """
    spark = docs.sparkSession
    batches, n_words = _build_batches(docs)
    if counts is None:
        corpus_words = n_words
    else:
        corpus_words = counts.filter(col("n") == 1).agg(F.sum("count")).first()[0] or 0
    max_ngrams = max(n_words, corpus_words) * order

    def join_pass(pass_id: int) -> DataFrame:
        ngrams = repartition_by_hash(
            _explode_ngrams(batches, order, pass_id).drop("n"), max_ngrams
        )
        if counts is None:
            return count_tables.join_other_batch_counts(ngrams)
        ref_counts = counts.filter(
            (col("n") <= order) & is_in_pass(col("gram"), pass_id)
        )
        return count_tables.join_reference_counts(
            ngrams, repartition_by_hash(ref_counts, max_ngrams)
        )

    joined = run_in_passes(spark, join_pass)
    find_matches = partial(
        _find_longest_matches,
        order=order,
        corpus_words=corpus_words,
        leave_out=counts is None,
    )
    schema = (
        f"batch long, document int, {workers.field_ddl(docs, 'doc_id')}, "
        f"matches array<struct<{_MATCH}>>"
    )

    def score_pass(pass_id: int) -> DataFrame:
        pass_filter = is_in_pass(xxhash64("batch"), pass_id)
        cogroup_inputs = batches.filter(pass_filter), joined.filter(pass_filter)
        matched = workers.map_cogroups(*cogroup_inputs, "batch", find_matches, schema)
        return _aggregate_document_scores(matched, order, backoff)

    return run_in_passes(spark, score_pass)
