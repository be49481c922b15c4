"""Remove boilerplate lines by mining templates that recur across documents.

Following the Drain log parser (He et al., 2017), lines are routed through a fixed-depth parse tree
by token count and then by leading tokens. Within each leaf, variable tokens become wildcards:

- A token containing a digit, `@` or `/` is masked up front, provided that at least two ordinary
  words remain in its line.
- A token's support is the number of distinct lines in the leaf that have it at that position. The
  highest-support tokens form a line's constant part, and tokens with lower support are masked.

Unlike a sequential parser, this is independent of input order. A leaf that is too large for one
task can therefore be processed with joins instead, with the same result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    xxhash64,
)

from duebook.llm import arrays, workers
from duebook.llm.corpus import get_shuffle_partitions, unique_column_name, clean_text
from duebook.operators.joins import lookup
from duebook.sources.scratch import materialize

WILDCARD = "<*>"

# Target token count per cell, a group of whole leaves processed by one task. Each line adds a fixed
# overhead, also measured in tokens.
CELL_TOKENS = 1 << 19
_LINE_COST = 16

# A line's location, and the token counts of the line and its document.
_LINE_COLUMNS = ["document", "line_no", "n_tokens", "text_tokens"]

_VARIABLE, _LETTER = 1, 2
_BYTE_KINDS = np.array(
    [
        _VARIABLE * (byte in b"/0123456789@")
        + _LETTER * (byte > 127 or chr(byte).isalpha())
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class TemplateRules:
    """Settings for template mining and recurrence thresholds.

    A line's constant part consists of its `leading_tokens` and a `similarity` fraction of the rest.
    A template recurs if it appears in at least `min_documents` distinct texts. Exact matches are
    stronger evidence: a line found verbatim in at least `min_verbatim` texts is its own template,
    regardless of length. With `keep_first`, the text with the lowest id keeps its first occurrence
    of each template, so no template is removed from the corpus entirely.

    Exact duplicate texts count once and get the same result, which leaves them to document
    deduplication. `spare_near_copies` leaves near-duplicates to that stage too, instead of reducing
    them to stubs. A text is a near-duplicate of another if the lines whose templates first appear
    in that other text make up over half of the words in each. Such texts do not cause lines to be
    dropped from each other.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 3
    min_verbatim: int = 2
    keep_first: bool = True
    spare_near_copies: bool = False


class TemplateMiningResult(NamedTuple):
    """The catalog of recurring templates and the lines to drop."""

    catalog: DataFrame
    dropped: DataFrame


def _hashes(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64).view(np.int64)


def _mask_variable_tokens(
    tokens: pa.Array, offsets: np.ndarray, is_variable: np.ndarray
) -> pa.Array:
    if is_variable.any():
        tokens = pc.if_else(is_variable, WILDCARD, tokens)
    return pc.binary_join(arrays.to_list_array(tokens, offsets), " ")


def _parse_lines(
    documents: pa.Array, texts: pa.Array, rules: TemplateRules
) -> workers.Columns:
    """Return non-blank lines with whitespace normalised and obvious variable tokens masked.

    `wording` is a hash of the line's words before masking, or 0 if nothing was masked.
    """
    lines, line_offsets = arrays.flatten(pc.split_pattern(texts, "\n"))
    tokens, offsets = arrays.split_words(lines)
    data, byte_offsets = arrays.to_byte_buffer(tokens)
    token_flags = np.bitwise_or.reduceat(_BYTE_KINDS[data], byte_offsets[:-1])
    n_tokens = np.diff(offsets)
    has_words = arrays.segment_sums(token_flags == _LETTER, offsets) >= 2
    is_variable = (token_flags & _VARIABLE > 0) & has_words.repeat(n_tokens)
    has_tokens = n_tokens > 0
    text_idx = arrays.parent_indices(line_offsets)
    is_masked = arrays.segment_sums(is_variable, offsets) > 0
    raw_hashes = np.zeros(len(lines), np.int64)
    unmasked = pc.binary_join(
        arrays.to_list_array(tokens, offsets).filter(is_masked), " "
    )
    raw_hashes[is_masked] = _hashes(unmasked)
    return {
        "document": documents.take(text_idx[has_tokens]),
        "line_no": arrays.places(line_offsets)[has_tokens],
        "n_tokens": n_tokens[has_tokens],
        "text_tokens": np.diff(offsets[line_offsets])[text_idx[has_tokens]],
        "line": _mask_variable_tokens(tokens, offsets, is_variable).filter(has_tokens),
        "wording": raw_hashes[has_tokens],
    }


def _derive_templates(
    tokens: pa.Array, offsets: np.ndarray, support: np.ndarray, rules: TemplateRules
) -> pa.Array:
    """Derive each line's template by masking its low-support tokens."""
    line_idx = arrays.parent_indices(offsets)
    n_tokens = np.diff(offsets)
    n_trailing = np.maximum(n_tokens - rules.leading_tokens, 0)
    max_masked = n_trailing - np.ceil(
        np.round(n_trailing * rules.similarity, 6)
    ).astype(np.int64)
    sorted_support = np.sort(line_idx.astype(np.int64) << 40 | support) & (1 << 40) - 1
    min_support = sorted_support[offsets[:-1] + np.minimum(max_masked, n_tokens - 1)]
    return _mask_variable_tokens(tokens, offsets, support < min_support[line_idx])


def _count_distinct_texts(group_idx: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """For each line, count the distinct texts that have a line in the same group."""
    return np.bincount(np.unique(group_idx.astype(np.int64) << 32 | text_idx) >> 32)[
        group_idx
    ]


def _mine_cell(cell: pa.RecordBatch, rules: TemplateRules) -> workers.Columns:
    """Mine a batch of whole leaves and return the lines whose templates appear in enough texts."""
    leaf_idx = cell["leaf"].dictionary_encode().indices.to_numpy()
    text_idx = (
        cell["document"].field("text_hash").dictionary_encode().indices.to_numpy()
    )
    min_doc_freq = min(rules.min_documents, rules.min_verbatim)
    # Prune early: most of the text is in leaves with too few documents for a template to recur.
    is_candidate = _count_distinct_texts(leaf_idx, text_idx) >= min_doc_freq
    cell = cell.filter(is_candidate)
    leaf_idx = leaf_idx[is_candidate]
    text_idx = text_idx[is_candidate]

    lines = cell["line"].dictionary_encode()
    line_idx = lines.indices.to_numpy()
    line_to_leaf = np.empty(len(lines.dictionary), np.int32)
    line_to_leaf[line_idx] = leaf_idx
    tokens, offsets = arrays.flatten(pc.split_pattern(lines.dictionary, " "))

    leaf_lengths = np.zeros(leaf_idx.max(initial=0) + 1, np.int64)
    leaf_lengths[line_to_leaf] = np.diff(offsets)
    position_idx = arrays.lengths_to_offsets(leaf_lengths)[line_to_leaf].repeat(
        np.diff(offsets)
    )
    position_idx += arrays.places(offsets)
    pair_idx = arrays.factorize_pairs(
        position_idx, tokens.dictionary_encode().indices.to_numpy()
    )
    templates = _derive_templates(
        tokens, offsets, np.bincount(pair_idx)[pair_idx], rules
    ).dictionary_encode()

    template_idx = templates.indices.to_numpy()[line_idx]
    doc_freq = _count_distinct_texts(template_idx, text_idx)
    is_frequent = doc_freq >= min_doc_freq
    candidates = cell.filter(is_frequent)
    is_verbatim = doc_freq[is_frequent] < rules.min_documents
    template_columns = _assign_template_ids(
        templates.dictionary, template_idx[is_frequent]
    )
    return {
        **{name: candidates[name] for name in _LINE_COLUMNS},
        "shape": template_columns["template_id"],
        "wording": candidates["wording"],
        "template": pc.if_else(
            is_verbatim, candidates["line"], template_columns["template"]
        ),
        "verbatim": is_verbatim,
    }


def _assign_template_ids(
    templates: pa.Array, indices: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Return a `template_id` per index, with the template text on its first occurrence only."""
    distinct, first_idx, inverse = np.unique(
        indices, return_index=True, return_inverse=True
    )
    is_duplicate = np.arange(len(indices)) != first_idx[inverse]
    return {
        "template_id": _hashes(templates.take(distinct))[inverse],
        "template": templates.take(pa.array(indices, mask=is_duplicate)),
    }


def _mine_large_leaves(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Mine templates with distributed joins for leaves that are too large for one task."""
    lines = materialize(lines.withColumn("line_id", unhex(md5("line"))))
    distinct_lines = materialize(lines.select("leaf", "line_id", "line").distinct())
    tokens = distinct_lines.select(
        "leaf", "line_id", posexplode(split("line", " ")).alias("place", "token")
    )
    join_keys = ["leaf", "place", "token"]
    token_support = (
        lookup(tokens, tokens.groupBy(*join_keys).count(), join_keys)
        .groupBy("line_id")
        .agg(
            sort_array(collect_list(struct("place", "token", "count"))).alias("tokens")
        )
        .select("line_id", "tokens.token", "tokens.count")
    )

    def derive_batch_templates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[workers.Columns]:
        for batch in batches:
            support = batch["count"].flatten().to_numpy()
            templates = _derive_templates(
                *arrays.flatten(batch["token"]), support, rules
            )
            template_columns = {
                "template_id": _hashes(templates),
                "template": templates,
            }
            yield {"line_id": batch["line_id"], **template_columns}

    schema = "line_id binary, template_id long, template string"
    templates = materialize(
        workers.map_batches(token_support, derive_batch_templates, schema)
    )
    rare_templates = (
        lookup(lines, templates, "line_id")
        .groupBy("template_id")
        .agg(count_distinct("document.text_hash").alias("texts"))
        .filter(col("texts") < rules.min_documents)
    )
    is_verbatim = col("texts").isNotNull()
    return lookup(
        lines, lookup(templates, rare_templates, "template_id", "left"), "line_id"
    ).select(
        *_LINE_COLUMNS,
        col("template_id").alias("shape"),
        "wording",
        when(is_verbatim, col("line")).otherwise(col("template")).alias("template"),
        is_verbatim.alias("verbatim"),
    )


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids."""
    return struct(col("doc_id").alias("id"), xxhash64(clean_text()).alias("text_hash"))


def _mine_templates(
    docs: DataFrame, rules: TemplateRules, cell_tokens: int
) -> DataFrame:
    """Materialize the lines that may recur, with `_LINE_COLUMNS`, `template_id` and `template`.

    A line whose mined template is too rare becomes its own template and is flagged `verbatim`. Its
    `shape` still holds the id of the mined template.
    """
    keyed_docs = docs.select(_document_key().alias("doc_id"), "text")
    key_type = keyed_docs.schema["doc_id"].dataType.simpleString()
    line_ddl = f"document {key_type}, line_no int, n_tokens int, text_tokens int"
    leaf_key = xxhash64("n_tokens", substring_index("line", " ", rules.leading_tokens))
    schema = f"{line_ddl}, line string, wording long"
    parsed = workers.map_documents(
        keyed_docs, partial(_parse_lines, rules=rules), schema
    )
    lines = parsed.withColumn("leaf", leaf_key)

    sizes = materialize(
        lines.groupBy("leaf").agg(
            count("*").alias("lines"), F.sum(col("n_tokens") + _LINE_COST).alias("cost")
        )
    )
    total_lines, total_cost = (
        total or 0 for total in sizes.agg(F.sum("lines"), F.sum("cost")).first()
    )
    n_cells = max(4 * get_shuffle_partitions(docs), math.ceil(total_cost / cell_tokens))
    is_large = (col("cost") > cell_tokens) | (
        col("lines") > max(total_lines / n_cells, 1000)
    )
    large_leaves = materialize(sizes.filter(is_large).select("leaf").hint("rebalance"))
    has_large_leaves = not large_leaves.isEmpty()

    small_leaf_lines = (
        lookup(lines, large_leaves, "leaf", "left_anti") if has_large_leaves else lines
    )
    mined = workers.map_groups(
        small_leaf_lines.withColumn("cell", pmod("leaf", lit(n_cells))),
        ["cell"],
        partial(_mine_cell, rules=rules),
        f"{line_ddl}, shape long, wording long, template string, verbatim boolean",
    )
    mined = materialize(mined)
    if has_large_leaves:
        mined_large = _mine_large_leaves(
            lookup(lines, large_leaves, "leaf", "left_semi"), rules
        )
        mined = mined.unionByName(materialize(mined_large))
    verbatim_id = when(col("verbatim"), xxhash64("template", "wording"))
    return mined.withColumn("template_id", coalesce(verbatim_id, "shape"))


def _first_document_agg(*extra_cols: str) -> Column:
    """Aggregate to the lowest-id document's `text_hash` and the `extra_cols` of its first row."""
    doc_id = col("document.id")
    return F.min(struct(doc_id.isNull(), doc_id, "document.text_hash", *extra_cols))


def _find_near_duplicate_groups(mined: DataFrame) -> DataFrame:
    """Materialize each near-duplicate's and original's `text_hash` with its original's hash."""
    lines = mined.select(*_LINE_COLUMNS, "shape").distinct()
    origins = mined.groupBy("shape").agg(
        _first_document_agg("text_tokens").alias("origin")
    )
    text_hash = col("document.text_hash")
    origin_hash = col("origin.text_hash")
    return materialize(
        lookup(lines, origins, "shape")
        .filter(text_hash != origin_hash)
        .groupBy("document", "text_tokens", "origin")
        .agg(F.sum("n_tokens").alias("shared"))
        .filter(2 * col("shared") > greatest("text_tokens", "origin.text_tokens"))
        .select(
            explode(array(text_hash, origin_hash)).alias("text_hash"),
            origin_hash.alias("family"),
        )
        .groupBy("text_hash")
        .agg(F.min("family").alias("family"))
    )


def _exclude_near_duplicate_lines(dropped: DataFrame, groups: DataFrame) -> DataFrame:
    """Exclude `dropped` lines whose `first` document is in the same near-duplicate group."""
    for side in ("document", "first"):
        keyed = dropped.withColumn("text_hash", col(f"{side}.text_hash"))
        dropped = lookup(
            keyed, groups.toDF("text_hash", f"{side}_family"), "text_hash", "left"
        )
    is_same_group = col("document_family") == col("first_family")
    return dropped.filter(~coalesce(is_same_group, lit(False)))


def find_templates(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    cell_tokens: int = CELL_TOKENS,
) -> TemplateMiningResult:
    """Find recurring templates (`template_id`, `template`, `documents`) and the lines to drop."""
    mined = _mine_templates(docs, rules, cell_tokens)
    text_hash = col("document.text_hash")
    min_doc_freq = when(col("verbatim"), rules.min_verbatim).otherwise(
        rules.min_documents
    )
    catalog = materialize(
        mined.groupBy("template_id", "verbatim", text_hash)
        .agg(
            _first_document_agg("line_no").alias("first"),
            F.max("template").alias("template"),
        )
        .groupBy("template_id", "verbatim")
        .agg(
            F.max("template").alias("template"),
            count("*").alias("documents"),
            F.min("first").alias("first"),
        )
        .filter(col("documents") >= min_doc_freq)
        .drop("verbatim")
    )
    dropped = lookup(mined, catalog.select("template_id", "first"), "template_id")
    if rules.keep_first:
        dropped = dropped.filter(
            (text_hash != col("first.text_hash"))
            | (col("line_no") != col("first.line_no"))
        )
    if rules.spare_near_copies:
        dropped = _exclude_near_duplicate_lines(
            dropped, _find_near_duplicate_groups(mined)
        )
    return TemplateMiningResult(
        catalog.drop("first"), dropped.select("document", "line_no", "template_id")
    )


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    report_as: str | None = None,
    cell_tokens: int = CELL_TOKENS,
) -> DataFrame:
    """Remove lines matching recurring templates from `text`, preserving all rows and columns.

    Lines are split on line feeds. Blank lines are kept, null text stays null, and a text with all
    its lines dropped becomes empty. Null ids sort last, and duplicate rows get the same result.
    Empty input returns no rows. `report_as` names a column to add or replace with the zero-based
    numbers of the dropped lines.
    """
    join_key, dropped_col, lines_col = (
        unique_column_name(docs, name) for name in ("document", "gone", "lines")
    )
    dropped_by_doc = (
        find_templates(docs, rules, cell_tokens)
        .dropped.groupBy(col("document").alias(join_key))
        .agg(sort_array(collect_set("line_no")).alias(dropped_col))
    )
    joined = lookup(
        docs.withColumn(join_key, _document_key()), dropped_by_doc, join_key, "left"
    )
    joined = joined.withColumn(
        lines_col, when(col(dropped_col).isNotNull(), split("text", "\n"))
    )
    retained_idx = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    filtered_text = array_join(
        transform(retained_idx, lambda i: get(lines_col, i)), "\n"
    )
    cleaned = joined.withColumn("text", coalesce(filtered_text, "text"))
    if report_as:
        cleaned = cleaned.withColumn(report_as, coalesce(dropped_col, array()))
    return cleaned.drop(*({join_key, dropped_col, lines_col} - {report_as}))
