"""Jobs that run each operator on a corpus directory's full `documents` or `conversations` table.

Some jobs report digests in place of the texts or token ids that the operators return.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from duebook.llm import byte_bpe, packing
from duebook.llm.backoff import score_documents
from duebook.llm.chat import prefix_target_examples
from duebook.llm.corpus import read_table
from duebook.llm.exact_dedup import deduplicate
from duebook.llm.fertility import evaluate_quality
from duebook.llm.fill_in_middle import fill_in_middle, restore_text
from duebook.llm.filter_audit import audit_filters
from duebook.llm.language import fit_language_model, identify_languages
from duebook.llm.line_templates import drop_template_lines
from duebook.llm.personal_data import ENTITY_KINDS, find_personal_data
from duebook.llm.sharding import shuffle_into_shards, write_shards
from duebook.llm.simhash import near_duplicate_components
from duebook.llm.vocabularies import resolve_tokenizer_path
from duebook.sources.scratch import new_scratch_path


def template_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and report the dropped line numbers."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    cleaned = drop_template_lines(docs, report_as="dropped_lines")
    return cleaned.withColumn("n_dropped_lines", size("dropped_lines").cast("long"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual vocabulary, decode it, and hash both results."""
    ranks_file = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode(read_table(spark, data_dir), ranks_file)
    return byte_bpe.decode(encoded, ranks_file).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    shards: int = 24,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Shuffle the documents into shards of equal row counts, write them, and return a manifest.

    `size` is the text's byte length plus an eight-byte header. `grown_shard` is null because
    changing the shard count repartitions the entire shuffled sequence.
    """
    sharded = shuffle_into_shards(read_table(spark, data_dir), shards, seed)
    content = coalesce("text", lit("")).cast("binary")
    return write_shards(sharded, output_dir or new_scratch_path(spark)).select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example and loss mask for each assistant reply in the conversations."""
    return prefix_target_examples(read_table(spark, data_dir, "conversations"))


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's leave-one-out trigram perplexity."""
    return score_documents(read_table(spark, data_dir))


def packing_plan(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a 2,048-token sequence and an offset within it."""
    vocabulary_file = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return packing.pack_documents(
        read_table(spark, data_dir), vocabulary_file, keep_ids=False
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's text counts, tokeniser fertility and quality filter result."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir), tokenizer_dir=tokenizer_dir
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    docs = read_table(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate component."""
    components = near_duplicate_components(read_table(spark, data_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical id and size of each document's exact-duplicate group."""
    dedup_df = deduplicate(read_table(spark, data_dir))
    return dedup_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate PII in each document: emails, addresses, cards, phones and terms that reveal them.

    `spans` lists them as kind:start:end, and `base_sha256` hashes that list without the terms.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        sha2(format_spans(filter_spans(*ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and labelled removals per source for each permutation of five quality filters."""
    return audit_filters(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to every document, restore it, and hash both results."""
    examples = fill_in_middle(read_table(spark, data_dir))
    digests = {
        "output_sha256": sha2("text", 256),
        "restored_sha256": sha2(restore_text("text", "form"), 256),
    }
    return examples.withColumns(digests).drop("text")
