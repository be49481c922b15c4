"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
All but the last preserve the document columns. Empty input gives empty output, ids may be null
or duplicated, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from duebook.llm.corpus import read_table, unique_column_name
from duebook.llm.fertility import MIN_WORDS, drop_low_quality
from duebook.llm.language import filter_by_language, fit_language_model
from duebook.llm.line_templates import TemplateRules, drop_template_lines
from duebook.llm.packing import pack_documents
from duebook.llm.simhash import drop_near_duplicates
from duebook.llm.vocabularies import resolve_tokenizer_path
from duebook.session import tune_session
from duebook.sources.scratch import new_scratch_path, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or token fertility outliers for their language.

    Null and empty texts are dropped as too short. Duplicate rows are all kept or all dropped.
    """
    tune_session(spark)
    return drop_low_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labels and drop documents with no dominant known language.

    Texts without letters are dropped. With no labels or no `lang` column, all other texts are kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each text and recompute `n_chars`.

    Exact and near duplicates keep their shared lines so that the next stage can still detect them.
    A text that this stage shortens below the quality rules' minimum length is dropped. Texts with
    no lines removed, including nulls, pass through unchanged.
    """
    removed_col = unique_column_name(docs, "gone")
    stripped = drop_template_lines(
        docs, TemplateRules(spare_near_copies=True), report_as=removed_col
    )
    is_long_enough = col("text").rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")
    cleaned = stripped.filter((size(removed_col) == 0) | is_long_enough).drop(
        removed_col
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    If rows tie on that id, only one is kept. Null and empty texts are duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk, with its assigned sequence and position.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed.
    """
    return pack_documents(docs, resolve_tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is written to Parquet and read back, and its scratch tables are released.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        path = new_scratch_path(spark)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
