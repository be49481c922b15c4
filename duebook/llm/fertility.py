"""Document quality filtering based on tokeniser fertility.

Public vocabularies were trained on natural prose, so prose tokenises predictably. Markup and noise
split into short tokens or fall back to raw bytes, and menus and filler use few distinct tokens.
Typical values depend on the language, so a document must satisfy two sets of thresholds:

- loose, fixed thresholds for its script, which low-quality data in the corpus cannot skew, and
- thresholds fitted to its peer group: documents with the same language, script and length bucket.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    when,
)

from duebook.llm import workers
from duebook.llm.corpus import clean_text
from duebook.llm.text_measures import METRICS_SCHEMA, TextMetricsCalculator
from duebook.llm.vocabularies import resolve_tokenizer_path
from duebook.operators.joins import lookup
from duebook.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_TOKEN_ENTROPY = 3.0


class ScriptThresholds(NamedTuple):
    """Fixed limits that prose in a script satisfies with the SentencePiece vocabulary."""

    min_chars_per_piece: float
    max_byte_fallback_share: float


# The vocabulary covers every letter of the first scripts; other letters fall back to up to 4 bytes.
SCRIPT_THRESHOLDS = {
    "Latin": ScriptThresholds(1.1, 0.35),
    "Cyrillic": ScriptThresholds(1.1, 0.35),
    "Greek": ScriptThresholds(0.6, 0.35),
    "Hebrew": ScriptThresholds(0.6, 0.35),
    "Arabic": ScriptThresholds(0.5, 0.5),
    "Devanagari": ScriptThresholds(0.5, 0.5),
    "Thai": ScriptThresholds(0.5, 0.5),
}
DEFAULT_SCRIPT_THRESHOLDS = ScriptThresholds(0.2, 1.0)


class Margin(NamedTuple):
    """Minimum gap between a quartile and its threshold; `below` and `above` are relative to it."""

    below: float
    above: float
    absolute: float = 0.0


# Fitted thresholds lie this many interquartile ranges outside the quartiles (Tukey's outer fences).
# The margins keep a very uniform corpus from rejecting a text for a few names or numbers.
IQR_MULTIPLIER = 3
MARGINS = {
    "chars_per_piece": Margin(0.25, 0.5),
    "chars_per_byte_token": Margin(0.16, 0.5),
    "token_entropy": Margin(0.08, 0.2),
    "byte_fallback_share": Margin(1.0, 0.5, absolute=0.15),
}

# Quartiles come from exact histograms with this many bins per unit.
_RESOLUTION = 100


def _compute_metrics(
    docs: DataFrame,
    passthrough_col: Column,
    language_col: str | None,
    tokenizer_dir: str | None,
) -> DataFrame:
    """Materialize `passthrough_col`, the text metrics, `base_failed` and the `peers` group key."""
    spark = docs.sparkSession
    calculator_bc = spark.sparkContext.broadcast(
        TextMetricsCalculator(
            resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir),
            resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir),
        )
    )
    metrics_udf = workers.make_struct_udf(
        spark, lambda texts: calculator_bc.value.measure(texts), METRICS_SCHEMA
    )
    language = col(language_col) if language_col in docs.columns else lit(None)
    metrics_df = docs.select(
        passthrough_col,
        language.cast("string").alias("peers"),
        metrics_udf(clean_text()).alias("measures"),
    )
    metrics_df = metrics_df.select(*metrics_df.columns[:2], "measures.*")
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    group_key = struct(
        col("peers").alias("language"),
        "script",
        length(F.bin(n_words)).alias("length_class"),
    )
    return materialize(
        metrics_df.withColumns(
            {"peers": group_key, "base_failed": (n_words < MIN_WORDS) | is_repetitive}
        )
    )


def _fit_thresholds(metrics_df: DataFrame) -> DataFrame:
    """Return a `bands` map from metric to `low` and `high` thresholds for each `peers` group."""
    histogram = (
        metrics_df.filter(~col("base_failed"))
        .unpivot("peers", list(MARGINS), "measure", "value")
        .groupBy("peers", "measure", floor(col("value") * _RESOLUTION).alias("bin"))
        .count()
    )
    window = Window.partitionBy("peers", "measure")
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
    q1, q3 = col("lower"), col("upper")
    quartiles = (
        histogram.withColumn("reached", cdf)
        .groupBy("peers", "measure")
        .agg(
            (F.min(when(col("reached") >= 0.25, col("bin"))) / _RESOLUTION).alias(
                "lower"
            ),
            (F.min(when(col("reached") > 0.75, col("bin") + 1)) / _RESOLUTION).alias(
                "upper"
            ),
        )
    )
    margins = map_from_arrays(
        lit(list(MARGINS)), lit([list(m) for m in MARGINS.values()])
    )
    below, above, absolute = (margins[col("measure")][field] for field in range(3))
    iqr_margin = IQR_MULTIPLIER * (q3 - q1)
    thresholds = struct(
        (q1 - greatest(iqr_margin, q1 * below, absolute)).alias("low"),
        (q3 + greatest(iqr_margin, q3 * above, absolute)).alias("high"),
    )
    thresholds_by_metric = map_from_entries(collect_list(struct("measure", thresholds)))
    return materialize(
        quartiles.groupBy("peers").agg(thresholds_by_metric.alias("bands"))
    )


def _violates_script_thresholds() -> Column:
    def violates(thresholds: ScriptThresholds) -> Column:
        return (col("chars_per_piece") < thresholds.min_chars_per_piece) | (
            col("byte_fallback_share") > thresholds.max_byte_fallback_share
        )

    script = col("script")
    is_violation = when(
        (script == "None") | (col("token_entropy") < MIN_TOKEN_ENTROPY), True
    )
    for name, thresholds in SCRIPT_THRESHOLDS.items():
        is_violation = is_violation.when(script == name, violates(thresholds))
    return is_violation.otherwise(violates(DEFAULT_SCRIPT_THRESHOLDS))


def _apply_quality_rules(metrics_df: DataFrame) -> DataFrame:
    reason = when(col("base_failed"), "base").when(
        _violates_script_thresholds(), "script"
    )
    for metric in MARGINS:
        thresholds = col("bands")[metric]
        reason = reason.when(
            ~col(metric).between(thresholds["low"], thresholds["high"]), metric
        )
    joined_df = lookup(metrics_df, _fit_thresholds(metrics_df), "peers", "left")
    result_cols = {"kept": reason.isNull(), "rejected_by": reason}
    return joined_df.withColumns(result_cols).drop("peers", "bands")


def evaluate_quality(
    docs: DataFrame, language_col: str | None = "lang", tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's `doc_id`, metrics, `base_failed`, `kept` and failed rule (`rejected_by`).

    The base rules reject texts with fewer than 50 words (including null or empty texts) or with
    over half of their words in repeated trigrams. Thresholds are fitted to the remaining rows; null
    and duplicate ids have no effect. Rows whose `language_col` is null or missing are treated as
    one language. Texts without letters are rejected, and thresholds are inclusive. Empty input
    returns no rows.
    """
    return _apply_quality_rules(
        _compute_metrics(docs, col("doc_id"), language_col, tokenizer_dir)
    )


def drop_low_quality(
    docs: DataFrame, language_col: str | None = "lang", tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only their original columns."""
    metrics_df = _compute_metrics(
        docs, struct("*").alias("row"), language_col, tokenizer_dir
    )
    return _apply_quality_rules(metrics_df).filter("kept").select("row.*")
