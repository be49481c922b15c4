"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, character n-grams and membership in each language's lexicon.
Labels exist only per document, so the CRF is trained on runs of words from labelled documents,
concatenated into synthetic code-switched text. Forward-backward then computes each word's marginal
probability per language, and a document is assigned the language of most of its letters.
"""

from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from duebook.llm import arrays, workers
from duebook.llm.chain_crf import forward_backward
from duebook.llm.corpus import get_shuffle_partitions, clean_text
from duebook.llm.scripts import script_lookup_table
from duebook.operators.joins import ReusableJoinSide
from duebook.sources.scratch import materialize

UNDETERMINED = "und"

# Minimum share of a document that must be in its dominant language to pass the language filter.
MIN_SCORE = 0.5

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_LEXICON_WORDS = 2000

# Training hyperparameters: mean words per run, words per chain, and chains per mini-batch.
_MEAN_RUN_LENGTH = 24
_CHAIN_WORDS = 64
_CHAINS_PER_STEP = 64
_LEARNING_RATE = 0.3

# Small samples train for more epochs, within these limits, to reach the target number of steps.
_EPOCHS = (2, 16)
_STEPS = 16

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, "
    "spans array<struct<first_word: int, last_word: int, lang: string>>"
)


class SamplingConfig(NamedTuple):
    """Stratified training sample size: a budget of whole `documents`, split evenly across labels.

    Each label's quota is at least `per_label`, regardless of the number of labels. Texts are
    deduplicated and sampled by hash, and a label with too few distinct texts contributes them all.
    """

    documents: int = 2000
    per_label: int = 20


class _Features(NamedTuple):
    """Sparse word features, stored as a list of weight indices per word."""

    ids: np.ndarray
    bounds: np.ndarray

    def take(self, word_ids: np.ndarray) -> "_Features":
        ids, offsets = arrays.flatten(
            arrays.to_list_array(self.ids, self.bounds).take(word_ids)
        )
        return _Features(ids.to_numpy(), offsets)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's score for each language."""
        by_language = [
            np.add.reduceat(row[self.ids], self.bounds[:-1]) for row in weights
        ]
        return np.stack(by_language, axis=1)


def _normalise_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase each word and strip its non-letters, dropping words that have no letters.

    Returns the vocabulary of normalised words, each word's vocabulary index, the texts' offsets,
    and each word's original position within its text.
    """
    words, offsets = arrays.split_words(texts)
    words = words.dictionary_encode()
    code_points, char_offsets = arrays.to_code_points(pc.utf8_lower(words.dictionary))
    is_letter = script_lookup_table()[code_points] > 0
    byte_widths = (
        1
        + (code_points > 0x7F).astype(np.int8)
        + (code_points > 0x7FF)
        + (code_points > 0xFFFF)
    )
    letters = np.frombuffer(
        code_points[is_letter].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    letter_offsets = arrays.lengths_to_offsets(byte_widths * is_letter)[char_offsets]
    normalised = (
        arrays.to_binary_array(letters, letter_offsets)
        .cast(pa.string())
        .dictionary_encode()
    )
    has_letter = (np.diff(letter_offsets) > 0)[words.indices.to_numpy()]
    word_ids = normalised.indices.take(words.indices).to_numpy()[has_letter]
    filtered_offsets = arrays.lengths_to_offsets(has_letter)[offsets]
    return (
        normalised.dictionary,
        word_ids,
        filtered_offsets,
        arrays.places(offsets)[has_letter],
    )


def _ngram_features(words: pa.Array) -> _Features:
    """Hash each word's character n-grams, adding boundary markers to capture its affixes.

    Each position has one feature per n-gram length. N-grams that extend past the end of the word
    map to feature 0, which is shared by all words and acts as the bias.
    """
    code_points, offsets = arrays.to_code_points(
        pc.binary_join_element_wise("^", words, "$", "")
    )
    chars_remaining = offsets[1:].repeat(np.diff(offsets)) - np.arange(len(code_points))
    ids = np.empty((len(code_points), _MAX_NGRAM_LENGTH), np.int32)
    hashes = np.zeros(len(code_points), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes ^ hashes >> 15 ^ np.roll(code_points, -shift)) * np.uint32(
            0x9E3779B1
        )
        ids[:, shift] = (hashes >> 32 - _FEATURE_BITS) * (chars_remaining > shift)
    return _Features(ids.ravel(), offsets * _MAX_NGRAM_LENGTH)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. Its size depends only on the number of languages."""

    languages: list[str]
    lexicon: pa.Array
    listed_in: np.ndarray
    gram_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def listings(self, words: pa.Array) -> np.ndarray:
        """Return a word-by-language matrix of lexicon membership flags."""
        return self.listed_in[pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()]

    def scores(self, ngrams: _Features, lexicon_flags: np.ndarray) -> np.ndarray:
        """Return each word's log emission score for each language."""
        return ngrams.scores(self.gram_weights) + lexicon_flags @ self.lexicon_weights

    def predict(self, texts: pa.Array) -> workers.Columns:
        """Predict each text's dominant language, its expected letter share, and language spans."""
        vocab, word_ids, offsets, positions = _normalise_words(texts)
        scores = self.scores(_ngram_features(vocab), self.listings(vocab))
        marginals = forward_backward(scores[word_ids], offsets, self.transitions).labels
        text_ids = arrays.parent_indices(offsets)
        word_lengths = pc.utf8_length(vocab).to_numpy()[word_ids]
        votes = np.stack(
            [np.bincount(text_ids, p * word_lengths, len(texts)) for p in marginals.T]
        )
        names = pa.array([*self.languages, UNDETERMINED])
        is_blank = np.diff(offsets) == 0

        label_ids = marginals.argmax(axis=1)
        span_starts = np.flatnonzero(
            np.diff(text_ids * len(names) + label_ids, prepend=-1)
        )
        span_ends = np.append(span_starts, len(label_ids))[1:] - 1
        spans = pa.StructArray.from_arrays(
            [
                positions[span_starts],
                positions[span_ends],
                names.take(label_ids[span_starts]),
            ],
            ["first_word", "last_word", "lang"],
        )
        return {
            "lang_pred": names.take(
                np.where(is_blank, len(self.languages), votes.argmax(axis=0))
            ),
            "score": votes.max(axis=0) / (votes.sum(axis=0) + is_blank),
            "spans": arrays.to_list_array(spans, np.searchsorted(span_starts, offsets)),
        }


def _init_model(languages: list[str], word_counts: list[Counter]) -> LanguageModel:
    """Create a zero-weight model with lexicons of each language's most frequent repeated words."""
    lexicons = [
        {word for word, count in counts.most_common(_LEXICON_WORDS) if count > 1}
        for counts in word_counts
    ]
    entries = sorted(set().union(*lexicons))
    n_langs = len(languages)
    membership = [
        [entry in lexicon for lexicon in lexicons] for entry in [*entries, None]
    ]
    return LanguageModel(
        languages,
        pa.array(entries, pa.string()),
        np.array(membership),
        *(
            np.zeros((n_langs, dim), np.float32)
            for dim in (1 << _FEATURE_BITS, n_langs, n_langs)
        ),
    )


def _shuffle_word_runs(offsets: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Split texts into random-length runs of words, shuffle the runs, and return word indices."""
    is_run_start = rng.random(offsets[-1]) < 1 / _MEAN_RUN_LENGTH
    run_ids = np.cumsum(is_run_start | (arrays.places(offsets) == 0))
    return np.argsort(rng.permutation(len(run_ids) + 1)[run_ids], kind="stable")


def _train(texts: list[str], labels: list[str]) -> LanguageModel:
    """Maximise the conditional likelihood of synthetic code-switched chains with AdaGrad."""
    languages = sorted(set(labels)) or [UNDETERMINED]
    vocab, word_ids, offsets, _ = _normalise_words(pa.array(texts, pa.string()))
    targets = np.array([languages.index(label) for label in labels], int).repeat(
        np.diff(offsets)
    )
    words_by_language = (
        vocab.take(word_ids[targets == label]) for label in range(len(languages))
    )
    model = _init_model(
        languages, [Counter(words.to_pylist()) for words in words_by_language]
    )
    all_ngrams = _ngram_features(vocab)
    all_lexicon_flags = model.listings(vocab)

    parameters = [model.gram_weights, model.lexicon_weights, model.transitions]
    accumulators = [np.full_like(weights, 1e-2) for weights in parameters]
    rng = np.random.default_rng(0)
    batch_size = _CHAIN_WORDS * _CHAINS_PER_STEP
    epochs = np.clip(_STEPS * batch_size // max(len(word_ids), 1), *_EPOCHS)
    order = np.concatenate([_shuffle_word_runs(offsets, rng) for _ in range(epochs)])
    for batch in (
        order[start : start + batch_size] for start in range(0, len(order), batch_size)
    ):
        ngrams, lexicon_flags = (
            all_ngrams.take(word_ids[batch]),
            all_lexicon_flags[word_ids[batch]],
        )
        chain_offsets = np.append(np.arange(0, len(batch), _CHAIN_WORDS), len(batch))
        expected = forward_backward(
            model.scores(ngrams, lexicon_flags), chain_offsets, model.transitions
        )

        observed = np.eye(len(languages))[targets[batch]]
        successors = np.flatnonzero(arrays.places(chain_offsets))
        errors = observed - expected.labels
        active_features, inverse = np.unique(ngrams.ids, return_inverse=True)
        ngram_grads = [
            np.bincount(inverse, error.repeat(np.diff(ngrams.bounds)))
            for error in errors.T
        ]
        transition_grad = (
            observed[successors - 1].T @ observed[successors] - expected.transitions
        )
        gradients = [
            np.stack(ngram_grads, dtype=np.float32),
            lexicon_flags.T @ errors,
            transition_grad,
        ]
        columns = [active_features, slice(None), slice(None)]
        for weights, acc, gradient, idx in zip(
            parameters, accumulators, gradients, columns
        ):
            acc[:, idx] += gradient**2
            weights[:, idx] += _LEARNING_RATE * gradient / np.sqrt(acc[:, idx])
    return model


def _sample_training_rows(labelled: DataFrame, config: SamplingConfig) -> list:
    """Collect a stratified sample of `lang` and `text` rows, determined only by those columns."""
    labelled = labelled.select("lang", xxhash64("lang", "text").alias("draw"), "text")
    hashes_df = materialize(labelled.select("lang", "draw").distinct())
    n_labels = hashes_df.select("lang").distinct().count()
    quota = max(config.documents // max(n_labels, 1), config.per_label)
    # Take the smallest hashes per salted partition first, so no task sorts an entire label.
    for partition_cols in (
        ["lang", pmod("draw", lit(get_shuffle_partitions(hashes_df)))],
        ["lang"],
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("draw")
        )
        hashes_df = hashes_df.withColumn("place", row_number).filter(
            col("place") <= quota
        )
    sample_df = (
        ReusableJoinSide(hashes_df.select("draw")).lookup(labelled, "draw").distinct()
    )
    return sorted(sample_df.collect())


def fit_language_model(
    docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> LanguageModel:
    """Train on texts sampled from each non-null `lang`. Without labels, only `und` is predicted."""
    label = col("lang") if "lang" in docs.columns else lit(None)
    labelled = docs.select(
        label.cast("string").alias("lang"), clean_text().alias("text")
    )
    rows = _sample_training_rows(labelled.filter(col("lang").isNotNull()), config)
    return _train([row.text for row in rows], [row.lang for row in rows])


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    slice_bytes = workers.SLICE_BYTES * 4 // max(len(model.languages), 4)
    predict_udf = workers.make_struct_udf(
        spark,
        lambda texts: model_bc.value.predict(texts),
        _PREDICTION_SCHEMA,
        slice_bytes,
    )
    return predict_udf(clean_text())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, its letter share `score`, and language `spans`.

    Predictions use only the text, so null or duplicate ids and other columns have no effect. A span
    runs from `first_word` to `last_word`, zero-based and inclusive. Null texts and texts without
    letters are `und` with score 0. Ties between languages are broken alphabetically. Empty input
    returns no rows.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Return the input rows whose dominant language is in `languages` and meets `min_score`."""

    def passes_filter(prediction: Column) -> Column:
        is_allowed = prediction["lang_pred"].isin(languages or model.languages)
        return is_allowed & (prediction["score"] >= min_score)

    return docs.filter(passes_filter(_predict_language(docs.sparkSession, model)))
